"""Column expressions used by the cleaners, checks and reports.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none needs a Python UDF.  Under ANSI mode a failed cast raises, so every tolerant
conversion goes through a ``try_`` function and gives NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

NULL_TEXT = "<null>"

# Two-digit years below this pivot belong to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 69

# Date spellings the staging cleaner reads, in the order it tries them.
DATE_SPELLINGS = [
    ("dmy", "d/M/yyyy"),
    ("iso", "yyyy-M-d"),
    ("dmon", "d-MMM-yy"),
]

# The shape of each spelling; text of another shape skips the (costlier) date parser.
_SPELLING_SHAPES = {
    "dmy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "iso": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "dmon": r"^\d{1,2}-[A-Za-z]{3}-\d{2}$",
}

# A 4-digit-year date with '-' or '/' (the same both times), optionally followed by a time of day.
_YMD_WITH_TIME = (
    r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})"
    r"(?:[ T](\d{1,2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?)?$"
)

# Text that Spark's double cast accepts but that is not a plain or exponent-notation number:
# hexadecimal floats and Java's 'd'/'f' type suffixes.
_NOT_PLAIN_FLOAT = r"(?i)x|[\d.][df]$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """The text without surrounding blanks, tabs and line ends."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\v"))


def safe_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """Text to a decimal rounded half-up to ``scale``; NULL for junk or overflow.

    Surrounding white space is ignored.  Ranges, thousands separators, currency signs and words
    give NULL, as does a value needing more integer digits than ``precision - scale``.
    """
    return _col(c).try_cast(DecimalType(precision, scale))


def safe_double(c: str | Column) -> Column:
    """Text to a double in plain or exponent notation, NULL otherwise.

    Surrounding white space is ignored; ``NaN`` and ``Infinity`` are kept as such.
    """
    t = trim_space(c)
    return F.when(~t.rlike(_NOT_PLAIN_FLOAT), t.try_cast("double"))


def _two_digit_year(d: Column) -> Column:
    return F.when(F.year(d) >= 2000 + TWO_DIGIT_YEAR_PIVOT, F.add_months(d, -1200)).otherwise(d)


def parse_date_spelling(c: str | Column, spelling: str) -> Column:
    """Read trimmed text in one of the ``DATE_SPELLINGS``; NULL when it does not fit or is impossible."""
    fmt = dict(DATE_SPELLINGS)[spelling]
    t = trim_space(c)
    d = F.when(t.rlike(_SPELLING_SHAPES[spelling]), F.try_to_date(t, fmt))
    return _two_digit_year(d) if spelling == "dmon" else d


def parse_date(c: str | Column) -> Column:
    """The cleaner's date reading: day/month/4-digit year, else ISO, else day-Mon-yy.

    Day comes first.  One- or two-digit day and month are accepted; a two-digit year below 69 is
    20yy, else 19yy.  Impossible dates and any other text give NULL.
    """
    return F.coalesce(*[parse_date_spelling(c, s) for s, _ in DATE_SPELLINGS])


def date_spelling(c: str | Column) -> Column:
    """Name of the first spelling in ``DATE_SPELLINGS`` that reads the value, else ``'none'``."""
    out = F.lit("none")
    for name, _ in reversed(DATE_SPELLINGS):
        out = F.when(parse_date_spelling(c, name).isNotNull(), F.lit(name)).otherwise(out)
    return out


def parse_date_lenient(c: str | Column) -> Column:
    """The audit check's date reading, wider than the cleaner's.

    Also accepts a 4-digit year, month and day separated by '-' or '/', optionally followed by a
    space or 'T' and a valid time of day.  Impossible calendar dates still give NULL.  The cleaner's
    reading is tried first: it settles most values, and only the rest reach the wider pattern.
    """
    t = trim_space(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _YMD_WITH_TIME, i)

    matched = t.rlike(_YMD_WITH_TIME)
    ymd = F.try_to_date(F.concat_ws("-", part(1), part(3), part(4)), "yyyy-M-d")
    hh, mi, ss = part(5), part(6), part(7)
    time_ok = (hh == "") | (
        (hh.cast("int") <= 23) & (mi.cast("int") <= 59) & ((ss == "") | (ss.cast("int") <= 59))
    )
    return F.coalesce(parse_date(c), F.when(matched, F.when(time_ok, ymd)))


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', each cast to text with NULL as ''.

    Dates render as ISO ``yyyy-MM-dd``.  Coalescing first matters: ``concat_ws`` alone would skip
    NULL parts and shift the remaining ones.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def month_start(c: str | Column) -> Column:
    """First day of the date's month, as a date (``date_trunc`` would give a timestamp)."""
    return F.trunc(_col(c), "month")


def zero_fill(c: str | Column, data_type: DataType | str) -> Column:
    """A missing measure becomes zero of the given type."""
    return F.coalesce(_col(c), F.lit(0)).cast(data_type)


def safe_ratio(
    numerator: str | Column,
    denominator: str | Column,
    num_scale: int = 2,
    den_scale: int = 2,
    scale: int = 4,
    precision: int = 18,
) -> Column:
    """Exact quotient of two decimals, rounded half-up (away from zero) to ``scale`` places.

    NULL when either side is NULL or the denominator is zero.  The quotient is formed in integer
    arithmetic on the unscaled values, so there is no intermediate rounding step.
    """
    n = (_col(numerator) * F.lit(10**num_scale)).cast("decimal(38,0)")
    d = (_col(denominator) * F.lit(10**den_scale)).cast("decimal(38,0)")
    # num/den = n * 10^(den_scale - num_scale) / d; scale it by 10^scale and round half-up.
    shift = scale + den_scale - num_scale
    top = F.abs(n) * F.lit(10**shift) if shift >= 0 else F.abs(n)
    bottom = F.abs(d) if shift >= 0 else F.abs(d) * F.lit(10**-shift)
    # The remainder goes first: a decimal division that comes out even needs no rounding.
    doubled, whole = (top * 2 + bottom).cast("decimal(38,0)"), (bottom * 2).cast("decimal(38,0)")
    q = ((doubled - doubled % whole) / whole).cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("int")
    value = (q * sign).cast("decimal(38,0)") / F.lit(10**scale)
    return F.when(d != 0, value.cast(DecimalType(precision, scale)))


def cast_columns(df, types: dict[str, DataType | str]):
    """Strict casts to contracted types; under ANSI mode an overflow fails the job."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def show_null(c: str | Column) -> Column:
    """Render a value as text for reports, with NULL shown as ``<null>``."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_TEXT))


def format_sample(template: str, *cols: str | Column) -> Column:
    """Render an offender for a report, e.g. ``'%s(%s)'`` gives ``P1(10-20)``; NULL shows as ``<null>``."""
    return F.format_string(template, *[show_null(c) for c in cols])

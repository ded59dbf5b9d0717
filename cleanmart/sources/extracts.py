"""CSV deliveries held as text lines: rebuilding records, splitting fields, landing raw tables.

A delivery is stored one physical line per row (``file_name, line_no, line``).  A record can span
lines when a quoted field holds a line break, so records are rebuilt first:

* a line starts a new record exactly when an even number of ``"`` characters precede it in its file
  (a doubled quote inside a quoted field adds two, so the parity is the quoting state);
* that prefix count is computed in blocks of ``BLOCK_LINES`` lines: a per-block total, a running
  total over the (few) blocks of a file, then a running total inside each block.  No task ever holds
  more than one block of a file, however large the file is;
* each line's record is the last record start at or before it, found the same blocked way.

Fields are then split on delimiters outside quotes and unquoted with built-in expressions.  The
file's first line is its header; the delimiter is the character after the first header name.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cleanmart.session import path_join
from cleanmart.sources.tables import CSV_COLUMNS

BLOCK_LINES = 65536

# Split on a delimiter only when an even number of quotes follows it (it is outside quotes).
_OUTSIDE_QUOTES = '(?=(?:[^"]*"[^"]*")*[^"]*$)'
_SPLIT = {",": "," + _OUTSIDE_QUOTES, ";": ";" + _OUTSIDE_QUOTES}


def _strip_cr(c):
    return F.regexp_replace(c, "\r$", "")


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: ``kind`` (word before '_' in the file name), ``delimiter`` and header field count."""
    head = lines.where(F.col("line_no") == 1).select("file_name", _strip_cr(F.col("line")).alias("header"))
    base = F.regexp_extract("file_name", r"([^/]*)$", 1)
    kind = F.regexp_extract(base, r"^([^_]*)_", 1)
    delim = F.regexp_extract("header", r"^[A-Za-z0-9_]+(.)", 1)
    return head.select(
        "file_name",
        kind.alias("kind"),
        delim.alias("delimiter"),
        F.size(_split_fields(F.col("header"), delim)).alias("header_fields"),
    )


def _split_fields(text, delim):
    return F.when(delim == ";", F.split(text, _SPLIT[";"], -1)).otherwise(F.split(text, _SPLIT[","], -1))


def _unquote(field):
    """A quoted field loses its outer quotes and doubled inner quotes; empty or ``""`` is NULL."""
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    value = F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def assemble_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Rebuild records: ``file_name, line_no`` (of the record's first line), ``text``.

    Lines keep their order; a trailing carriage return is a line ending, and the lines of one
    record are joined with a line feed.
    """
    base = lines.select(
        "file_name",
        "line_no",
        _strip_cr(F.col("line")).alias("content"),
        F.floor((F.col("line_no") - 1) / block_lines).alias("_block"),
    ).withColumn("_q", F.length("content") - F.length(F.regexp_replace("content", '"', "")))

    by_block = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("file_name", "_block").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)

    quotes = base.groupBy("file_name", "_block").agg(F.sum("_q").alias("_bq"))
    quotes = quotes.select("file_name", "_block", F.coalesce(F.sum("_bq").over(by_block), F.lit(0)).alias("_qoff"))
    parity = (F.col("_qoff") + F.coalesce(F.sum("_q").over(before), F.lit(0))) % 2
    marked = base.join(quotes, on=["file_name", "_block"]).withColumn("_start", parity == 0)

    starts = marked.groupBy("file_name", "_block").agg(
        F.max(F.when(F.col("_start"), F.col("line_no"))).alias("_bs")
    )
    starts = starts.select("file_name", "_block", F.max("_bs").over(by_block).alias("_carry"))
    rec = F.coalesce(F.max(F.when(F.col("_start"), F.col("line_no"))).over(upto), F.col("_carry"))
    tagged = marked.join(starts, on=["file_name", "_block"]).withColumn("_rec", rec)

    parts = F.sort_array(F.collect_list(F.struct("line_no", "content")))
    out = tagged.where(F.col("_rec").isNotNull()).groupBy("file_name", F.col("_rec").alias("line_no")).agg(
        F.concat_ws("\n", F.transform(parts, lambda p: p["content"])).alias("text")
    )
    return out


def parse_records(lines: DataFrame) -> DataFrame:
    """Data records with their fields: ``file_name, line_no, kind, fields, n_fields, header_fields``."""
    heads = file_headers(lines)
    recs = assemble_records(lines).where(F.col("line_no") > 1)
    joined = recs.join(heads, on="file_name", how="inner")
    fields = _split_fields(F.col("text"), F.col("delimiter"))
    return joined.select(
        "file_name",
        "line_no",
        "kind",
        F.transform(fields, _unquote).alias("fields"),
        F.size(fields).alias("n_fields"),
        "header_fields",
    )


def file_status(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: ``kind, records, status`` ('failed' when any record's field count is off)."""
    heads = file_headers(lines)
    stats = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("n_fields") != F.col("header_fields")).alias("_bad"),
    )
    out = heads.join(stats, on="file_name", how="left")
    status = F.when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, "failed").otherwise("landed")
    return out.select(
        "file_name", "kind", F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        status.alias("status"),
    )


def landed_rows(records: DataFrame, status: DataFrame, kind: str) -> DataFrame:
    """Rows of one kind from files that did not fail, fields bound by position, as raw strings."""
    ok = status.where((F.col("status") == "landed") & (F.col("kind") == kind)).select("file_name")
    recs = records.where(F.col("kind") == kind).join(ok, on="file_name", how="left_semi")
    cols = [F.col("fields")[i].alias(c) for i, c in enumerate(CSV_COLUMNS[kind])]
    return recs.select("file_name", "line_no", *cols)


def parse_timesheet_extracts(lines: DataFrame) -> DataFrame:
    """Timesheet records of the files that parse: ``file_name, line_no, employee_id, ..., hours``."""
    recs = parse_records(lines)
    status = file_status(recs, lines)
    return landed_rows(recs, status, "timesheets")


def land_extracts(lines: DataFrame, target: str, loaded_at=None) -> DataFrame:
    """Land every delivered file below ``<target>/landed`` and report each file.

    Landed rows carry ``source_file`` = the file name and ``loaded_at`` = the landing time.  Every run
    adds a load of its own, and its report says which files that load speaks for, those that failed
    or held no rows included.  ``read_landed`` takes each file's rows from its last load, so landing a
    file again replaces its rows, and a failed one leaves none.  The report is written last: a run
    that stops before has landed nothing.
    Returns ``file_name, kind, records, rows_landed, status``.
    """
    from pyspark import StorageLevel

    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    recs = parse_records(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = file_status(recs, lines).persist(StorageLevel.MEMORY_AND_DISK)
        stamp = loaded_at if loaded_at is not None else F.current_timestamp()
        for kind in CSV_COLUMNS:
            rows = landed_rows(recs, status, kind).select(
                *CSV_COLUMNS[kind], stamp.alias("loaded_at"), F.col("file_name").alias("source_file")
            )
            rows.write.parquet(path_join(target, "landed", kind, f"load={load}"))
        landed = F.when(F.col("status") == "landed", F.col("records")).otherwise(F.lit(0)).cast("bigint")
        report = status.select("file_name", "kind", "records", landed.alias("rows_landed"), "status")
        report_path = path_join(target, "landed", "report", f"load={load}")
        report.write.parquet(report_path)
        status.unpersist()
    finally:
        recs.unpersist()
    return lines.sparkSession.read.parquet(report_path)


def read_landed(spark: SparkSession, target: str, kind: str) -> DataFrame:
    """The landed rows of one kind, each file's from its last load."""
    report = spark.read.parquet(path_join(target, "landed", "report"))
    last = report.groupBy(F.col("file_name").alias("source_file")).agg(F.max("load").alias("load"))
    rows = spark.read.parquet(path_join(target, "landed", kind))
    return rows.join(last, ["source_file", "load"], "left_semi").select(*CSV_COLUMNS[kind], "source_file", "loaded_at")

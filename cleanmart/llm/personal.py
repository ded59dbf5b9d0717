"""Personal data in texts: exact patterns, and classifiers trained without hand-made labels.

Four kinds are found by pattern and check: e-mail addresses, IP addresses, payment cards and
international phone numbers.  Names, postal addresses, identity numbers and phone numbers without a country
code cannot be told from other text by a pattern alone.  For those, four labelers vote on each candidate: its form,
a public word list, the words before it, and a check of its content.  Expectation-maximisation estimates from the votes
how far each labeler is to be trusted, and so how likely each candidate is personal.  These estimates
train a classifier for each kind, which decides by each candidate's shape, the word list and the words before it.

Everything that touches rows is built-in Spark expressions; the driver gets counts of vote patterns.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cleanmart.llm.gazetteers import ACCOUNT_COUNTRIES, GIVEN_NAMES, NUMBER_WORDS, STREET_WORDS

KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
"""Patterns by kind, in the order of reports.  They never go back over what they have read, so a long
run of letters or digits takes one pass."""

PERSON, ADDRESS, IDENTITY, LOCAL = "person", "address", "identity", "local_phone"
_CAPITALISED = r"\p{Lu}[\p{L}'’-]++"
CANDIDATES = {
    IDENTITY: r"(?<![\p{L}0-9-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){3,7}(?:\x20?[0-9A-Z]{1,3})?"
    r"|[A-Z]{1,2}[0-9]{6,9}[A-Z]?)(?![\p{L}0-9-])",
    ADDRESS: rf"(?<![\p{{L}}0-9.,:/-])[0-9]{{1,5}}[A-Za-z]?,?\x20(?:(?:rue|chemin|quai)\x20(?:(?:de|du|des|la)\x20)*+)?{_CAPITALISED}"
    rf"(?:\x20{_CAPITALISED}){{0,3}}+(?:,\x20?[0-9]{{4,5}})?"
    rf"|(?<!\p{{L}}){_CAPITALISED}(?:\x20{_CAPITALISED}){{0,3}}+\x20[0-9]{{1,4}}[a-z]?(?![\p{{L}}0-9.:/-])(?:,\x20?[0-9]{{4,5}}(?![0-9]))?",
    PERSON: rf"(?<![\p{{L}}0-9])(?!(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señora?|Dear)\b){_CAPITALISED}(?:\x20\p{{Lu}}\.)?\x20{_CAPITALISED}",
    LOCAL: r"(?<![0-9A-Za-z@._+(-])\(?[0-9](?:[\x20()-]{0,2}[0-9])++(?![0-9A-Za-z@_]|\.[0-9])",
}
"""Where to look for what no pattern settles.  A candidate that overlaps one of an earlier kind is left to that kind."""

PREFIXES = ("0", "(", "1")
"""How local numbers begin: a trunk prefix, or an area code in brackets."""

# Words right before a candidate that speak for personal data, and against it.
CONTEXT = {
    IDENTITY: (
        r"(?i)(ssn|social security|passport|iban|account|identity|id card|tax id|licen[cs]e|ausweis|dni|nif)\W*(number|no|nr|is)?\W*(is)?\W*$",
        r"(?i)(order|invoice|part|serial|sku|model|version|flight|commit|ticket)\W*(number|no|nr)?\W*$",
    ),
    ADDRESS: (
        r"(?i)(address|adresse|anschrift|dirección|lives? at|lived at|resid\w+ at|ship to|deliver to|wohnhaft)\W*(in|is|der|the)?\W*$",
        r"(?i)(on|since|until|chapter|page|figure|table|am|vom|le|el)\W*$",
    ),
    PERSON: (
        r"(?i)\b(mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|mme|señora?|name|signed|dear|contact|sincerely|regards)\W*(is)?\W*$",
        r"(?i)\b(in|at|near|from|to|the|of)\W*$",
    ),
    LOCAL: (
        r"(?i)(phone|tel|mobile|cell|call|fax|contact|whatsapp)\W*$",
        r"(?i)(version|page|order|invoice|price|total|isbn|no|number|year|id)\W*$",
    ),
}

LABELERS = ("form", "listed", "context", "content")
FEATURES = ("shape", "listed", "context")
ROUNDS = 30


def _with_earlier(items: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Join every item with all those before it, as running sums do.

    Each round doubles how far back an item reaches, so n items take n log n steps.  Adding them up one by one would
    copy the growing array for each.
    """

    def one_round(done: Column, step: Column) -> Column:
        joined = F.transform(done, lambda item, i: F.when(i >= step, join(F.get(done, i - step), item)).otherwise(item))
        return F.when(F.size(done) > step, joined).otherwise(done)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), items, one_round)


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order: ``start`` and ``end`` in characters, ``found``, and the text ``before``.

    A match's place is the length of all that the pattern splits off, and of all matches, before it.
    """
    none = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.filter(F.arrays_zip(found.alias("found"), F.split(text, pattern, -1).alias("gap")), lambda p: p["found"].isNotNull())

    def span(start: Column, end: Column, found: Column, before: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), found.alias("found"), before.alias("before"))

    def alone(pair: Column) -> Column:
        gap = F.char_length(pair["gap"])
        return span(gap, gap + F.char_length(pair["found"]), pair["found"], F.right(pair["gap"], F.lit(24)))

    def moved(earlier: Column, own: Column) -> Column:
        return span(earlier["end"] + own["start"], earlier["end"] + own["end"], own["found"], own["before"])

    return F.when(text.rlike(pattern), _with_earlier(F.transform(pairs, alone), moved)).otherwise(none)


def _apart(candidates: Column, taken: Column) -> Column:
    """The candidates that overlap no taken span.

    With all in order of their starts, it is enough to know how far the taken ones before a candidate reach, and
    where the next one begins.
    """

    def place(own: bool) -> Callable[[Column], Column]:
        reach = lambda s: F.lit(-1) if own else s["end"]
        following = lambda s: F.lit(2**31 - 1) if own else s["start"]
        return lambda s: F.struct(
            s["start"].alias("start"), reach(s).alias("reach"), following(s).alias("next"), F.lit(own).alias("own"), s.alias("span")
        )

    def joined(earlier: Column, own: Column) -> Column:
        return own.withField("reach", F.greatest(earlier["reach"], own["reach"]))

    def joined_back(later: Column, own: Column) -> Column:
        return own.withField("next", F.least(later["next"], own["next"]))

    every = F.array_sort(F.concat(F.transform(candidates, place(True)), F.transform(taken, place(False))))
    seen = F.reverse(_with_earlier(F.reverse(_with_earlier(every, joined)), joined_back))
    free = F.filter(seen, lambda s: s["own"] & (s["reach"] <= s["start"]) & (s["next"] >= s["span"]["end"]))
    return F.when((F.size(candidates) == 0) | (F.size(taken) == 0), candidates).otherwise(F.transform(free, lambda s: s["span"]))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _holds(kind: str, found: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)))
        return F.forall(parts, lambda p: p <= 255)
    if kind == "card":
        return F.length(_digits(found)).between(16, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(True)


def _checked(kind: str, matches: Column) -> Column:
    return F.filter(matches, lambda m: _holds(kind, m["found"]))


def _account_holds(found: Column) -> Column:
    """Whether an international account number has the remainder 1 that its check digits give it."""
    compact = F.replace(found, F.lit(" "), F.lit(""))
    signs = F.split(F.concat(F.substring(compact, 5, 40), F.left(compact, F.lit(4))), "")

    def add(rest: Column, sign: Column) -> Column:
        value = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), sign) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.filter(signs, lambda s: s != ""), F.lit(0), add) == 1


def _vote(yes: Column, no: Column) -> Column:
    """1 for personal, -1 for not, 0 for no opinion."""
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(kind: str, found: Column, before: Column) -> dict[str, Column]:
    never, digits = F.lit(False), F.length(_digits(found))
    first, last = F.substring_index(found, " ", 1), F.substring_index(found, " ", -1)
    if kind == PERSON:
        form, listed = _vote(found.rlike(r"\x20\p{Lu}\.\x20"), last.rlike(r"^\p{Lu}+$")), _vote(first.isin(GIVEN_NAMES), never)
        content = _vote(never, F.lower(last).isin(STREET_WORDS) | F.lower(first).isin(NUMBER_WORDS))
    elif kind == ADDRESS:
        words = F.split(F.lower(found), r"[^\p{L}]+")
        form = _vote(found.rlike(r",\x20?[0-9]{4,5}$"), never)
        listed = _vote(F.arrays_overlap(words, F.array(*map(F.lit, STREET_WORDS))) | found.rlike(r"(?i)(straße|strasse|weg|platz|gasse)\x20[0-9]"), never)
        content = _vote(never, F.arrays_overlap(words, F.array(*map(F.lit, NUMBER_WORDS))))
    elif kind == IDENTITY:
        account = found.rlike(r"^[A-Z]{2}[0-9]{2}\x20?[0-9A-Z]{4}\x20?[0-9A-Z]{4}\x20?[0-9A-Z]{4}")
        form = _vote(found.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"), found.rlike("^[0-9]{3}-"))
        listed = _vote(account & F.left(found, F.lit(2)).isin(ACCOUNT_COUNTRIES), account)
        content = _vote(account & _account_holds(found), account)
    else:
        form = _vote(found.rlike(r"^\(?[0-9]{2,5}\)?[ -][0-9]{3,4}[ -]?[0-9]{2,4}$"), found.rlike("^[0-9]+$"))
        listed = _vote(F.left(found, F.lit(1)).isin(*PREFIXES), never)
        content = _vote(digits.between(10, 11), digits == 8)
    return {"form": form, "listed": listed, "context": _vote(*[before.rlike(words) for words in CONTEXT[kind]]), "content": content}


def _shape(kind: str, found: Column, votes: dict[str, Column]) -> Column:
    """What a candidate looks like, as one number, since traits of the form depend on each other."""
    if kind != LOCAL:
        return votes["form"] * 3 + votes["content"]
    digits = F.length(_digits(found))
    separators = F.least(F.length(found) - digits, F.lit(5))
    return digits * 100 + separators * 10 + found.contains("(").cast("int") * 3 + votes["form"] + 1


def _judged(kind: str, candidates: Column) -> Column:
    """Candidates with the labelers' votes and the features that the classifier sees."""

    def judge(c: Column) -> Column:
        votes = _votes(kind, c["found"], c["before"])
        shape = _shape(kind, c["found"], votes).cast("int").alias("shape")
        return F.struct(c["start"].alias("start"), c["end"].alias("end"), *[v.alias(n) for n, v in votes.items()], shape)

    return F.transform(candidates, judge)


def _with_spans(docs: DataFrame) -> DataFrame:
    """Add a column of checked matches for each kind, and of judged candidates for each that no pattern settles."""
    text = F.coalesce("text", F.lit(""))
    for kind, pattern in KINDS.items():
        docs = docs.withColumn(kind, _checked(kind, _matches(text, pattern)))
    taken = list(KINDS)
    for kind, pattern in CANDIDATES.items():
        found = _matches(text, pattern)
        if kind == LOCAL:
            found = F.filter(found, lambda c: F.length(_digits(c["found"])).between(8, 12))
        docs = docs.withColumn(f"{kind}_all", found).withColumn("_taken", F.concat(*taken))
        docs = docs.withColumn(f"{kind}_all", _apart(F.col(f"{kind}_all"), F.col("_taken")))
        taken.append(f"{kind}_all")
    return docs.withColumns({kind: _judged(kind, F.col(f"{kind}_all")) for kind in CANDIDATES})


def estimate_reliability(votes: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """How likely a candidate with each pattern of votes is personal, by expectation-maximisation.

    Labelers are taken to err independently.  The first guess is the majority's.
    """
    chance = {pattern: 0.5 + 0.4 * (sum(pattern) > 0) - 0.4 * (sum(pattern) <= 0) for pattern in votes}
    for _ in range(ROUNDS):
        weight = {True: 1.0, False: 1.0}
        # A few votes are taken as given: labelers are believed until the data say otherwise.
        cast: dict[tuple[bool, int, int], float] = defaultdict(lambda: 0.5)
        cast.update({(vote > 0, labeler, vote): 3.0 for labeler in range(len(LABELERS)) for vote in (1, -1)})
        for pattern, n in votes.items():
            for personal in (True, False):
                part = n * (chance[pattern] if personal else 1 - chance[pattern])
                weight[personal] += part
                for labeler, vote in enumerate(pattern):
                    cast[personal, labeler, vote] += part
        for pattern in votes:
            like = dict(weight)
            for personal in like:
                for labeler, vote in enumerate(pattern):
                    like[personal] *= cast[personal, labeler, vote] / (weight[personal] + 0.5)
            chance[pattern] = like[True] / (like[True] + like[False])
    return chance


def train(docs: DataFrame) -> dict[str, dict[str, dict[int, float]]]:
    """For each kind the log-odds of every feature value, learnt from all candidates; ``prior`` holds those of any.

    Votes and features have few values, so the driver gets a small table of counts.
    """

    def of_kind(kind: str) -> Column:
        return F.transform(kind, lambda c: F.struct(F.lit(kind).alias("kind"), *[c[n].alias(n) for n in (*LABELERS, "shape")]))

    one = _with_spans(docs.select("text")).select(F.inline(F.concat(*map(of_kind, CANDIDATES))))
    counted = one.groupBy("kind", *LABELERS, "shape").count().collect()
    return {kind: _odds([r for r in counted if r["kind"] == kind]) for kind in CANDIDATES}


def _odds(counted: list) -> dict[str, dict[int, float]]:
    votes: dict[tuple[int, ...], int] = defaultdict(int)
    for row in counted:
        votes[tuple(row[n] for n in LABELERS)] += row["count"]
    chance = estimate_reliability(votes)
    sums: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0.5, 0.5])
    total = [1.0, 1.0]
    for row in counted:
        yes = chance[tuple(row[n] for n in LABELERS)] * row["count"]
        for pair in (total, *(sums[f, row[f]] for f in FEATURES)):
            pair[0] += yes
            pair[1] += row["count"] - yes
    prior = log(total[0] / total[1])
    odds: dict[str, dict[int, float]] = {"prior": {0: prior}, **{f: {} for f in FEATURES}}
    for (feature, value), (yes, no) in sums.items():
        odds[feature][value] = log(yes / no) - prior
    return odds


def _accepted(kind: str, odds: dict[str, dict[int, float]]) -> Column:
    """The candidates that the classifier takes for personal.  Nothing is personal that no labeler votes for."""

    def is_personal(candidate: Column) -> Column:
        score = F.lit(odds["prior"][0])
        for feature in FEATURES:
            for value, weight in sorted(odds[feature].items()):
                score = score + F.when(candidate[feature] == value, weight).otherwise(0.0)
        return (score > 0) & (F.greatest(*[candidate[n] for n in LABELERS]) > 0)

    return F.filter(kind, is_personal)


def _listed(kinds: list[str]) -> Column:
    one = lambda kind: F.transform(kind, lambda m: F.concat_ws(":", F.lit(kind), m["start"], m["end"]))
    return F.array_join(F.concat(*[one(kind) for kind in kinds]), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Places of personal data in every whole text.

    Returns ``doc_id``, the number of checked matches of each kind, ``base_sha256`` over them, and
    ``spans``: those and the names, addresses, identity and local phone numbers that the classifiers accept, as
    ``kind:start:end``, in characters, the end exclusive.  A null text has none.  Each row stands for itself, whatever
    its ``doc_id``; other columns are ignored.
    """
    odds = train(docs)
    found = _with_spans(docs.select("doc_id", "text"))
    found = found.withColumns({kind: _accepted(kind, odds[kind]) for kind in CANDIDATES})
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(list(KINDS)), 256).alias("base_sha256"),
        _listed([*KINDS, *CANDIDATES]).alias("spans"),
    )

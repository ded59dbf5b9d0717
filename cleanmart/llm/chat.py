"""Rebuild conversations from their event logs and format them for training.

A log holds what happened, not what was said in the end: replies arrive in small pieces (``delta``), messages
are edited (``edit``) and replies are generated anew (``regenerate``).  Folding a conversation's events in
order gives its final messages, which are then written with marks around each turn.

A turn reads ``<|role|>text<|end|>``.  Marks inside texts and roles are told from real ones by a backslash
after their first character; each backslash already there gets one more, so texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
"""The role whose texts count for the training loss."""

_BEGIN, _AFTER_ROLE, _END = "<|", "|>", "<|end|>"


def _escape(text: Column, mark: str) -> Column:
    first, last = (rf"\{c}" if c == "|" else c for c in mark)
    return F.regexp_replace(text, rf"{first}(\\*){last}", rf"{mark[0]}\\$1{mark[1]}")


def _unescape(text: Column, mark: str) -> Column:
    first, last = (rf"\{c}" if c == "|" else c for c in mark)
    return F.regexp_replace(text, rf"{first}\\(\\*){last}", rf"{mark[0]}$1{mark[1]}")


def fold_events(log: DataFrame) -> DataFrame:
    """The final messages of each conversation: ``conv_id`` and ``messages``, an array of (message, role, text).

    ``log`` has the columns ``conv_id``; ``message``, which orders a conversation's messages; ``seq``, which orders
    its events; ``kind``; ``role`` and ``text``.  A ``delta`` adds its text to the message, ``edit`` and ``regenerate``
    start the message over with theirs.  ``regenerate`` also drops what the messages after it held by then, as they
    answered the old one.  Any other kind, or none, counts as ``delta``.

    The last role given is the message's.  A null text adds nothing.  Events that are equal in ``seq`` follow
    the order of their kinds and texts.  Conversations without an id form one.
    """
    anew = F.col("kind").isin("edit", "regenerate")
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    # All steps group within a conversation, so its events move once.
    messages = log.repartition("conv_id").groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(event)).alias("events"),
        F.max(F.when(anew, event)).alias("start"),
        F.max("seq").alias("latest"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("regenerated"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
    )
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    messages = messages.withColumn("cut", F.max("regenerated").over(before)).where("cut IS NULL OR latest > cut")
    counts = lambda e: (F.col("start").isNull() | (e >= F.col("start"))) & (F.col("cut").isNull() | (e["seq"] > F.col("cut")))
    valid = F.filter("events", counts)
    text = F.array_join(F.transform(valid, lambda e: e["text"]), "")
    final = messages.select("conv_id", F.struct("message", "role", text.alias("text")).alias("m"))
    return final.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """Write conversations out: ``conv_id`` and ``segments``, an array of (text, trained).

    The segments' texts in a row are the formatted conversation.  Those that are ``trained`` hold the assistant's
    texts, marks around them excluded, and make up the loss mask.  A null role is empty.
    """

    def turn(m: Column) -> Column:
        role = _escape(_escape(F.coalesce(m["role"], F.lit("")), _BEGIN), _AFTER_ROLE)
        parts = [
            (F.concat(F.lit(_BEGIN), role, F.lit(_AFTER_ROLE)), F.lit(False)),
            (_escape(m["text"], _BEGIN), F.coalesce(m["role"] == TRAINED_ROLE, F.lit(False))),
            (F.lit(_END), F.lit(False)),
        ]
        return F.array(*[F.struct(text.alias("text"), trained.alias("trained")) for text, trained in parts])

    return conversations.select("conv_id", F.flatten(F.transform("messages", turn)).alias("segments"))


def formatted(segments: Column | str) -> Column:
    """The conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column | str) -> Column:
    """All text under the loss mask as it was said, without escapes."""
    own = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(own, lambda s: _unescape(s["text"], _BEGIN)), "")


def read_turns(text: Column | str) -> Column:
    """The turns of a formatted conversation, as an array of (role, text) without escapes."""

    def turn(part: Column) -> Column:
        sides = F.split(part, r"\|>", 2)
        role = F.substring(sides[0], F.lit(len(_BEGIN) + 1), F.char_length(sides[0]))
        role = _unescape(_unescape(role, _AFTER_ROLE), _BEGIN)
        return F.struct(role.alias("role"), _unescape(sides[1], _BEGIN).alias("text"))

    parts = F.split(text, r"<\|end\|>", -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def summarize(rendered: DataFrame) -> DataFrame:
    """Read conversations back from their formatted texts: sizes and digests of their turns and loss masks.

    ``turns_sha256`` is over role and text of every turn, each followed by a line end; ``loss_sha256`` over the
    text under the mask.
    """
    read = rendered.select("conv_id", formatted("segments").alias("text"), trained_text("segments").alias("loss"))
    read = read.withColumn("turns", read_turns("text"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"),
    )

"""A manifest that proves every row of a data set: Merkle trees built by butterfly exchange.

Each row is a leaf.  The leaves of a group, in order, are hashed in runs of ``FANOUT``, those hashes
again, and so on until one is left: the group's root.  The roots of all groups form the last tree.

A partition holds an aligned stretch of ``FANOUT ** BLOCK_LEVELS`` leaves and builds the tree over them
alone.  Above that, partitions meet in groups of ``FANOUT``: in each round every partition meets one
from each neighbouring subtree, all hash the roots they bring, and so each comes to know its next
ancestor and the siblings on the way.  The rounds grow with the logarithm of the number of partitions,
no task ever holds more than a stretch, and there is no pass back down to hand out proofs.

A proof is a list of steps from leaf to root: a node's ``place`` in its run and its ``siblings``, the
digests of the run's other nodes from left to right.  With it, anyone who holds one row can recompute the
root, and a changed row gives another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cleanmart.session import checkpoint_root

FANOUT = 8
BLOCK_LEVELS = 4

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
"""What a document's leaf covers, in this order."""

_HEX = 64
_STEP = "array<struct<place:int,siblings:string>>"


def digest(value: Column) -> Column:
    """Lower-case hex SHA-256."""
    return F.sha2(value, 256)


def leaf_digest(*fields: Column | str) -> Column:
    """One digest over all fields; each is preceded by its size, so no two rows read alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return digest(F.concat(*parts))


def _nodes(size: Column, span: int) -> Column:
    """Nodes of a level whose nodes cover ``span`` leaves each."""
    return F.ceil(size / span).cast("long")


def _steps(*steps: Column) -> Column:
    """The steps that exist."""
    return F.filter(F.array(*steps), lambda s: s.isNotNull()).cast(_STEP)


def _order(rows: DataFrame) -> DataFrame:
    """Number each group's rows from 0 by ``key`` (``position``) and the groups themselves (``tree``)."""
    spread = rows.repartitionByRange("group", "key", "leaf").sortWithinPartitions("group", "key", "leaf")
    spread = spread.checkpoint().withColumn("line", F.monotonically_increasing_id())
    part = F.shiftright("line", 33).alias("part")
    parts = spread.groupBy(part, "group").agg(F.min("line").alias("start"), F.count("*").alias("rows"))
    before = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("earlier", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    # One row for each group and one for each partition that holds some of it.
    groups = parts.groupBy("group").agg(F.sum("rows").alias("size"))
    groups = groups.withColumn("tree", F.row_number().over(Window.orderBy("group")).cast("long") - 1)
    parts = parts.withColumnRenamed("group", "of").join(groups, F.col("of").eqNullSafe(F.col("group"))).drop("group")
    same = (F.shiftright("line", 33) == F.col("part")) & F.col("of").eqNullSafe(F.col("group"))
    placed = spread.join(parts, same)
    return placed.withColumn("position", F.col("line") - F.col("start") + F.col("earlier"))


def _stretches(placed: DataFrame, levels: int) -> DataFrame:
    """One row for each aligned stretch of leaves: its rows, and the digests of every level over them."""
    span = FANOUT**levels
    rows = F.array_sort(F.collect_list(F.struct("position", "leaf", "row")))
    found = placed.groupBy("tree", "size", F.floor(F.col("position") / span).alias("place")).agg(rows.alias("rows"))
    found = found.withColumn("level_0", F.transform("rows", lambda r: r["leaf"]))
    for level in range(levels):
        below = F.col(f"level_{level}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int"))
        merged = F.transform(runs, lambda i: digest(F.array_join(F.slice(below, i * FANOUT + 1, FANOUT), "")))
        more = _nodes(F.col("size"), FANOUT**level) > 1
        found = found.withColumn(f"level_{level + 1}", F.when(more, merged).otherwise(below))
    return found


def _climb_stretch(row: Column, levels: int) -> Column:
    """The steps from a leaf to the root of its stretch."""
    index = row["position"] % FANOUT**levels
    steps = []
    for level in range(levels):
        node = F.floor(index / FANOUT**level)
        place = (node % FANOUT).cast("int")
        run = F.slice(f"level_{level}", (node - place + 1).cast("int"), FANOUT)
        others = F.concat(F.slice(run, F.lit(1), place), F.slice(run, place + 2, F.lit(FANOUT)))
        more = _nodes(F.col("size"), FANOUT**level) > 1
        steps.append(F.when(more, F.struct(place.alias("place"), F.array_join(others, "").alias("siblings"))))
    return _steps(*steps)


def exchange(nodes: DataFrame) -> DataFrame:
    """Give every node of ``nodes(tree, place, size, digest)`` its tree's ``root`` and the steps up to it.

    ``size`` is the tree's number of nodes, whose places count from 0.  In a round, nodes meet that
    have the same offset inside neighbouring subtrees.  A last subtree that is smaller than the others
    sends copies to the offsets it lacks.
    """
    state = nodes.withColumn("steps", F.array().cast(_STEP))
    largest = nodes.agg(F.max("size")).first()[0] or 0
    span = 1
    while span < largest:
        state = state.withColumns({"node": F.floor(F.col("place") / span), "offset": F.col("place") % span})
        own_size = F.least(F.lit(span).cast("long"), F.col("size") - F.col("node") * span)
        alone = F.col("node") % FANOUT == 0
        meets = F.when(alone, F.array("offset")).otherwise(F.sequence("offset", F.lit(span - 1).cast("long"), own_size))
        state = state.withColumn("meet", F.explode(meets))
        table = Window.partitionBy("tree", F.floor(F.col("node") / FANOUT), "meet")
        met = F.array_sort(F.collect_list(F.struct("node", "digest")).over(table))
        state = state.withColumn("met", met).where("meet = offset")
        others = F.filter("met", lambda m: m["node"] != F.col("node"))
        joined = lambda members: F.array_join(F.transform(members, lambda m: m["digest"]), "")
        step = F.struct((F.col("node") % FANOUT).cast("int").alias("place"), joined(others).alias("siblings"))
        more = _nodes(F.col("size"), span) > 1
        state = state.select(
            "tree", "place", "size",
            F.when(more, digest(joined(F.col("met")))).otherwise(F.col("digest")).alias("digest"),
            F.when(more, F.concat("steps", _steps(step))).otherwise(F.col("steps")).alias("steps"),
        )
        span *= FANOUT
    return state.withColumnRenamed("digest", "root")


def build_manifest(docs: DataFrame, extra: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Prove every document: ``doc_id``, ``leaf``, ``subroot`` (of its language), ``root`` and ``proof``.

    Documents form a tree for each ``lang``, by ascending ``doc_id``; the languages' roots, null first, form
    the tree on top.  ``extra`` names more columns, computed from ``docs``, that ride along.

    A null field counts as such and differs from an empty one.  Rows without a ``doc_id`` come first; rows
    that share one follow the order of their leaves.  An empty table has no proofs and no root.
    """
    checkpoint_root(docs.sparkSession)
    row = F.struct("doc_id", *[c.alias(name) for name, c in (extra or {}).items()])
    rows = docs.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf_digest(*FIELDS).alias("leaf"), row.alias("row"))
    stretches = _stretches(_order(rows), block_levels).checkpoint()
    blocks = _nodes(F.col("size"), FANOUT**block_levels)
    top = F.col(f"level_{block_levels}")[0]
    upper = exchange(stretches.select("tree", "place", blocks.alias("size"), top.alias("digest"))).checkpoint()
    trees = upper.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("root").alias("digest"))
    last = exchange(trees.withColumn("size", F.lit(trees.count()).cast("long")))
    last = last.select(F.col("place").alias("tree"), F.col("steps").alias("last_steps"), F.col("root").alias("data_root"))
    climbed = upper.select("tree", "place", "root", "steps").join(last, "tree")
    proven = stretches.join(climbed, ["tree", "place"])
    entry = F.transform("rows", lambda r: F.struct(r["row"].alias("row"), r["leaf"].alias("leaf"), _climb_stretch(r, block_levels).alias("low")))
    listed = proven.select("root", "steps", "last_steps", "data_root", F.explode(entry).alias("e"))
    return listed.select(
        "e.row.*", "e.leaf", F.col("root").alias("subroot"), F.col("data_root").alias("root"),
        F.concat("e.low", "steps", "last_steps").alias("proof"),
    )


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and its proof give."""

    def up(node: Column, step: Column) -> Column:
        cut = step["place"] * _HEX
        left = F.substring(step["siblings"], F.lit(1), cut)
        return digest(F.concat(left, node, F.substring(step["siblings"], cut + 1, F.lit(FANOUT * _HEX))))

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, up)


def proof_digest(proof: Column | str) -> Column:
    """One digest over all siblings of a proof, from leaf to root."""
    return digest(F.array_join(F.transform(proof, lambda s: s["siblings"]), ""))


def verify(manifest: DataFrame, found: str = "leaf") -> DataFrame:
    """Add ``folded_root``, what the leaf digest in column ``found`` leads to, and whether it is the root.

    A row whose content has changed since the manifest was built is not ``verified``.
    """
    folded = manifest.withColumn("folded_root", fold(found, "proof"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))

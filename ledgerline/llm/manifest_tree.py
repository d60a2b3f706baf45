"""A manifest of hash trees over a dataset, with a proof for every record that it belongs to it.

The records of a group are the leaves of a binary tree of SHA-256 digests, and the roots of all groups
are the leaves of one more. Every node is labelled with the interval of leaf ranks below it. An
ancestor of a leaf is a node whose interval contains the leaf's rank, and what a parent's interval
has besides a node's own is the sibling's, so joins find all proofs at once.

Levels are handled in bands of 8. A node looks for ancestors in its own band only, and the band's top
nodes look in the next one, so no node meets more than 256 others however large the tree is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import written
from ledgerline.operators.ranking import sequence_by

BAND = 8


def _sha256(*texts: Column) -> Column:
    return F.sha2(F.concat(*[F.coalesce(t, F.lit("")) for t in texts]), 256)


def record_digest(*values: Column) -> Column:
    """SHA-256 (lower-case hex) of the values in a row, each after its length in bytes; null is ``-``.

    The lengths keep records apart whose values only read alike when joined.
    """
    texts = [v.cast("string") for v in values]
    return _sha256(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a binary tree."""
    return F.when(leaves > 1, F.length(F.bin(leaves - 1))).otherwise(0)


def _parents(below: Column, level: int) -> Column:
    """The parents of an array of neighbouring nodes, two by two. A last one without a partner has a parent too."""

    def parent(k: Column) -> Column:
        left, right = F.get(below, 2 * k), F.get(below, 2 * k + 1)
        return F.struct(
            F.lit(level).alias("level"),
            left["first"].alias("first"),
            left["last"].alias("middle"),
            F.coalesce(right["last"], left["last"]).alias("last"),
            _sha256(left["digest"], right["digest"]).alias("digest"),
            left["digest"].alias("left"),
            right["digest"].alias("right"),
        )

    return F.transform(F.sequence(F.lit(0), F.shiftright(F.size(below) - 1, 1)), parent)


def _grown(nodes: DataFrame, base: int) -> DataFrame:
    """The nodes of the band above ``nodes``, which lie on level ``base``."""
    block = F.shiftright("first", base + BAND).alias("block")
    grown = nodes.groupBy("tree", "height", block).agg(F.sort_array(F.collect_list(F.struct("first", "last", "digest"))).alias("level0"))
    levels = [f"level{k}" for k in range(BAND + 1)]
    for k, (below, name) in enumerate(zip(levels, levels[1:], strict=False), base + 1):
        grown = grown.withColumn(name, F.when(F.col("height") >= k, _parents(F.col(below), k)))
    return grown.select("tree", "height", F.inline(F.flatten(F.filter(F.array(*levels[1:]), lambda level: level.isNotNull()))))


def grow(leaves: DataFrame) -> list[DataFrame]:
    """All inner nodes of the trees of ``leaves`` (``tree``, ``height``, ``first``, ``last``, ``digest``), by band.

    A node has its ``level``, the interval from ``first`` to ``last`` of leaf ranks below it, the last
    rank below its left child (``middle``), and the digests of both children.
    """
    bands, nodes = [], leaves
    for base in range(0, leaves.agg(F.max("height")).first()[0] or 0, BAND):
        bands.append(written(_grown(nodes.where(F.col("height") > base), base)))
        nodes = bands[-1].where(F.col("level") == base + BAND)
    return bands


def _band_steps(nodes: DataFrame, band: DataFrame, base: int) -> DataFrame:
    """For each node on level ``base``: its sibling, and those of its ancestors inside ``band``."""
    levels = F.sequence(F.lit(base + 1), F.least("height", F.lit(base + BAND)))
    own = nodes.where(F.col("height") > base).select("tree", "first", F.explode(levels).alias("level")).alias("own")
    above = band.alias("above")
    bucket = "shiftright({0}.first, {0}.level)"
    contained = (
        (F.col("own.tree") == F.col("above.tree"))
        & (F.col("own.level") == F.col("above.level"))
        & (F.expr(bucket.format("own")) == F.expr(bucket.format("above")))
        & F.col("own.first").between(F.col("above.first"), F.col("above.last"))
    )
    is_left = F.col("own.first") <= F.col("above.middle")
    step = F.struct(
        "own.level",
        F.when(is_left, "").otherwise(F.col("left")).alias("before"),
        F.when(is_left, F.coalesce("right", F.lit(""))).otherwise("").alias("after"),
    )
    # Too large to broadcast in earnest, so small inputs take the same way. So do leaves and their steps.
    return own.join(above.hint("merge"), contained).groupBy("own.tree", "own.first").agg(F.sort_array(F.collect_list(step)).alias("steps"))


def steps_to_root(leaves: DataFrame, bands: list[DataFrame]) -> DataFrame:
    """``tree``, ``first`` and ``steps`` of every leaf that has a node above it.

    A step holds the sibling's digest as ``before`` or ``after``, by its side; the other is empty, and
    both are if there is no sibling.
    """
    found = None
    for k in reversed(range(len(bands))):
        base = k * BAND
        nodes = bands[k - 1].where(F.col("level") == base) if k else leaves
        steps = _band_steps(nodes, bands[k], base)
        if found is not None:
            rest = found.select("tree", F.shiftright("first", base + BAND).alias("block"), F.col("steps").alias("rest"))
            steps = steps.withColumn("block", F.shiftright("first", base + BAND)).join(rest.hint("merge"), ["tree", "block"], "left")
            steps = steps.select("tree", "first", F.coalesce(F.concat("steps", "rest"), "steps").alias("steps"))
        found = steps
    return found


def _rooted(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with the ``steps`` to the ``root`` of their tree, and each tree's root alone."""
    bands = grow(leaves)
    ends = [leaves.where("height = 0"), *[band.where("level = height") for band in bands]]
    roots = written(reduce(DataFrame.unionByName, [nodes.select("tree", F.col("digest").alias("root")) for nodes in ends]))
    none = F.array().cast("array<struct<level:int,before:string,after:string>>")
    if not bands:
        return leaves.join(roots, "tree").withColumn("steps", none), roots
    found = leaves.join(steps_to_root(leaves, bands).hint("merge"), ["tree", "first"], "left").join(roots, "tree")
    return found.withColumn("steps", F.coalesce("steps", none)), roots


def with_proofs(records: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``records`` with ``proof``: the ``subroot`` of their group, the ``root`` of all, and the ``steps`` there.

    Leaves follow each other by ``order``, nulls first, and groups by name in the order of their
    bytes, null first. Records that are equal in ``order`` follow their ``digest``; repeated records
    have a leaf each. An input column ``proof`` is replaced. An empty table has no proofs.
    """
    named = written(records.drop("proof").select(F.struct(*[c for c in records.columns if c != "proof"]).alias("record")))
    named = named.withColumn("group", F.col("record")[group])
    trees = named.groupBy("group").agg(F.count("*").alias("leaves"))
    trees = written(sequence_by(trees, [F.col("group").asc_nulls_first()], "tree").withColumn("height", _height(F.col("leaves"))))
    placed = named.join(trees, named["group"].eqNullSafe(trees["group"])).select("record", "tree", "height", F.col("record")[digest].alias("digest"))
    numbered = sequence_by(placed, [F.col("tree"), F.col("record")[order].asc_nulls_first(), F.col("digest")])
    starts = numbered.groupBy("tree").agg(F.min("seq").alias("start"))
    rank = F.col("seq") - F.col("start")
    leaves = written(numbered.join(starts, "tree").select("record", "tree", "height", rank.alias("first"), rank.alias("last"), "digest"))

    proved, roots = _rooted(leaves)
    rank = F.col("tree") - 1
    top = roots.select(F.lit(0).cast("long").alias("tree"), _height(F.lit(roots.count())).alias("height"), rank.alias("first"), rank.alias("last"), F.col("root").alias("digest"))
    above = written(_rooted(top)[0]).select((F.col("first") + 1).alias("tree"), F.col("root").alias("top"), F.col("steps").alias("last_steps"))
    proof = F.struct(F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("steps", "last_steps").alias("steps"))
    return proved.join(above, "tree").select("record.*", proof.alias("proof"))


def folded(digest: Column, steps: Column) -> Column:
    """The root that follows from a leaf's ``digest`` and its ``steps``; another record gives another root."""
    return F.aggregate(steps, digest, lambda below, step: _sha256(step["before"], below, step["after"]))


def siblings_digest(steps: Column) -> Column:
    """SHA-256 of all siblings' digests in a row, from the leaf up."""
    return _sha256(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""))

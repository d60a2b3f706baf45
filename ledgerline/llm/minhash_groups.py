"""Near-duplicate groups by MinHash, with the similarity of every link confirmed on whole shingle sets.

Each of 240 universal hash functions is applied to all shingles of a text, and of its minimum one byte
is kept. Six of these bytes are a band. Texts that agree in a whole band share a bucket; at a
similarity of 0.8 a pair misses all 40 buckets about once in 200,000 times.

Not all pairs of a bucket are compared. First each member is compared with one that shares many and long
buckets, so lies near the centre of its group. This connects most of a large group of copies at about one
comparison a member. Then only members that this left outside their bucket's largest group are compared
with all others there: pair by pair in short buckets, block by block in long ones. No link is lost that
would join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected
from ledgerline.llm.tables import per_text, written
from ledgerline.llm.text import LOWER_ASCII, run_hashes, word_codes
from ledgerline.operators.ranking import sequence_by

BANDS, ROWS = 40, 6
JUMPS = 2  # from centre to centre; each doubles the number of links that are followed
SHORT = 16  # members of a bucket whose pairs are compared one by one
BLOCK = 512  # members of longer buckets compared in one go
MARGIN = 12  # percent by which the share of equal minima may fall below the similarity: over 4 standard deviations
_CHUNK = 256


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words of a text, ASCII capitals lowered.

    A text of fewer words is one run; one without words, or null, has none.
    """
    codes = word_codes((text or b"").translate(LOWER_ASCII).split())
    return np.unique(run_hashes(codes, min(size, len(codes)))) if len(codes) else codes


def _functions() -> np.ndarray:
    """Odd factors and shifts of the hash functions, in two rows."""
    drawn = np.random.default_rng(11).integers(0, 1 << 32, (2, BANDS * ROWS), np.uint64).astype(np.uint32)
    drawn[0] |= np.uint32(1)
    return drawn


def signature(found: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """The bands of a set: a long each, of one byte of the minimum of each of its functions over all shingles."""
    factors, shifts = functions
    codes = (found >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(codes), _CHUNK):
        values = codes[at : at + _CHUNK] * factors
        values += shifts
        np.minimum(least, values.min(axis=0), out=least)
    bands = np.zeros((BANDS, 8), np.uint8)
    bands[:, :ROWS] = (least >> np.uint32(4)).reshape(BANDS, ROWS)
    return bands.view(np.int64).ravel()


def signatures(docs: DataFrame, size: int = 2) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (a checksum of the whole set) and ``bands`` of every whole text."""
    functions = _functions()

    @F.arrow_udf("struct<n_shingles:long,content:binary,bands:array<long>>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, contents, bands = [], [], []
        for text in texts:
            found = shingles(text.as_py(), size)
            sizes.append(len(found))
            contents.append(xxhash.xxh3_128_digest(found.tobytes()))
            bands.append(signature(found, functions))
        offsets = pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS)
        values = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(bands) if bands else [], pa.int64()))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()), values], ["n_shingles", "content", "bands"])

    return docs.select("doc_id", per_text(sign).alias("s")).select("doc_id", "s.*")


def _whole_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The ``wanted`` sets with ``found``, all their shingles, read again from the text of their first document."""

    @F.arrow_udf("struct<content:binary,found:binary>")
    def read(texts: pa.Array) -> pa.Array:
        found = [shingles(text.as_py(), size).tobytes() for text in texts]
        return pa.StructArray.from_arrays([pa.array(map(xxhash.xxh3_128_digest, found), pa.binary()), pa.array(found, pa.binary())], ["content", "found"])

    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    # An id can stand for several texts; the checksum tells which one is meant.
    return texts.select(per_text(read).alias("s")).select("s.*").join(wanted, "content").dropDuplicates(["id"]).select("id", "n_shingles", "bands", "found")


def _bucket_members(sets: DataFrame) -> DataFrame:
    """``bucket`` and ``id`` of all sets that share a bucket, and how many do (``size``).

    ``seq`` is their place when buckets stand in a row.
    """
    index = sets.select("id", F.posexplode("bands").alias("band", "value")).select("id", F.xxhash64("band", "value").alias("bucket"))
    shared = index.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("size")).where("a < b").select("bucket", "size")
    members = index.join(written(shared), "bucket")
    return written(sequence_by(members, [F.col("bucket"), F.col("id")]))


def _centres(members: DataFrame) -> DataFrame:
    """Members (``a``) with the centre (``b``) that they meet in most buckets.

    A bucket's centre is its member whose buckets are longest. Centres of centres have longer buckets
    still, so following them never leads back.
    """
    weights = members.groupBy("id").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "id").groupBy("bucket").agg(F.max(F.struct("weight", "id")).alias("centre"))
    times = members.join(centres, "bucket").where("id <> centre.id").groupBy("id", "centre").agg(F.count("*").alias("times"))
    return times.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("times", "centre")).alias("most")).select("a", F.col("most.centre.id").alias("b"))


def _roots(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the centre that a few ``links`` to centres lead to."""
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    for _ in range(JUMPS):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")))
    return roots


def _open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of buckets whose members don't all have the same of the ``roots``.

    Each has its ``root``, the root of ``most`` members of the bucket, how many have ``others``, and the
    bucket's ``start`` and ``end``.
    """
    rooted = written(members.drop("size").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")))
    counts = rooted.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.min("seq").alias("start"), F.max("seq").alias("end"))
    buckets = counts.groupBy("bucket").agg(
        F.max_by("root", F.struct("n", "root")).alias("most"),
        (F.sum("n") - F.max("n")).alias("others"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    return written(rooted.join(buckets.where("others > 0"), "bucket"))


def _met(members: DataFrame, places: Column) -> DataFrame:
    """Members outside their bucket's largest group (``id``) with those of other groups at ``places`` (``other``)."""
    seeking = members.where("root <> most").select("bucket", "id", "root", F.explode(places).alias("seq"))
    partner = members.select("bucket", "seq", F.col("id").alias("other"), F.col("root").alias("other_root"))
    return seeking.join(partner, ["bucket", "seq"]).where("root <> other_root").select("id", "other")


def _in_order(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _links_in_blocks(members: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Links between different groups in long buckets: all members against those outside the largest group.

    Both sides are dealt into blocks, so a task holds two blocks at a time whatever a bucket's length.
    Of the links in a pair of blocks, enough are returned to connect what all of them do.
    """

    def compare(rows: pa.Table) -> pa.Table:
        ids, roots, seeks = (rows[name].to_numpy() for name in ("id", "root", "seeks"))
        sets = [np.frombuffer(found.as_py(), np.uint64) for found in rows["found"]]
        held = np.flatnonzero(~seeks)
        sizes = np.array([len(sets[k]) for k in held])
        codes = np.concatenate([sets[k] for k in held]) if len(held) else np.empty(0, np.uint64)
        order = np.argsort(codes)
        codes, owners = codes[order], np.repeat(np.arange(len(held)), sizes)[order]
        above = {int(root): int(root) for root in roots}

        def top(root: int) -> int:
            while above[root] != root:
                above[root] = root = above[above[root]]
            return root

        links = []
        for k in np.flatnonzero(seeks):
            starts, ends = np.searchsorted(codes, sets[k], "left"), np.searchsorted(codes, sets[k], "right")
            found = [owners[a:b] for a, b in zip(starts, ends, strict=True) if b > a]
            shared = np.bincount(np.concatenate(found), minlength=len(held)) if found else np.zeros(len(held), int)
            for other in held[100 * shared >= percent * (len(sets[k]) + sizes - shared)]:
                a, b = top(int(roots[k])), top(int(roots[other]))
                if a != b:
                    above[a] = b
                    links.append((int(ids[k]), int(ids[other])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    blocks = F.ceil((F.col("end") - F.col("start") + 1) / BLOCK)
    parts = F.ceil(F.col("others") / BLOCK)
    every = [F.explode(F.sequence(F.lit(0).cast("long"), n - 1)) for n in (blocks, parts)]
    own = [F.floor((F.col("seq") - F.col("start")) / BLOCK), F.pmod(F.xxhash64("id"), parts)]
    held = members.select("bucket", "id", "root", F.lit(False).alias("seeks"), own[0].alias("block"), every[1].alias("part"))
    seeking = members.where("root <> most").select("bucket", "id", "root", F.lit(True).alias("seeks"), every[0].alias("block"), own[1].alias("part"))
    return held.unionByName(seeking).join(whole.select("id", "found"), "id").groupBy("bucket", "block", "part").applyInArrow(compare, "a long, b long")


def _equal_minima(left: pa.Array, right: pa.Array) -> pa.Array:
    a, b = (side.flatten().to_numpy().view(np.uint8).reshape(len(side), BANDS, 8)[:, :, :ROWS] for side in (left, right))
    return pa.array((a == b).sum(axis=(1, 2)).astype(np.int64))


def _shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    sides = ((np.frombuffer(value.as_py(), np.uint64) for value in pair) for pair in zip(left, right, strict=True))
    return pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in sides], pa.int64())


def _of_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with the columns of both their sets, ending in ``_a`` and ``_b``."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _confirmed(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets have ``percent`` or more of their union in common."""
    equal = F.arrow_udf(_equal_minima, "long")("bands_a", "bands_b")
    likely = _of_both(pairs, whole, "n_shingles", "bands").where(
        (100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
        & (100 * equal >= (percent - MARGIN) * BANDS * ROWS)
    )
    shared = F.arrow_udf(_shared_shingles, "long")("found_a", "found_b")
    compared = _of_both(likely.select("a", "b", (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("both")), whole, "found").withColumn("shared", shared)
    return written(compared.where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("a", "b"))


def _connected_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``sets`` with the ``root`` that all sets have in common which chains of similar sets connect."""
    members = _bucket_members(sets)
    whole = written(_whole_sets(docs, sets.join(members.select("id").distinct(), "id", "left_semi"), size))
    links = _confirmed(_centres(members), whole, percent)
    roots = _roots(links)
    left = _open_members(members, roots)
    long = F.col("end") - F.col("start") >= SHORT
    few = _in_order(_met(left.where(~long), F.sequence("start", "end")))
    links = links.unionByName(_confirmed(few, whole, percent)).unionByName(written(_links_in_blocks(left.where(long), whole, percent)))
    # Most links lie below one root. Only those between roots are left to follow.
    for side in "ab":
        links = links.join(roots.withColumnsRenamed({"id": side, "root": "above"}), side, "left").withColumn(side, F.coalesce("above", side)).drop("above")
    tops = connected(links).select(F.col("node").alias("root"), F.col("root").alias("top"))
    rooted = sets.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    return rooted.join(tops, "root", "left").withColumn("root", F.coalesce("top", "root")).drop("top")


def groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to, for each row.

    A text's set holds its distinct runs of ``size`` words. Texts are linked if ``percent`` or more of
    the union of their sets is in both. Documents with equal sets count as one, however many there are.
    Texts without words are linked with nothing. Repeated rows stay. A null ``doc_id`` names no group:
    ``component_id`` is null only where every document of a group has none.
    """
    signed = written(signatures(docs, size).withColumn("row", F.monotonically_increasing_id()))
    same = signed.where("n_shingles > 0").groupBy("content")
    sets = written(same.agg(F.min("row").alias("id"), F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands")))
    rooted = _connected_sets(docs, sets, size, percent)
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("content", "component_id")
    found = signed.select("doc_id", "n_shingles", "content").join(written(named), "content", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

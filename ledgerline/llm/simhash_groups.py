"""Near-duplicate groups by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most 4 bits agree in at least 4 of their 8 bytes. An inverted
index on single bytes would put a 256th of all documents into each list, so the lists here are keyed
on four byte positions and their values: every pair to be found shares at least one of the 70.
Within a list the shared bytes of a pair are counted, and the bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected
from ledgerline.llm.tables import per_text, written
from ledgerline.llm.text import LOWER_ASCII

SEED = 42
MAX_BITS = 4
SHARED = 4
# A list longer than this is split by half-bytes. Members of the lists that result differ in 16
# bits only, so those can't be longer.
LONGEST_LIST = 1 << 16
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> bytes:
    """SimHash of the lower-cased text's runs of ``shingle`` words, repeats included, as 8 bytes.

    A text of fewer words is one run; one without words, or null, has only zero bits.
    """
    words = (text or b"").translate(LOWER_ASCII).split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), _CHUNK):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans[at : at + _CHUNK]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(spans)).tobytes()


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every whole text."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        found = b"".join(fingerprint(text.as_py(), shingle) for text in texts)
        return pa.array(np.frombuffer(found, ">i8").astype(np.int64))

    return docs.select("doc_id", per_text(simhash).alias("fingerprint"))


def _position_masks(width: int, over: int = (1 << 64) - 1) -> list[int]:
    """For each choice of 4 of the 8 fields of ``width`` bits among the bits of ``over``: their bits."""
    bits = [1 << b for b in range(63, -1, -1) if over >> b & 1]
    fields = [sum(bits[at : at + width]) for at in range(0, len(bits), width)]
    return [sum(chosen) for chosen in combinations(fields, SHARED)]


BYTE_MASKS = _position_masks(8)


def _forest(members: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of close members that connect the same members as all close pairs do."""
    pairs, left = [np.empty((0, 2), np.uint64)], members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = left[near]
                pairs.append(np.column_stack([np.full(len(found), at), found]))
                reached.extend(found)
                left = left[~near]
    return np.concatenate(pairs)


def _in_first_list(pairs: np.ndarray, mask: int) -> np.ndarray:
    """Whether ``mask`` covers the first four bytes that a pair shares.

    Each pair is kept in the first list that holds it. That list connects both members too, so no
    group falls apart, and a pair isn't reported up to 70 times.
    """
    equal = (pairs[:, 0] ^ pairs[:, 1]).astype(">u8").view(np.uint8).reshape(-1, 8) == 0
    tally = np.cumsum(equal, axis=1)
    wanted = np.frombuffer(mask.to_bytes(8, "big"), np.uint8) != 0
    return (tally[:, -1] >= SHARED) & ((equal & (tally <= SHARED)) == wanted).all(axis=1)


def _scan_lists(index: DataFrame, max_bits: int, longest: int | None) -> DataFrame:
    """Links ``a``-``b`` within each list of ``index`` (``list``, ``shared``, ``fingerprint``).

    Lists pass one after the other in sorted order. The members of a list longer than ``longest``
    come back as ``a`` with their list's number and no ``b``.
    """

    def links(rows: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(rows)]))
        several = ends - starts > 1
        found = [np.empty((0, 2), np.uint64)]
        for start, end in zip(starts[several], ends[several], strict=True):
            pairs = _forest(rows[start:end, 2].astype(np.uint64), max_bits)
            if longest is not None:
                pairs = pairs[_in_first_list(pairs, BYTE_MASKS[rows[start, 0]])]
            found.append(pairs)
        a, b = np.concatenate(found).astype(np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "list"])

    def unscanned(rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(rows[:, 2]), pa.nulls(len(rows), pa.int64()), pa.array(rows[:, 0])], ["a", "b", "list"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, too_long = np.empty((0, 3), np.int64), None
        for batch in batches:
            rows = np.concatenate([held, np.column_stack([column.to_numpy() for column in batch.columns])])
            if too_long is not None:
                more = (rows[:, :2] == too_long).all(axis=1)
                yield unscanned(rows[more])
                rows = rows[~more]
            if not len(rows):
                held = rows
                continue
            too_long = None
            last = int(np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1)))
            yield links(rows[:last])
            held = rows[last:]
            if longest is not None and len(held) > longest:
                too_long = held[0, :2].copy()
                yield unscanned(held)
                held = held[:0]
        yield links(held)

    together = index.repartition("list", "shared").sortWithinPartitions("list", "shared")
    return together.mapInArrow(scan, "a long, b long, list long")


def _split_lists(members: DataFrame) -> DataFrame:
    """An index of the members of long lists, by four of the eight half-bytes that may differ."""
    every = (1 << 64) - 1
    finer = np.array([[m | shared for m in _position_masks(4, every ^ shared)] for shared in BYTE_MASKS], np.uint64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, prints = (batch.column(name).to_numpy() for name in ("list", "a"))
            for k in range(finer.shape[1]):
                shared = (prints.astype(np.uint64) & finer[lists, k]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(lists * finer.shape[1] + k), pa.array(shared), pa.array(prints)], ["list", "shared", "fingerprint"])

    return members.select("a", "list").mapInArrow(keys, "list long, shared long, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, longest: int = LONGEST_LIST) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``fingerprint`` values that connect all within ``max_bits`` bits.

    ``max_bits`` is at most 4. Not every close pair is listed, but the pairs listed are close and
    connect whatever the close pairs connect.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    signed = [m - (1 << 64) if m >> 63 else m for m in BYTE_MASKS]
    index = prints.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("list", "shared"),
        "fingerprint",
    ).select(F.col("list").cast("long"), "shared", "fingerprint")
    found = written(_scan_lists(index, max_bits, longest))
    pairs, members = found.where("b IS NOT NULL"), found.where("b IS NULL")
    if not members.isEmpty():
        pairs = pairs.unionByName(_scan_lists(_split_lists(members), max_bits, None))
    return pairs.select("a", "b").distinct()


def groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` linked to a document.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and groups join
    all that links reach. Copies share a fingerprint, so each is compared once however often it
    occurs. Repeated rows stay. A null ``doc_id`` names no group: ``component_id`` is null only
    where every document of a group has none.
    """
    prints = written(prints.select("doc_id", "fingerprint"))
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected(close_pairs(first, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = first.join(roots, "fingerprint")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("linked_id")), "root")
    ids = written(
        first.join(named.select("fingerprint", "linked_id"), "fingerprint", "left").select(
            "fingerprint", F.coalesce("linked_id", "first_id").alias("component_id")
        )
    )
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")

"""Finds passages of benchmark texts in documents, so that a model isn't trained on its own test.

Questions and answers are cut into windows of words, and one Aho-Corasick automaton over these word
sequences reads each document once. Both sides are normalised alike; hits are reported at their
places in the original text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import cached_property
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.llm.tables import written

SIZE = 13
# Benchmark text per automaton, which takes about 150 times that in memory. A larger benchmark is
# searched for in several passes.
BLOCK_BYTES = 2_000_000

# ASCII letters and digits make words, and so does every character beyond ASCII.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7F]+")


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class Passages:
    """The windows of some benchmark items; a shorter item is one window as a whole."""

    def __init__(self, items: list[Row], size: int):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words((text or "").encode())]
            for at in range(max(1, len(words) - size + 1) if words else 0):
                self.windows[tuple(words[at : at + size])].add(item_id)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Built on first use. A Python worker keeps shared passages, and so this, from task to task."""
        found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in self.windows.items():
            found.add_word(window, (len(window), items))
        found.make_automaton()
        return found


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def _search(shared: Broadcast):
    """An Arrow function that adds the hits of the shared passages to those that earlier blocks found."""
    @F.arrow_udf("n_words long, items array<string>, words array<struct<start:int,end:int>>")
    def search(texts: pa.Array, items: pa.Array, words: pa.Array) -> pa.Array:
        known = shared.value
        rows = []
        for text, ids, ranges in zip(texts, items, words, strict=True):
            parts = normal_words(text.as_py() or b"")
            ids, ranges = set(ids.as_py()), [(r["start"], r["end"]) for r in ranges.as_py()]
            if known.windows and parts:
                for last, (length, found) in known.automaton.iter(tuple(map(known.numbers.get, parts, repeat(0)))):
                    ids |= found
                    ranges.append((last + 1 - length, last + 1))
            merged = [{"start": a, "end": b} for a, b in _merged(ranges)]
            rows.append({"n_words": len(parts), "items": sorted(ids - {None}), "words": merged})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("words", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return search.asNondeterministic()


def _places(texts: pa.Array, words: pa.Array) -> pa.Array:
    """Character offsets of ranges of words in the original text."""
    rows = []
    for text, ranges in zip(texts, words, strict=True):
        ranges = ranges.as_py()
        at = [m.span() for m in _WORD.finditer(text.as_py())] if ranges else []
        rows.append([{"start": at[r["start"]][0], "end": at[r["end"] - 1][1]} for r in ranges])
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def with_passages(docs: DataFrame, benchmark: DataFrame, size: int = SIZE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``found``: the benchmark passages in each whole text.

    ``found`` has ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (ids of
    the items with occurring windows, as sorted strings) and ``spans`` (character offsets of the
    hits). Null text has no words. An item without an id hits words but isn't listed; items without
    words never occur. Each row is judged by itself, so repeated rows and ids don't matter. Other
    columns pass through; an input column named ``found`` is replaced.

    Benchmark texts are read by the driver in blocks of about ``block_bytes``, one pass over the
    documents for each, so that no automaton grows with the benchmark.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    size_now = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size_now / block_bytes))
    nothing = F.struct(
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<string>").alias("items"),
        F.array().cast("array<struct<start:int,end:int>>").alias("words"),
    )
    result = docs.drop("found").withColumn("found", nothing)
    for block in range(blocks):
        here = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        passages = docs.sparkSession.sparkContext.broadcast(Passages(here.collect(), size))
        if block:
            result = written(result)
        result = result.withColumn("found", _search(passages)(F.col("text").cast("binary"), "found.items", "found.words"))
    places = F.arrow_udf(_places, "array<struct<start:int,end:int>>")
    hits = F.aggregate("found.words", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return result.withColumn(
        "found",
        F.struct("found.n_words", hits.alias("n_hit"), "found.items", places("text", "found.words").alias("spans")),
    )


def contaminated(found: str = "found"):
    """Whether a document has hits, and they make up a twentieth of its words at least."""
    return (F.col(f"{found}.n_hit") > 0) & (20 * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))

"""Removes passages that already occurred earlier in the corpus, down to the exact word.

The word sequences of a corpus form a de Bruijn graph whose edges are windows of ``size`` words.
Most of its paths don't branch, so they needn't be handled window by window:

1. Consecutive windows that share an anchor, the run of words with the smallest hash in each of
   them, are one path. Equal windows have the same anchor, so they lie in paths of the same anchor.
2. Sorting paths by anchor and content brings copies together. All but the first copy are repeated
   as a whole. If one anchor has several contents, the graph branches there, and the first copy of
   each content stays open.
3. Open paths, a small part, are taken apart into windows, and a join finds the first source of each.
4. Repeated stretches go back to their documents by source coordinates, where the words at these
   coordinates must have the hash on record before any word is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import written
from ledgerline.llm.text import joined_hash, run_hashes, word_codes

SIZE = 20
# Stands for a null doc_id, which so counts as the smallest.
NO_ID = -(1 << 63)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))


def _anchor_length(size: int) -> int:
    return max(1, size // 4)


def path_hashes(windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Identify paths by their first and last window, which overlap or touch, and their length."""
    return joined_hash(joined_hash(windows[starts], windows[starts + lengths - 1]), lengths.astype(np.uint64))


def paths_of(codes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, path hash, first window and number of windows of each path of a document."""
    windows = run_hashes(codes, size)
    if not len(windows):
        return (windows, windows, np.empty(0, np.int64), np.empty(0, np.int64))
    anchors = run_hashes(codes, _anchor_length(size))
    choices = size - _anchor_length(size) + 1
    at = np.arange(len(windows)) + np.lib.stride_tricks.sliding_window_view(anchors, choices).argmin(axis=1)
    starts = np.concatenate(([0], np.flatnonzero(at[1:] != at[:-1]) + 1))
    lengths = np.diff(np.concatenate((starts, [len(windows)])))
    return anchors[at[starts]], path_hashes(windows, starts, lengths), starts, lengths


def _paths(docs: DataFrame, size: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("doc_id").to_numpy(), []
            for k, text in enumerate(batch.column("text")):
                anchors, paths, starts, lengths = paths_of(word_codes((text.as_py() or b"").split()), size)
                if len(starts):
                    found.append((anchors.view(np.int64), paths.view(np.int64), np.full(len(starts), ids[k]), starts.astype(np.int32), lengths.astype(np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["anchor", "path", "doc_id", "start", "length"])

    return _texts(docs).mapInArrow(scan, "anchor long, path long, doc_id long, start int, length int")


def _sorted_copies(paths: DataFrame) -> DataFrame:
    """Paths that repeat an earlier one, and the open ones: first copies that may share single windows.

    Rows are range-sorted, so that the copies of one passage can fill many tasks. A task doesn't see
    where its neighbours' rows end, so it leaves its outermost paths open; that is always right.
    """
    order = ["anchor", "path", "doc_id", "start"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, first_open = None, True  # of the latest path; what follows decides whether it is open
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.column_stack([batch.column(name).to_numpy().astype(np.int64) for name in (*order, "length")])
            if first is not None:
                rows = np.concatenate([first[None], rows])
            new = np.concatenate(([True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            firsts = np.flatnonzero(new)
            source = rows[firsts[np.cumsum(new) - 1]]
            copies = (rows[:, 2:4] != source[:, 2:4]).any(axis=1)
            branches = rows[firsts[1:], 0] == rows[firsts[:-1], 0]
            opened = np.append(branches, False) | np.insert(branches, 0, first_open)
            first, first_open = rows[firsts[-1]], opened[-1]
            yield flagged(rows[copies], rows[firsts[:-1]][opened[:-1]])
        if first is not None:
            yield flagged(first[None][:0], first[None])

    def flagged(copies: np.ndarray, opened: np.ndarray) -> pa.RecordBatch:
        _, path, doc_id, start, length = np.concatenate([copies, opened]).T
        columns = [doc_id, start.astype(np.int32), length.astype(np.int32), path, np.arange(len(path)) >= len(copies)]
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["doc_id", "start", "length", "path", "open"])

    parts = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        paths.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(scan, "doc_id long, start int, length int, path long, open boolean")
    )


def _per_document(stretches: DataFrame) -> DataFrame:
    """A document's stretches in one row; there are fewer of them than words in the document."""
    return stretches.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "path")).alias("stretches"))


def _confirmed(windows: np.ndarray, stretches: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches whose windows have the recorded hash at these coordinates."""
    starts, lengths = (np.array([s[name] for s in stretches], np.int64) for name in ("start", "length"))
    paths = np.array([s["path"] for s in stretches], np.int64)
    inside = starts + lengths <= len(windows)
    starts, lengths, paths = starts[inside], lengths[inside], paths[inside]
    right = path_hashes(windows, starts, lengths).view(np.int64) == paths
    return starts[right], lengths[right]


def _windows(docs: DataFrame, opened: DataFrame, size: int) -> DataFrame:
    """The single windows of open paths, each as a path of length 1."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, stretches in zip(*(batch.column(n) for n in ("doc_id", "text", "stretches")), strict=True):
                windows = run_hashes(word_codes((text.as_py() or b"").split()), size)
                starts, lengths = _confirmed(windows, stretches.as_py())
                if len(starts):
                    at = np.concatenate([np.arange(a, a + n) for a, n in zip(starts, lengths, strict=True)])
                    hashes = path_hashes(windows, at, np.ones(len(at), np.int64)).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc_id.as_py())), pa.array(at.astype(np.int32)), pa.array(hashes)], ["doc_id", "start", "path"])

    return _texts(docs).join(_per_document(opened), "doc_id").mapInArrow(scan, "doc_id long, start int, path long")


def repeated_stretches(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id`` and ``stretches`` of windows whose words also start earlier in the corpus.

    A stretch has its first window's number (``start``), its number of windows (``length``) and the
    hash of its content (``path``). "Earlier" is a smaller ``doc_id``, or an earlier start in the
    same document.
    """
    flags = written(_sorted_copies(_paths(docs, size)))
    windows = written(_windows(docs, flags.where("open"), size))
    first = written(
        windows.groupBy("path")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("path", "first")
    )
    later = windows.join(first, "path").where(F.struct("doc_id", "start") != F.col("first"))
    copies = flags.where("NOT open").select("doc_id", "start", "length", "path")
    return written(_per_document(copies.unionByName(later.select("doc_id", "start", F.lit(1).alias("length"), "path"))))


_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def cut(text: bytes, stretches: list[dict], size: int) -> tuple[bytes, int]:
    """The text without the words that the stretches cover, and how many those are.

    What stays keeps its white space; a line break stands where words were taken out.
    """
    windows = run_hashes(word_codes(text.split()), size)
    starts, lengths = _confirmed(windows, stretches)
    if not len(starts):
        return text, 0
    change = np.zeros(len(windows) + size, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths + size - 1, -1)
    gone = np.concatenate(([True], np.cumsum(change)[:-1] > 0, [True]))
    places = [m.span() for m in _WORD.finditer(text)]
    begins, ends = np.flatnonzero(gone[:-1] & ~gone[1:]), np.flatnonzero(~gone[:-1] & gone[1:]) - 1
    return b"\n".join(text[places[a][0] : places[b][1]] for a, b in zip(begins, ends, strict=True)), int(gone.sum()) - 2


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the counts ``n_words`` and ``n_removed``.

    Every word is removed that lies in a window of ``size`` words whose word sequence also starts
    earlier; windows are judged on the input, not on what is left. Null text stays null and counts
    no words. Rows that repeat a ``doc_id`` count as one place: equal windows at equal starts don't
    remove each other. A null ``doc_id`` counts as the smallest. Other columns pass through; input
    columns named like the two counts are replaced.
    """
    @F.arrow_udf("text string, n_words long, n_removed long")
    def shorten(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, stretches, strict=True):
            text = text.as_py()
            kept, removed = cut(text, found.as_py(), size) if text and found.is_valid else (text, 0)
            rows.append((kept, len((text or b"").split()), removed))
        kept, words, removed = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    columns = [name for name in docs.columns if name not in ("n_words", "n_removed")]
    place = F.coalesce(F.col("d.doc_id").cast("long"), F.lit(NO_ID))
    found = repeated_stretches(docs, size).select(F.col("doc_id").alias("place"), "stretches")
    joined = docs.select(columns).alias("d").join(found.alias("s"), place == F.col("s.place"), "left")
    result = shorten.asNondeterministic()(F.col("d.text").cast("binary"), F.col("s.stretches"))
    return joined.select(*[F.col(f"d.`{c}`") for c in columns], result.alias("shortened")).select(
        *[F.col("shortened.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in columns],
        "shortened.n_words",
        "shortened.n_removed",
    )

"""Packs documents into full training sequences, with similar documents side by side.

Each document gets a vector of hashed token counts, projected to three dimensions. Its cell on a
Hilbert curve through that space is its sort key, since neighbours on the curve are neighbours in
space. Along the curve the documents form one stream of token ids, cut every ``length`` ids, so only
the last sequence needs padding.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.tables import per_text, written
from ledgerline.llm.text import LOWER_ASCII

LENGTH = 4096
END_ID = 2
PORTION = 4_000_000  # bytes of text tokenised at once
_BUCKETS, _DIMENSIONS = 256, 3
_INTERVALS = 32  # between the quantiles of an axis
_BITS = 21  # of a coordinate; three of them fill a long
_PUNCTUATION = string.punctuation.replace("'", "").encode()


class TokenIds(dict):
    """Token ids of words, remembered for a bounded number of words.

    For tokenizers that end a token at white space, and between a letter or digit and punctuation
    other than an apostrophe. A text's ids are then those of its words in a row, and a word's ids
    those of its stem and of the punctuation behind it. Words are looked up without ASCII capitals
    if the tokenizer drops them anyway. Texts that hold one of the tokenizer's added tokens, such as
    ``<|endoftext|>``, in any case, are tokenised whole, since these tokens may join or cut words.

    When the table is full, it starts anew, but takes over the words that are met again, so that
    frequent words aren't tokenised again and rare ones are forgotten.
    """

    LIMIT = 600_000
    GROUP = 64  # words tokenised as one string
    MARK = b"\x01"  # stands between the words of a group

    def __init__(self, model: str, kind: np.dtype):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        self.tokenizer, self.kind = Tokenizer.from_str(model), kind
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.added = [token.content.encode().translate(LOWER_ASCII) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.before: dict[bytes, bytes] = {}
        (self.mark_id,) = self.tokenizer.encode(self.MARK.decode(), add_special_tokens=False).ids

    def of(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text. Each distinct word is looked up once, and new ones are tokenised together."""
        lowered = [text.translate(LOWER_ASCII) for text in texts]
        whole = {k for k, text in enumerate(lowered) if any(token in text for token in self.added)}
        rows = [b"" if k in whole else text for k, text in enumerate(lowered if self.folds else texts)]
        split = pc.ascii_split_whitespace(pa.array(rows, pa.large_binary()).view(pa.large_string()))
        words = split.values.dictionary_encode()
        listed = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        in_a_row = pc.binary_join(listed, pa.scalar(" ", pa.large_string()))[0]  # split faster than listed one by one
        distinct = in_a_row.as_buffer().to_pybytes().split(b" ") if len(words) else []
        if len(self) > self.LIMIT:
            self.before = dict(self)
            self.clear()
        new = set(distinct) - self.keys()
        again = new & self.before.keys()
        self.update((word, self.before[word]) for word in again)
        new -= again
        ends = {}
        for word in new:
            stem = word.rstrip(_PUNCTUATION)
            if stem != word and stem[-1:].isalnum():
                ends[word] = stem, word[len(stem) :]
        self._learn(list((new - ends.keys()).union(*ends.values()) - self.keys()))
        self.update((word, self[stem] + self[end]) for word, (stem, end) in ends.items())
        ids = pa.array(list(map(self.__getitem__, distinct)), pa.large_binary()).take(words.indices)
        _, ends_at, joined = ids.buffers()  # the ids of all words lie there in a row
        bounds = np.frombuffer(ends_at, np.int64)[split.offsets.to_numpy()].tolist() if len(ids) else [0] * (len(texts) + 1)
        joined = memoryview(joined or b"")
        return [self._alone(texts[k]) if k in whole else bytes(joined[a:b]) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]

    def _alone(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, self.kind).tobytes()

    def _learn(self, words: list[bytes]) -> None:
        alone = [word for word in words if self.MARK in word]
        for word in alone:
            self[word] = self._alone(word)
        words = [word for word in words if self.MARK not in word] if alone else words
        groups = [words[k : k + self.GROUP] for k in range(0, len(words), self.GROUP)]
        between = b" " + self.MARK + b" "
        encoded = self.tokenizer.encode_batch_fast([between.join(group).decode() for group in groups], add_special_tokens=False)
        for group, found in zip(groups, encoded, strict=True):
            ids = np.array(found.ids, self.kind)
            marks = np.flatnonzero(ids == self.mark_id)
            starts, stops = [0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)]
            ids, width = ids.tobytes(), self.kind.itemsize
            self.update((word, ids[a * width : b * width]) for word, a, b in zip(group, starts, stops, strict=True))


@lru_cache(maxsize=1)
def _token_ids(model: str, kind: np.dtype) -> TokenIds:
    """One table of known words per Python worker, which its later tasks go on using."""
    return TokenIds(model, kind)


def _portions(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts, null as empty, in lists of a few megabytes."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py() or b"")
        size += len(portion[-1])
        if size > PORTION:
            yield portion
            portion, size = [], 0
    yield portion


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of cells (rows) with coordinates of ``bits`` bits.

    Skilling's transform: undo the turns of ever smaller cubes, Gray-decode, interleave the bits.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            turned = axis >> bit & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def tokenised(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of each whole text, closed by id 2, with its place in the projected space.

    ``row`` tells rows apart even if ids repeat. Ids take two bytes each if the vocabulary allows.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = _id_type(tokenizer_file)
    project = np.random.default_rng(7).standard_normal((_BUCKETS, _DIMENSIONS))

    @F.arrow_udf("ids binary, n long, place array<double>")
    def encode(texts: pa.Array) -> pa.Array:
        known = _token_ids(model.value, kind)
        rows, end = [], np.array([END_ID], kind).tobytes()
        for ids in (ids + end for portion in _portions(texts) for ids in known.of(portion)):
            numbers = np.frombuffer(ids, kind)
            vector = np.sqrt(np.bincount(numbers % _BUCKETS, minlength=_BUCKETS))
            rows.append((ids, len(numbers), vector / np.linalg.norm(vector) @ project))
        ids, counts, places = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(counts, pa.int64()), pa.array([p.tolist() for p in places], pa.list_(pa.float64()))],
            ["ids", "n", "place"],
        )

    return docs.select("doc_id", per_text(encode).alias("t")).select(F.monotonically_increasing_id().alias("row"), "doc_id", "t.*")


def _id_type(tokenizer_file: str) -> np.dtype:
    return np.min_scalar_type(max(END_ID, Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1))


def along_curve(tokens: DataFrame) -> DataFrame:
    """``row`` and ``at``, the number of ids before it when the rows follow the curve.

    Quantiles of all rows cut each axis into equally filled intervals, and a coordinate is placed
    linearly inside its interval, so the order stays fine however many rows there are. Rows of one
    cell, such as copies, are told apart by ``row``, so a cell can spread over many tasks.
    """
    axes = tokens.select("row", "n", *[F.col("place")[k].alias(f"x{k}") for k in range(_DIMENSIONS)])
    steps = [k / _INTERVALS for k in range(_INTERVALS + 1)]
    cuts = axes.approxQuantile([f"x{k}" for k in range(_DIMENSIONS)], steps, 0.005)

    @F.arrow_udf("long")
    def key(x0: pa.Array, x1: pa.Array, x2: pa.Array) -> pa.Array:
        shares = [np.interp(x.to_numpy(zero_copy_only=False), cut, steps) for cut, x in zip(cuts, (x0, x1, x2), strict=True)]
        return pa.array(hilbert_keys((np.column_stack(shares) * ((1 << _BITS) - 1)).astype(np.int64), _BITS))

    keyed = written(axes.select("row", "n", key("x0", "x1", "x2").alias("key")))
    parts = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = written(keyed.repartitionByRange(parts, "key", "row").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("part").orderBy("key", "row")
    return ranges.withColumn("upto", F.sum("n").over(inside)).join(F.broadcast(offsets), "part").select("row", (F.col("offset") + F.col("upto") - F.col("n")).alias("at"))


def packed(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """The pieces of sequences of ``length`` token ids, together holding every document once.

    A piece has ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids`` (unsigned
    32-bit, little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Null text
    counts as empty; an empty document is its closing id alone. Repeated rows are packed each, a null
    ``doc_id`` stays null, and other columns aren't read. An empty table gives no pieces.
    """
    tokens = written(tokenised(docs, tokenizer_file))
    kind = _id_type(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, ids, n, at in zip(*batch.columns, strict=True):
                numbers, n, at = np.frombuffer(ids.as_py(), kind).astype("<u4"), n.as_py(), at.as_py()
                edges = [0, *range(length - at % length, n, length), n]
                for start, end in zip(edges, edges[1:], strict=False):
                    rows.append((doc_id.as_py(), start, end - start, numbers[start:end].tobytes(), n, (at + start) // length, (at + start) % length))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE, strict=True)], _PIECE_NAMES)

    # Too large to broadcast in earnest, so small inputs take the same way.
    placed = tokens.join(along_curve(tokens).hint("merge"), "row").select(F.col("doc_id").cast("long"), "ids", "n", "at")
    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


_PIECE = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
_PIECE_NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

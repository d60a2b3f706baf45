"""Quality filter: two fixed rules, then boosted trees over statistics of the whole text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import boosted_trees
from ledgerline.llm.tables import labelled_sample, per_text
from ledgerline.llm.text import run_hashes, word_codes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Shares that the trees see, and whether more of it may only lower the verdict (-1).
FEATURES = {
    "symbols": -1,
    "repeated_lines": -1,
    "repeated_words": -1,
    "capitals": -1,
    "exclamations": -1,
    "digits": -1,
    "word_length": 0,
    "distinct_words": 0,
    "marks": 0,
}
_SYMBOLS = b"#*$%&|<>"
_SPACE_OR_INNER = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))  # neither adds a character to a word
_CAPITALS, _DIGITS = bytes(range(65, 91)), b"0123456789"
_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(0x80, 0x100))


def statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the shares of ``FEATURES`` for one text."""
    words = text.split()
    if not words:
        return [0, 0, _count(text, _SYMBOLS), 0, 0], [0.0] * len(FEATURES)
    chars = len(text.translate(None, _SPACE_OR_INNER))
    lines = [line for line in text.split(b"\n") if line.strip()]
    coded = word_codes(words)
    windows = run_hashes(coded, 3)
    repeated = np.zeros(len(words), bool)
    if len(windows):
        _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
        often = times[place] > 1
        for shift in range(3):
            repeated[shift : shift + len(often)] |= often
    counts = [len(words), chars, _count(text, _SYMBOLS), len(lines) - len(set(lines)), int(repeated.sum())]
    letters = max(1, _count(text, _LETTERS))
    shares = [
        counts[2] / chars,
        counts[3] / len(lines),
        counts[4] / len(words),
        _count(text, _CAPITALS) / letters,
        text.count(b"!") / chars,
        _count(text, _DIGITS) / chars,
        chars / len(words),
        len(np.unique(coded)) / len(words) ** 0.8,
        1 - _count(text, _LETTERS + _DIGITS + b" \t\n\v\f\r") / len(text),
    ]
    return counts, shares


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or more than half of them in repeated runs of three."""
    return (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])


@dataclass
class Filter:
    """Trees and the score below which a document is rejected; without trees nothing is."""

    trees: boosted_trees.Trees | None
    least: float


def _measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = [statistics(text.as_py() or b"") for text in texts]
    counts = np.array([r[0] for r in rows], np.int64).reshape(-1, len(COUNTS))
    return counts, np.array([r[1] for r in rows], np.float64).reshape(-1, len(FEATURES))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000, keep_good: float = 0.999) -> Filter:
    """Fit the trees on at most ``sample`` labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    The threshold lets at least ``keep_good`` of the sample's good documents pass. Documents that the
    fixed rules reject don't take part. With labels of one kind only, there is nothing to learn.
    """
    @F.arrow_udf("failed boolean, shares array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        counts, shares = _measure(texts)
        return pa.StructArray.from_arrays([pa.array(base_failed(counts)), pa.array(shares.tolist(), pa.list_(pa.float64()))], ["failed", "shares"])

    rows = labelled_sample(docs, labels, "quality", sample).select("quality", per_text(measure).alias("m")).where("NOT m.failed").select("quality", "m.shares").collect()
    quality = np.array([r.quality for r in rows], np.float64)
    if len(np.unique(quality)) < 2:
        return Filter(None, 0.0)
    shares = np.array([r.shares for r in rows])
    trees = boosted_trees.fit(shares, quality, np.array(list(FEATURES.values())))
    good = np.sort(trees.score(shares[quality == 1]))
    return Filter(trees, min(0.0, float(good[int((1 - keep_good) * len(good))]) - 1e-9))


def with_quality(docs: DataFrame, rules: Filter) -> DataFrame:
    """``docs`` with a column ``quality``: the counts of each whole text, ``base_failed`` and ``kept``.

    Null and empty text have no words and fail. Each row is judged by itself. Other columns pass
    through; an input column named ``quality`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rules)
    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS) + ", base_failed boolean, kept boolean, score double")
    def judge(texts: pa.Array) -> pa.Array:
        counts, shares = _measure(texts)
        failed, trees = base_failed(counts), shared.value.trees
        score = trees.score(shares) if trees else np.zeros(len(counts))
        columns = [*counts.T, failed, ~failed & (score >= shared.value.least), score]
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], [*COUNTS, "base_failed", "kept", "score"])

    return docs.drop("quality").withColumn("quality", per_text(judge))

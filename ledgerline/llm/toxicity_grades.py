"""Predicts how toxic a text is, on an ordered scale, by cumulative-link regression.

One weight per text feature is shared by all grades; ordered thresholds on the weighted sum separate
them: P(grade <= k) = sigmoid(threshold_k - sum of weights). The features are the distinct words of a
text and their beginnings, hashed into a sparse vector, so inflected forms share what is learned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import labelled_sample, per_text

BUCKETS = 1 << 18
GRADES = 4  # 0 is harmless, 3 the most severe
_STRIP = b".,;:!?\"'()[]-*"


class Features(dict):
    """Buckets of a word and of its first five characters, remembered for a bounded number of words."""

    LIMIT = 500_000

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        plain = word.decode().lower().strip(_STRIP.decode())
        found = {xxhash.xxh64_intdigest(plain) % BUCKETS}
        if len(plain) > 5:
            found.add(xxhash.xxh64_intdigest(plain[:5] + "\0") % BUCKETS)
        self[word] = buckets = tuple(found) if plain else ()
        return buckets

    def of(self, text: bytes) -> np.ndarray:
        if len(self) > self.LIMIT:
            self.clear()
        return np.fromiter({b for word in set(text.split()) for b in self[word]}, np.int64)


@dataclass
class Model:
    weights: np.ndarray
    thresholds: np.ndarray
    cut: float = 0.5  # a text is toxic if grades above 0 have this probability together

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """Probability of each grade (columns) for rows with these weighted sums."""
        upto = 1 / (1 + np.exp(-np.clip(self.thresholds[None, :] - sums[:, None], -30, 30)))
        return np.diff(np.concatenate([np.zeros((len(sums), 1)), upto, np.ones((len(sums), 1))], axis=1), axis=1)


def telling(rows: list[np.ndarray], grades: np.ndarray, least: float = 4.0) -> np.ndarray:
    """Which features are more or less common above grade 0 than chance explains, by ``least`` deviations."""
    counts = [np.bincount(np.concatenate([np.empty(0, np.int64), *(r for r, g in zip(rows, grades > 0, strict=True) if g == side)]), minlength=BUCKETS) for side in (True, False)]
    sizes = [max(1, int((grades > 0).sum())), max(1, int((grades == 0).sum()))]
    share = (counts[0] + counts[1] + 1) / (sum(sizes) + 2)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12) * (1 / sizes[0] + 1 / sizes[1]))
    return np.abs(counts[0] / sizes[0] - counts[1] / sizes[1]) > least * spread


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 300, rate: float = 0.3, decay: float = 1e-5) -> Model:
    """Fit shared weights and ordered thresholds by gradient ascent with per-weight step sizes.

    Only telling features take part; the many rare ones would let the model learn rows by heart.
    """
    chosen = telling(rows, grades)
    rows = [r[chosen[r]] for r in rows]
    place = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    bucket = np.concatenate(rows) if rows else np.empty(0, np.int64)
    top = int(grades.max()) if len(grades) else 0
    share = np.clip([(grades <= k).mean() for k in range(top)], 1e-3, 1 - 1e-3)
    first = np.log(share / (1 - share))
    model = Model(np.zeros(BUCKETS), np.maximum.accumulate(first + 1e-3 * np.arange(top)))
    seen, seen_cuts = np.full(BUCKETS, 1e-8), np.full(top, 1e-8)
    for _ in range(rounds if top else 0):
        sums = np.bincount(place, model.weights[bucket], len(rows))
        upto = 1 / (1 + np.exp(-np.clip(model.thresholds[None, :] - sums[:, None], -30, 30)))
        edges = np.concatenate([np.zeros((len(rows), 1)), upto, np.ones((len(rows), 1))], axis=1)
        at = np.arange(len(rows))
        high, low = edges[at, grades + 1], edges[at, grades]
        chance = np.maximum(high - low, 1e-9)
        rise, fall = high * (1 - high) / chance, low * (1 - low) / chance
        slope = np.bincount(bucket, (fall - rise)[place], BUCKETS) / len(rows) - decay * model.weights
        seen += slope**2
        model.weights += rate * slope / np.sqrt(seen)
        cuts = np.array([(rise[grades == k].sum() - fall[grades == k + 1].sum()) / len(rows) for k in range(top)])
        seen_cuts += cuts**2
        model.thresholds = np.maximum.accumulate(model.thresholds + rate * cuts / np.sqrt(seen_cuts))
    if top:
        toxic = 1 - model.chances(np.bincount(place, model.weights[bucket], len(rows)))[:, 0]
        # A wrong alarm weighs as much as ten misses; of equally good cuts, the highest.
        options = np.linspace(0.5, 0.02, 49)
        cost = [(toxic[grades > 0] < cut).mean() + 10 * (toxic[grades == 0] >= cut).mean() for cut in options]
        model.cut = float(options[int(np.nanargmin(cost))]) if not np.isnan(cost).all() else 0.5
    return model


def severity(rows: list[np.ndarray], flagged: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Turn yes/no flags into grades: flagged texts by how much typical flagged vocabulary they hold.

    A feature is typical if it is ten times as common in flagged texts as in others. Flagged texts are
    split into equally large grades from 1 by their number of typical features.
    """
    result = np.zeros(len(rows), np.int64)
    if flagged.any() and not flagged.all():
        count = [np.bincount(np.concatenate([r for r, f in zip(rows, flagged, strict=True) if f == side]), minlength=BUCKETS) for side in (True, False)]
        typical = count[0] / flagged.sum() > 10 * (count[1] + 1) / (~flagged).sum()
        amount = np.array([typical[r].sum() for r in rows])
        cuts = np.quantile(amount[flagged], np.arange(1, grades - 1) / (grades - 1))
        result[flagged] = 1 + np.searchsorted(cuts, amount[flagged], side="left")
    return result


def fit(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Model:
    """Fit on at most ``sample`` labelled documents (``labels``: ``doc_id``, ``toxic``).

    If ``toxic`` has only 0 and 1, grades are derived with :func:`severity`; else it is the grade.
    """
    known: list[Features] = []

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        known[:] = known or [Features()]
        return pa.array([known[0].of(text.as_py() or b"").astype(np.int32).tobytes() for text in texts], pa.binary())

    found = labelled_sample(docs, labels, "toxic", sample).select("toxic", per_text(features).alias("f")).collect()
    rows = [np.frombuffer(r.f, np.int32) for r in found]
    grades = np.array([r.toxic for r in found], np.int64)
    return fit_grades(rows, severity(rows, grades > 0) if len(grades) and grades.max() <= 1 else grades)


def with_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``toxicity``: ``severity`` (expected grade), ``grade`` (likeliest) and ``toxic``.

    ``toxic`` is true if grades above 0 together reach the probability that the fit chose as cut. Null and empty texts, which have no
    features, get severity 0. Each row is judged by itself. Other columns pass through; an input
    column named ``toxicity`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: list[Features] = []

    @F.arrow_udf("severity double, grade int, toxic boolean")
    def judge(texts: pa.Array) -> pa.Array:
        known[:] = known or [Features()]
        rows = [known[0].of(text.as_py() or b"") for text in texts]
        chances = shared.value.chances(np.array([shared.value.weights[r].sum() for r in rows], np.float64))
        chances[[not len(r) for r in rows]] = np.eye(1, chances.shape[1])
        expected = chances @ np.arange(chances.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array(expected), pa.array(chances.argmax(axis=1).astype(np.int32)), pa.array(1 - chances[:, 0] >= shared.value.cut)], ["severity", "grade", "toxic"]
        )

    return docs.drop("toxicity").withColumn("toxicity", per_text(judge))

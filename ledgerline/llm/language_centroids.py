"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed byte n-grams, weighted by how rare they are in the training texts and
scaled to length 1. Each language has a few centroids, since its texts differ in kind. The cosine to
the nearest centroid is the score, and a text further off than the centroid's own texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import per_text

BUCKETS = 4096
UNKNOWN = "und"
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
_SHIFT = np.uint32(20)
_CHUNK = 1 << 20


def gram_counts(text: bytes) -> np.ndarray:
    """Hashed counts of runs of two and three bytes in the lower-cased words; all else counts as one space."""
    words = text.decode().lower().encode().translate(_LETTERS).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data), _CHUNK):
        part = data[at : at + _CHUNK + 2].astype(np.uint32)
        pairs = part[:-1] * _FACTORS[0] + part[1:] * _FACTORS[1]
        counts += np.bincount(pairs[:_CHUNK] >> _SHIFT, minlength=BUCKETS)
        counts += np.bincount(pairs[:-1] * _FACTORS[2] + part[2:] * _FACTORS[0] >> _SHIFT, minlength=BUCKETS)
    return counts


@dataclass
class Centroids:
    rarity: np.ndarray
    vectors: np.ndarray  # one centroid per row
    languages: list[str]
    nearest_allowed: np.ndarray  # smallest cosine that a centroid accepts

    def vector(self, text: bytes) -> np.ndarray:
        weighted = np.log1p(gram_counts(text)) * self.rarity
        return (weighted / max(np.linalg.norm(weighted), 1e-12)).astype(np.float32)


def clustered(vectors: np.ndarray, count: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and each vector's cosine to its own.

    Starts from vectors far from those already chosen, so that every run gives the same clusters.
    """
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(count, len(vectors)) - 1):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centres = np.array(chosen)
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres, vectors @ centres.T


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total[:-1] += gram_counts(text.as_py()) > 0
                total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(BUCKETS + 1, np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total[:-1], int(total[-1])


def fit(docs: DataFrame, per_language: int = 500, sample: int = 4_000, centroids: int = 4) -> Centroids:
    """Learn from ``text`` and ``lang``; rows without either are left out.

    The rarity of n-grams comes from all rows. Centroids come from about ``per_language`` rows of each
    language, fewer if there are so many languages that this would exceed ``sample`` rows.
    """
    known = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found, total = _document_frequencies(known.select("text"))
    model = Centroids(np.log((1 + total) / (1 + found)) + 0.1, np.zeros((0, BUCKETS), np.float32), [], np.zeros(0))
    sizes = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return model
    most = max(1, min(per_language, sample // len(sizes)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.vector(text.as_py()).tobytes() for text in texts], pa.binary())

    rows = known.where(draw < share[F.col("lang")]).limit(2 * sample).select("lang", vectors.asNondeterministic()("text").alias("v")).collect()
    centres, allowed = [], []
    for lang in sorted({r.lang for r in rows}):
        own = np.array([np.frombuffer(r.v, np.float32) for r in rows if r.lang == lang])
        found_centres, cosines = clustered(own, centroids)
        centres.append(found_centres)
        nearest = cosines.argmax(axis=1)
        allowed += [np.quantile(cosines[nearest == k, k], 0.01) * 0.8 if (nearest == k).any() else 1.0 for k in range(len(found_centres))]
        model.languages += [lang] * len(found_centres)
    return Centroids(model.rarity, np.concatenate(centres).astype(np.float32), model.languages, np.array(allowed))


def with_language(docs: DataFrame, model: Centroids) -> DataFrame:
    """``docs`` with a column ``language``: ``lang``, ``score`` (cosine, 0 to 1) and ``rejected``.

    ``lang`` is the nearest centroid's language even if ``rejected`` says that the text is further
    off than that language's own texts. A null text or one without a letter gets ``und`` and score 0,
    and so does every text if nothing was learned. Each row is judged by itself. Other columns pass
    through; an input column named ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def judge(texts: pa.Array) -> pa.Array:
        known, rows = shared.value, []
        for text in texts:
            text = text.as_py() or b""
            if not known.languages or not any(map(str.isalpha, text.decode())):
                rows.append((UNKNOWN, 0.0, True))
                continue
            cosines = known.vectors @ known.vector(text)
            best = int(cosines.argmax())
            rows.append((known.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < known.nearest_allowed[best])))
        langs, scores, rejected = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    return docs.drop("language").withColumn("language", per_text(judge))

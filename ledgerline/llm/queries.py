"""The corpus operators applied to the tables of a folder: ``documents``, ``labels``, ``benchmark``,
``pages``, ``embeddings``.

Each function takes the session and the folder and returns a compact result per document, page or
embedding, with checksums in place of texts.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    benchmark_passages,
    curve_packing,
    embedding_whitening,
    greedy_pieces,
    language_centroids,
    manifest_tree,
    minhash_groups,
    quality_rules,
    repeated_passages,
    resharding,
    simhash_groups,
    toxicity_grades,
    web_archive,
)
from ledgerline.llm.tables import scratch_folder, written
from ledgerline.operators.ranking import sequence_by

SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents").select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _checksum(strings: Column) -> Column:
    return F.sha2(strings, 256)


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards of nearly equal size, with their place in the shard.

    ``size`` is the text's UTF-8 length plus 1, ``slot`` counts a shard's documents from 0 in the
    order of their ids. ``law`` names what the shards are even in; ``grown_shard`` would hold a
    document's shard if there were one more, which only shards chosen by key can tell.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        resharding.reshard(_documents(spark, folder), SHARDS).select(
            "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"), "shard"
        )
    )
    numbered = sequence_by(rows, [F.col("shard"), F.col("doc_id"), F.col("text_crc32")])
    first = rows.groupBy("shard").agg(F.count("*").alias("n")).collect()
    before = {r.shard: sum(o.n for o in first if o.shard < r.shard) for r in first}
    offset = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("shard")] if before else F.lit(0)
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("seq") - 1 - offset).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of each document, for a byte-level vocabulary of 50,000 pieces."""
    pieces = greedy_pieces.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return greedy_pieces.token_counts(_documents(spark, folder), pieces)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether the quality filter keeps it."""
    docs = _documents(spark, folder)
    rules = quality_rules.fit(docs, _table(spark, folder, "labels"))
    return quality_rules.with_quality(docs, rules).select("doc_id", "quality.*")


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, likeliest grade and verdict for each document."""
    docs = _documents(spark, folder)
    model = toxicity_grades.fit(docs, _table(spark, folder, "labels"))
    return toxicity_grades.with_toxicity(docs, model).select("doc_id", "toxicity.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = curve_packing.packed(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, those removed as repeated passages, and a checksum of what stays."""
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return repeated_passages.without_repeats(_documents(spark, folder)).select("doc_id", "n_words", "n_removed", _checksum(kept).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside benchmark passages, the items they come from, and the verdict."""
    docs = benchmark_passages.with_passages(_documents(spark, folder), _table(spark, folder, "benchmark"))
    return docs.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        _checksum(F.array_join("found.items", ",")).alias("items_sha256"),
        benchmark_passages.contaminated().alias("contaminated"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document.

    A fifth of the documents, chosen by a checksum of their id, is held out of training, so that the
    accuracy can be measured on them.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = language_centroids.fit(docs.where(~held_out))
    return language_centroids.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.rejected"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    found = simhash_groups.groups(simhash_groups.fingerprints(_documents(spark, folder)))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back: payload size and digest, and where a payload is shared."""
    pages = _table(spark, folder, "pages")
    archive = scratch_folder(pages)
    records = web_archive.read_archives(web_archive.write_archives(pages, archive), archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def record_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Hash tree proof of each document, and whether the record as received still leads to the root.

    To show that changes are noticed, the received ``n_chars`` is one too high in a seventh of the
    documents, chosen by a checksum of their id.
    """
    docs = _table(spark, folder, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))

    def digest(n_chars: Column) -> Column:
        return manifest_tree.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaf = digest(F.col("n_chars"))
    received = F.when(changed, digest(F.col("n_chars").cast("decimal(20,0)") + 1)).otherwise(leaf)
    records = docs.select("doc_id", "lang", leaf.alias("leaf"), received.alias("received"))
    proved = manifest_tree.with_proofs(records, "lang", "doc_id", "leaf")
    root = manifest_tree.folded(F.col("received"), F.col("proof.steps"))
    return proved.select(
        "doc_id", "leaf", "proof.subroot", "proof.root", manifest_tree.siblings_digest(F.col("proof.steps")).alias("proof_sha256"), root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words; the first of each group is kept."""
    found = minhash_groups.groups(_documents(spark, folder), size=2, percent=80)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four main components of each embedding, whitened, and how well they were fitted."""
    vectors = embedding_whitening.in_steps(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    model = embedding_whitening.fit(vectors)
    fitted = model or embedding_whitening.Whitening(0, [], *[np.zeros(0)] * 3)
    white = embedding_whitening.with_whitened(vectors, model)
    explained = F.array(*[F.lit(float(share)) for share in fitted.explained]).cast("array<double>")
    return white.select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).cast("double").alias("identity_error"),
    )

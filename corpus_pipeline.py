"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, so a run can start again from any written stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import benchmark_passages, curve_packing, quality_rules, repeated_passages, simhash_groups
from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.tables import written


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``; all other columns are in ``document``, where no operator's column replaces them."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col(f"document.`{c}`").alias(c) for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality filter rejects. It learns from the ``labels`` table.

    Null and empty texts have too few words to stay. Each row is judged by its text alone.
    """
    rules = quality_rules.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unpacked(quality_rules.with_quality(_packed(docs), rules).where("quality.kept"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id, or the first without one.

    Rows are told apart by their place in the files that ``docs`` is read from, so that of rows with
    equal or null ids one stays too.
    """
    place = {"__file": F.col("_metadata.file_path"), "__row": F.col("_metadata.row_index")}
    placed = docs.withColumns(place)
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__file", "__row")
    found = simhash_groups.groups(simhash_groups.fingerprints(placed.select(rank.alias("doc_id"), "text")))
    dropped = written(found.where("doc_id <> component_id").select("doc_id.__file", "doc_id.__row"))
    return placed.join(dropped, list(place), "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that occurred earlier. A document that loses all its words is dropped.

    Null and empty texts stay as they are. ``n_chars`` is that of the new text.
    """
    shorter = repeated_passages.without_repeats(_packed(docs)).where("n_removed = 0 OR n_removed < n_words")
    return _unpacked(shorter, docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more. Null and empty texts stay."""
    marked = benchmark_passages.with_passages(_packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _unpacked(marked.where(~benchmark_passages.contaminated()), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in full sequences, similar documents side by side."""
    return curve_packing.packed(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs

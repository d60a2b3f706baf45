"""Steps that several corpus operators share: written intermediate tables and labelled samples."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir


def scratch_folder(df: DataFrame) -> str:
    """A new path under the session's shared checkpoint folder, deleted when the session's JVM ends."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid4().hex}"
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return path


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the shared checkpoint folder and read from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_folder(df)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``limit`` labelled documents.

    The sample is the same in every run: the labels whose hashed ids come first. It has at most
    ``limit`` narrow rows, which is what bounds the broadcast.
    """
    chosen = (
        labels.select(F.col("doc_id"), F.col(label).cast("int").alias(label))
        .where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id", label)
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def per_text(function, column: str = "text") -> Column:
    """An Arrow function applied once to each whole text, as UTF-8 bytes.

    Marked as nondeterministic, it isn't run again for filters and columns that use its result.
    """
    return function.asNondeterministic()(F.col(column).cast("binary"))

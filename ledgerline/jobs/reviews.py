"""Review jobs: predicted scores for reviews the lexicon cannot score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.model import RetailTables
from ledgerline.operators.review_model import review_score_predictions


def review_score_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Train on every scored review, then predict 1-5 scores for unmatched or unscored ones."""
    t = RetailTables(spark, landing_dir)
    return review_score_predictions(t.feedback, t.raw("review_lexicon"))

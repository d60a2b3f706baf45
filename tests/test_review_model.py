"""The review-score model against held-out reviews it did not see in training."""

from __future__ import annotations

from ledgerline.jobs.model import RetailTables
from ledgerline.operators.review_model import held_out_accuracy, review_score_predictions, reviews_needing_scores


def test_held_out_accuracy_beats_majority_class(spark, small_dir):
    feedback = RetailTables(spark, small_dir).feedback
    acc = held_out_accuracy(feedback)
    counts = feedback.groupBy("review_score").count().collect()
    majority = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
    assert acc > max(0.6, majority + 0.2)


def test_only_unmatched_or_unscored_reviews_are_predicted(spark):
    # Reviews and lexicon made up for the test.
    feedback = spark.createDataFrame(
        [("f1", "Great.", 5), ("f2", "great.", 5), ("f3", "Great.", None), ("f4", None, 3)],
        "feedback_id string, product_review string, review_score long",
    )
    lexicon = spark.createDataFrame([("Great.", 5)], "review_text string, score long")
    got = sorted(r["feedback_id"] for r in reviews_needing_scores(feedback, lexicon).collect())
    assert got == ["f2", "f3", "f4"]


def test_reviews_without_text_are_returned_without_a_prediction(spark):
    # Reviews and lexicon made up for the test.
    feedback = spark.createDataFrame(
        [("f1", "Great stuff", 5), ("f2", "Poor stuff", 1), ("f3", None, 3), ("f4", None, None)],
        "feedback_id string, product_review string, review_score long",
    )
    lexicon = spark.createDataFrame([("Great.", 5)], "review_text string, score long")
    rows = {r["feedback_id"]: r for r in review_score_predictions(feedback, lexicon).collect()}
    assert {k: r["product_review"] for k, r in rows.items()} == {"f1": "Great stuff", "f2": "Poor stuff", "f3": None, "f4": None}
    assert all((r["predicted_score"] is None) == (r["confidence"] is None) == (k in ("f3", "f4")) for k, r in rows.items())

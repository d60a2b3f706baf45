"""Predict a 1-5 review score from review text with a Spark ML pipeline.

Reviews whose text is an exact lexicon sentence have a known score; the rest (changed
case or spacing, free text) or reviews with a missing score need a prediction. The model
is a distributed pipeline: word and word-pair tokens, hashed term frequencies weighted by
inverse document frequency, and a multinomial logistic regression trained on every
review with a text and a valid score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.hashing import uniform_draw

# Hashed feature space of the text features.
NUM_FEATURES = 1 << 16
SCORES = (1, 5)


def training_rows(feedback: DataFrame) -> DataFrame:
    """Reviews with text and a score in 1-5, labelled 0-4 for the classifier."""
    score = F.col("review_score")
    return feedback.where(
        F.col("product_review").isNotNull() & score.between(SCORES[0], SCORES[1])
    ).withColumn("label", (score - SCORES[0]).cast("double"))


def score_pipeline(max_iter: int = 30, reg_param: float = 0.001) -> Pipeline:
    tokens = RegexTokenizer(
        inputCol="product_review", outputCol="words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True
    )
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    merged = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=1)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter, regParam=reg_param
    )
    return Pipeline(stages=[tokens, pairs, merged, tf, idf, lr])


def fit_score_model(feedback: DataFrame) -> PipelineModel:
    return score_pipeline().fit(training_rows(feedback))


def predict_scores(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_score`` (1-5) and its probability ``confidence``, both NULL without a text."""
    text = F.col("product_review")
    # The tokenizer refuses NULL, so such reviews pass through the model as empty texts.
    scored = model.transform(reviews.withColumns({"__text": text, "product_review": F.coalesce(text, F.lit(""))}))
    has_text = F.col("__text").isNotNull()
    return scored.withColumns(
        {
            "predicted_score": F.when(has_text, (F.col("prediction") + F.lit(SCORES[0])).cast("long")),
            "confidence": F.when(has_text, F.array_max(vector_to_array(F.col("probability")))),
            "product_review": F.col("__text"),
        }
    ).drop("__text")


def reviews_needing_scores(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Reviews whose exact text is not a lexicon sentence, or whose score is missing."""
    known = lexicon.select(F.col("review_text").alias("product_review")).distinct()
    outside = feedback.join(known, "product_review", "left_anti")
    missing = feedback.where(F.col("review_score").isNull()).join(
        known, "product_review", "left_semi"
    )
    return outside.unionByName(missing)


def review_score_predictions(feedback: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Predicted scores for the reviews that the lexicon cannot score."""
    model = fit_score_model(feedback)
    targets = reviews_needing_scores(feedback, lexicon)
    return predict_scores(model, targets).select(
        "feedback_id", "product_review", "review_score", "predicted_score", "confidence"
    )


def held_out_accuracy(feedback: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> float:
    """Accuracy on a repeatable held-out share of the labelled reviews."""
    rows = training_rows(feedback).withColumn(
        "__u", uniform_draw(F.col("feedback_id"), "holdout", seed)
    )
    train = rows.where(F.col("__u") >= test_fraction)
    test = rows.where(F.col("__u") < test_fraction)
    model = score_pipeline().fit(train)
    scored = model.transform(test)
    stats = scored.agg(
        F.count_if(F.col("prediction") == F.col("label")).alias("hit"), F.count(F.lit(1)).alias("n")
    ).first()
    return stats["hit"] / stats["n"] if stats["n"] else 0.0

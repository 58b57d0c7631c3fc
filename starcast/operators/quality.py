"""One data-quality report over the four raw sources.

Every row of every source gets exactly one outcome from the same classifier
its job uses, so the report reconciles with the jobs by construction. Counting
is a partial-then-final aggregate per (source, outcome); the outcome list is a
fixed table used to report empty outcomes as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import survey
from starcast.sources import reviews
from starcast.sources import survey_lines as lines_src

OUTCOMES = {
    "survey_lines": list(lines_src.LINE_OUTCOMES),
    "survey_responses": list(survey.RESPONSE_OUTCOMES),
    "review_train": list(reviews.REJECT_REASONS) + [reviews.VALID],
    "review_test": list(reviews.REJECT_REASONS) + [reviews.VALID],
}


def outcome_counts(classified: DataFrame, source: str) -> DataFrame:
    return classified.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(source).alias("source"), "outcome", "n_rows"
    )


def quality_report(
    spark: SparkSession,
    survey_lines: DataFrame,
    survey_responses: DataFrame,
    review_train: DataFrame,
    review_test: DataFrame,
) -> DataFrame:
    """source, outcome, n_rows with every listed outcome present."""
    counts = (
        outcome_counts(lines_src.classify_lines(survey_lines), "survey_lines")
        .unionByName(outcome_counts(survey.classify_responses(survey_responses), "survey_responses"))
        .unionByName(outcome_counts(reviews.classify_reviews(review_train), "review_train"))
        .unionByName(outcome_counts(reviews.classify_reviews(review_test), "review_test"))
    )
    labels = spark.createDataFrame(
        [(source, outcome) for source, outcomes in OUTCOMES.items() for outcome in outcomes], ["source", "outcome"]
    )
    return labels.join(F.broadcast(counts), ["source", "outcome"], "left").select(
        "source", "outcome", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )

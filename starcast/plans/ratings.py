"""Rating jobs over ``review_train`` and ``review_test``: scans, quarantine, the
current training set, id dictionaries, vectors, statistics and skew reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import dictionary, quality, ratings, sketches
from starcast.operators.item_cf import Training
from starcast.plans.common import materialize, run_folder, sub
from starcast.sources import rating_lines, reviews
from starcast.sources.tables import read_table


def train_valid(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.valid_reviews(read_table(spark, folder, "review_train"))


def test_valid(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.valid_reviews(read_table(spark, folder, "review_test"))


def train_current(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.current_ratings(train_valid(spark, folder))


def training(spark: SparkSession, folder: str) -> Training:
    """The current training ratings, written once under a fresh job folder, and their statistics."""
    return Training.of(train_current(spark, folder), folder=sub(run_folder(spark, "training"), "current"))


def stored_current(spark: SparkSession, folder: str) -> DataFrame:
    """user_id, business_id, rating: the current training ratings, written once under a fresh job folder."""
    current = train_current(spark, folder).select("user_id", "business_id", "rating")
    return materialize(current, sub(run_folder(spark, "current_ratings"), "current"))


def _scan_job(spark: SparkSession, folder: str, table: str, source: str, out: str | None) -> DataFrame:
    """One pass over the raw file: valid rows and rejects land in one table,
    partitioned by outcome; the valid partition is returned."""
    target = run_folder(spark, f"{table}_scan", out)
    classified = reviews.classify_reviews(read_table(spark, folder, table)).withColumn("source", F.lit(source))
    path = sub(target, "rows")
    classified.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = spark.read.schema(classified.schema).parquet(path)
    cols = ["user_id", "business_id", "rating"] + (["review_ts"] if table == "review_train" else [])
    return stored.where(F.col("outcome") == reviews.VALID).select(*cols)


def review_train_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid training ratings (user_id, business_id, rating, review_ts); rejects kept beside them."""
    return _scan_job(spark, folder, "review_train", "train", out)


def review_test_scan(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid test ratings (user_id, business_id, rating); rejects kept beside them."""
    return _scan_job(spark, folder, "review_test", "test", out)


def review_files_load(spark: SparkSession, folder: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Ratings of the rating export files, with rejected lines in a quarantine table beside them.

    A ``strict`` run stops at a rejected line before anything is written.
    """
    target = run_folder(spark, "review_files_load", out)
    return rating_lines.load(read_table(spark, folder, "review_lines"), sub(target, "lines"), strict)[0]


def review_files_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which rating export files a strict load would take, and the first fault of the others."""
    return rating_lines.file_reports(rating_lines.judge_lines(read_table(spark, folder, "review_lines")))


def review_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Header rows and rows with missing or unparsable stars from both files, written
    to a quarantine table: source, user_id, business_id, stars, reason."""
    target = run_folder(spark, "review_rejects", out)
    rejects = reviews.rejected_reviews(read_table(spark, folder, "review_train"), "train").unionByName(
        reviews.rejected_reviews(read_table(spark, folder, "review_test"), "test")
    )
    return materialize(rejects, sub(target, "quarantine"))


def review_train_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current rating per (reviewer, business): latest review_ts, then highest rating."""
    return train_current(spark, folder)


def rating_id_dictionary_train(spark: SparkSession, folder: str) -> DataFrame:
    """kind, key, id: dense ids for the training reviewers and businesses."""
    return dictionary.id_dictionary(train_valid(spark, folder))


def rating_id_dictionary_all(spark: SparkSession, folder: str) -> DataFrame:
    """kind, key, id, in_train: dense ids for every key of train and test."""
    return dictionary.id_dictionary(train_valid(spark, folder), test_valid(spark, folder))


def ratings_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid training row with its dense user and business ids."""
    ids = rating_id_dictionary_all(spark, folder)
    encoded = dictionary.encode(train_valid(spark, folder), ids)
    return encoded.select("user_id", "business_id", "user_idx", "business_idx", "rating")


def business_vector_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each business's current ratings by reviewer, in maps of bounded size."""
    return ratings.vector_chunks(stored_current(spark, folder), "business_id", "user_id")


def user_vector_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewer's current ratings by business, in maps of bounded size."""
    return ratings.vector_chunks(stored_current(spark, folder), "user_id", "business_id")


def user_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_means(train_current(spark, folder))


def business_mean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.business_means(train_current(spark, folder))


def review_business_skew(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.business_skew(train_valid(spark, folder), 20)


def review_user_skew(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.user_skew(train_current(spark, folder), 20)


def review_bucket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.business_bucket_sizes(train_valid(spark, folder), 8)


def review_star_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.star_distribution(train_valid(spark, folder), test_valid(spark, folder))


def co_rating_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.co_rating_pair_count(train_current(spark, folder))


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per business and overall (HyperLogLog++), exact row counts."""
    return sketches.approx_distinct_raters(train_valid(spark, folder))


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per outcome of every raw source: accepted, and rejected per reason."""
    return quality.quality_report(
        spark,
        read_table(spark, folder, "survey_lines"),
        read_table(spark, folder, "survey_responses"),
        read_table(spark, folder, "review_train"),
        read_table(spark, folder, "review_test"),
    )

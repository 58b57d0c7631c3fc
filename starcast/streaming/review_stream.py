"""Streams over arriving training ratings: quarantine plus an upserted current-rating
table, and running business means where re-ratings replace earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.ratings import business_means
from starcast.sources import reviews
from starcast.streaming.common import (
    BATCH_COLUMN,
    compact,
    keyed_table,
    read_batches,
    run_until_caught_up,
    table_stream,
    write_batch,
    write_change,
)

CURRENT_COLUMNS = ["rating", "review_ts", "n_rows"]
MEAN_COLUMNS = ["n_raters", "mean_rating"]
REJECT_COLUMNS = ["source", "user_id", "business_id", "stars", "reason"]


def quarantine_reviews(
    spark: SparkSession, source: str, table: str, out: str, label: str,
    max_files_per_trigger: int | None = None, continuous: str | None = None,
) -> StreamingQuery:
    """Write header rows and rows with missing or unparsable stars to ``out/quarantine``."""
    classified = reviews.classify_reviews(table_stream(spark, source, table, max_files_per_trigger))
    rejects = classified.where(F.col("outcome") != reviews.VALID).select(
        F.lit(label).alias("source"), "user_id", "business_id", "stars", F.col("outcome").alias("reason")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/quarantine", batch_id)

    return run_until_caught_up(rejects, on_batch, f"{out}/checkpoints/quarantine", continuous=continuous)


def running_pairs(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current rating of each (user_id, business_id) pair, as a streaming aggregate."""
    valid = reviews.valid_reviews(table_stream(spark, source, "review_train", max_files_per_trigger))
    return valid.groupBy("user_id", "business_id").agg(
        F.max(F.struct("review_ts", "rating")).alias("_cur"), F.count(F.lit(1)).alias("n_rows")
    ).select("user_id", "business_id", F.col("_cur.rating").alias("rating"), F.col("_cur.review_ts").alias("review_ts"), "n_rows")


def upsert_current(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None, continuous: str | None = None
) -> StreamingQuery:
    """Keep ``out/current`` keyed by (user_id, business_id): latest review_ts wins (null
    earliest, ties to the higher rating), whatever the arrival order; n_rows counts valid rows.

    A streaming aggregate in update mode: the state store holds one entry per
    pair, and each batch writes only the pairs it changed.
    """
    current = running_pairs(spark, source, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_change(batch, f"{out}/current", batch_id)

    return run_until_caught_up(
        current, on_batch, f"{out}/checkpoints/current", output_mode="update", continuous=continuous
    )


def compact_current(spark: SparkSession, out: str) -> int | None:
    """Fold the current-rating change log into a snapshot (run between stream runs or
    beside the stream); returns the batch the snapshot covers."""
    return compact(spark, f"{out}/current", ["user_id", "business_id"], CURRENT_COLUMNS)


def current_table(spark: SparkSession, out: str) -> DataFrame:
    """user_id, business_id, rating, review_ts, n_rows as of the last processed batch."""
    table = keyed_table(spark, f"{out}/current", ["user_id", "business_id"], CURRENT_COLUMNS)
    if table is None:
        return spark.createDataFrame([], "user_id string, business_id string, rating double, review_ts timestamp, n_rows bigint")
    return table


def quarantined_reviews(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", REJECT_COLUMNS)


def business_means_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None, continuous: str | None = None
) -> StreamingQuery:
    """Keep ``out/means`` keyed by business: the mean of its current ratings and its raters.

    The current rating of every pair is kept in ``out/rated``, as :func:`upsert_current` keeps
    it. A batch writes the pairs it changed there, then the means of their businesses. The
    table is summed before it is cut to those businesses, so one with many raters spreads
    over all tasks; a batch that is run again writes the same rows.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_change(batch, f"{out}/rated", batch_id)
        changed = spark.read.schema(batch.schema).parquet(f"{out}/rated/log/{BATCH_COLUMN}={batch_id}")
        current = keyed_table(spark, f"{out}/rated", ["user_id", "business_id"], CURRENT_COLUMNS)
        touched = changed.select("business_id").distinct()
        write_change(business_means(current).join(touched, "business_id", "left_semi"), f"{out}/means", batch_id)

    return run_until_caught_up(
        running_pairs(spark, source, max_files_per_trigger), on_batch, f"{out}/checkpoints/means",
        output_mode="update", continuous=continuous,
    )


def compact_means(spark: SparkSession, out: str) -> None:
    """Fold the change logs behind the running means into snapshots."""
    compact(spark, f"{out}/rated", ["user_id", "business_id"], CURRENT_COLUMNS)
    compact(spark, f"{out}/means", ["business_id"], MEAN_COLUMNS)


def current_business_means(spark: SparkSession, out: str) -> DataFrame:
    """business_id, n_raters, mean_rating as of the last processed batch."""
    table = keyed_table(spark, f"{out}/means", ["business_id"], MEAN_COLUMNS)
    if table is None:
        return spark.createDataFrame([], "business_id string, n_raters bigint, mean_rating double")
    return table

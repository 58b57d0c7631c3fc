"""Streams over arriving survey export lines: ingest with quarantine, running country counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.operators import survey
from starcast.sources import survey_lines as lines_src
from starcast.streaming.common import (
    compact,
    keyed_table,
    read_batches,
    run_until_caught_up,
    table_stream,
    write_batch,
    write_change,
)

PARSED_COLUMNS = ["file_name", "line_no", "country", "salary", "salary_type"]
REJECT_COLUMNS = ["file_name", "line_no", "reason", "line"]


def ingest_lines(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None, continuous: str | None = None
) -> StreamingQuery:
    """Parse arriving lines by position: data lines to ``out/lines``, rejected lines with
    their reason to ``out/quarantine``, progress in ``out/checkpoint``. Header copies are dropped."""
    classified = lines_src.classify_lines(table_stream(spark, source, "survey_lines", max_files_per_trigger))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.where(F.col("outcome") == lines_src.PARSED).select(*PARSED_COLUMNS), f"{out}/lines", batch_id)
            rejects = batch.where(F.col("outcome").isin(*lines_src.REJECT_REASONS)).select(
                "file_name", "line_no", F.col("outcome").alias("reason"), "line"
            )
            write_batch(rejects, f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return run_until_caught_up(classified, on_batch, f"{out}/checkpoints/lines", continuous=continuous)


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/lines", PARSED_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", REJECT_COLUMNS)


def count_countries(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None, continuous: str | None = None
) -> StreamingQuery:
    """Keep usable-line counts per cleaned country in ``out/counts`` as lines arrive.

    A streaming aggregate in update mode: the state store holds one counter per
    country, and each batch writes only the countries whose count changed.
    """
    parsed = lines_src.parse_lines(table_stream(spark, source, "survey_lines", max_files_per_trigger))
    kept = survey.kept_rows(survey.classify_responses(parsed))
    counts = kept.groupBy(F.col("country_clean").alias("country")).agg(F.count(F.lit(1)).alias("n"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_change(batch, f"{out}/counts", batch_id)

    return run_until_caught_up(
        counts, on_batch, f"{out}/checkpoints/counts", output_mode="update", continuous=continuous
    )


def compact_counts(spark: SparkSession, out: str) -> int | None:
    """Fold the country-count change log into a snapshot; returns the batch it covers."""
    return compact(spark, f"{out}/counts", ["country"], ["n"])


def current_country_counts(spark: SparkSession, out: str) -> DataFrame:
    """is_total, country, n: the latest count of every country plus the total."""
    counts = keyed_table(spark, f"{out}/counts", ["country"], ["n"])
    if counts is None:
        counts = spark.createDataFrame([], "country string, n bigint")
    return survey.with_total(counts)

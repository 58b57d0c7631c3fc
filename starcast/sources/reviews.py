"""Rating files: drop export header rows, parse star text, quarantine the rest.

A rating row is exactly one of: a header copy, a row with missing star text,
a row with star text that is not a decimal number, a row without a reviewer or a
business, or a valid rating. The
classification is one projection over the scan, so valid rows and rejects come
from the same pass and always add up to the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import decimal_or_null, strip_controls

HEADER = "header"
MISSING_STARS = "missing_stars"
BAD_STARS = "bad_stars"
MISSING_KEY = "missing_key"
VALID = "valid"
REJECT_REASONS = (HEADER, MISSING_STARS, BAD_STARS)


def lacks_key() -> Column:
    """No reviewer or no business: what a raw file's empty field is read as.

    An empty key in a table is a key like any other.
    """
    return F.col("user_id").isNull() | F.col("business_id").isNull()


def is_header_row(df: DataFrame) -> Column:
    """A copy of the export header: every field equals its own column name."""
    return (
        (F.col("user_id") == "user_id")
        & (F.col("business_id") == "business_id")
        & F.col("stars").eqNullSafe("stars")
    )


def classify_reviews(df: DataFrame) -> DataFrame:
    """Add ``outcome`` (valid or a reject reason) and the parsed ``rating``."""
    trimmed = strip_controls("stars")
    rating = decimal_or_null(trimmed)
    outcome = (
        F.when(is_header_row(df), F.lit(HEADER))
        .when(trimmed.isNull() | (trimmed == ""), F.lit(MISSING_STARS))
        .when(rating.isNull(), F.lit(BAD_STARS))
        .when(lacks_key(), F.lit(MISSING_KEY))
        .otherwise(F.lit(VALID))
    )
    return df.withColumn("outcome", outcome).withColumn("rating", rating)


def valid_reviews(df: DataFrame) -> DataFrame:
    """Valid rating rows: the raw columns minus ``stars``, plus ``rating`` (double).

    Keys are kept exactly as stored; repeated rows and repeated pairs are kept.
    """
    keep = [c for c in df.columns if c != "stars"]
    # A necessary condition stated on the raw column, so the scan can apply it.
    classified = classify_reviews(df.where(F.col("stars").isNotNull())).where(F.col("outcome") == VALID)
    cols = ["user_id", "business_id", "rating"] + [c for c in keep if c not in ("user_id", "business_id")]
    return classified.select(*cols)


def rejected_reviews(df: DataFrame, source: str) -> DataFrame:
    """Rows that are not valid ratings, with the stored stars and the reason."""
    return (
        classify_reviews(df)
        .where(F.col("outcome") != VALID)
        .select(
            F.lit(source).alias("source"),
            "user_id",
            "business_id",
            "stars",
            F.col("outcome").alias("reason"),
        )
    )


def ingest(df: DataFrame, source: str, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """One pass over a raw rating table: every row is written once under ``path``,
    partitioned by outcome, and (valid rows, rejected rows) are read back.

    Later steps scan the written table, whose valid partition holds parsed
    ratings, instead of re-parsing the raw file each time. With ``strict``, a row
    that is neither a rating nor a header copy stops the job instead.
    """
    classified = classify_reviews(df).withColumn("source", F.lit(source))
    if strict:
        row = F.concat_ws(",", "user_id", "business_id", "stars")
        unusable = F.raise_error(F.concat(F.lit(f"unusable row in {source} ("), "outcome", F.lit("): "), row)).cast("string")
        classified = classified.withColumn("outcome", F.when(F.col("outcome").isin(VALID, HEADER), F.col("outcome")).otherwise(unusable))
    classified.write.mode("overwrite").partitionBy("outcome").parquet(path)
    stored = df.sparkSession.read.schema(classified.schema).parquet(path)
    keep = [c for c in df.columns if c != "stars"]
    valid = stored.where(F.col("outcome") == VALID).select(
        "user_id", "business_id", "rating", *[c for c in keep if c not in ("user_id", "business_id")]
    )
    rejects = stored.where(F.col("outcome") != VALID).select(
        "source", "user_id", "business_id", "stars", F.col("outcome").alias("reason")
    )
    return valid, rejects

"""Approximate distinct counts with HyperLogLog sketches (``hll_sketch_agg``).

A sketch holds the few values of a small group as they are and grows to at most 2^14
registers, so most groups take some bytes. Estimates have a relative standard deviation
below 1%; a 5% error is more than five of them away. Past a few groups Spark sorts a
task's rows and keeps one sketch at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_REGISTERS = 14


def distinct_estimate(df: DataFrame, key: str, value: str, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """is_total, <key>, n_rows, n_<value>_est: per key and overall, with the exact row count."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(log_registers))).alias("estimate")
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), estimate
    )
    overall = df.agg(F.count(F.lit(1)).alias("n_rows"), estimate)
    return per_key.select(F.lit(False).alias("is_total"), key, "n_rows", "estimate").unionByName(
        overall.select(F.lit(True).alias("is_total"), F.lit(None).cast("string").alias(key), "n_rows", "estimate")
    )


def approx_distinct_raters(train_valid: DataFrame, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """is_total, business_id, n_rows, n_raters_est over valid training rows."""
    est = distinct_estimate(train_valid, "business_id", "user_id", log_registers)
    # An estimate of a non-empty set is at least 1.
    return est.select(
        "is_total", "business_id", "n_rows", F.greatest(F.col("estimate"), F.lit(1)).cast("bigint").alias("n_raters_est")
    ).where(F.col("n_rows") > 0)

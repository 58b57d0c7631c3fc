"""Exact medians of groups of any size.

A group's values are cut into ranges at approximate quantiles. Counts per range tell which
range holds the middle, and only that range's values are put in order, equal ones as one row
with their count. The cuts decide how much is sorted, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUTS = 64


def medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``median`` of the non-null values of each group, the mean of the two middle
    ones for an even number of them. A group without values has no row."""
    values = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    shares = [(i + 1) / (CUTS + 1) for i in range(CUTS)]
    cuts = values.groupBy(key).agg(F.percentile_approx("_value", shares, 10 * CUTS).alias("_cuts"))
    # A cut counts distinct values, not rows: a value that many rows share fills one row either way.
    ranged = values.join(cuts, key).select(key, "_value", "_n", F.size(F.filter("_cuts", lambda cut: cut < F.col("_value"))).alias("_range"))
    by_range = Window.partitionBy(key).orderBy("_range")
    middle = (
        ranged.groupBy(key, "_range").agg(F.sum("_n").alias("_in"))
        .select(
            key, "_range", (F.sum("_in").over(by_range) - F.col("_in")).alias("_before"), "_in",
            F.sum("_in").over(Window.partitionBy(key)).alias("_all"),
        )
        # Places of the middle rows, counted from 1: one and the same for an odd number.
        .withColumn("_low", F.floor((F.col("_all") + 1) / 2)).withColumn("_high", F.floor(F.col("_all") / 2) + 1)
        .where((F.col("_before") < F.col("_high")) & (F.col("_before") + F.col("_in") >= F.col("_low")))
    )
    in_range = Window.partitionBy(key, "_range").orderBy("_value")
    placed = ranged.join(middle, [key, "_range"]).withColumn("_upto", F.col("_before") + F.sum("_n").over(in_range))

    def at(place: str) -> Column:
        return F.max(F.when((F.col(place) <= F.col("_upto")) & (F.col(place) > F.col("_upto") - F.col("_n")), F.col("_value")))

    return placed.groupBy(key).agg(at("_low").alias("_a"), at("_high").alias("_b")).select(
        key, F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise((F.col("_a") + F.col("_b")) / 2).alias("median")
    )

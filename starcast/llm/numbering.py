"""Global row numbers without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.plans.common import materialize


def numbered(rows: DataFrame, order: list[str], path: str, into: str = "row") -> DataFrame:
    """``rows`` with their places from 0 in the order of the columns ``order``, written to ``path``.

    Rows are dealt to tasks by ranges of that order and numbered there; a short table with a
    row per task tells how many come before. Rows that are equal in ``order`` may swap places.
    Their position in the input breaks the tie, so many equal ones spread over tasks too.
    """
    tie = F.monotonically_increasing_id()
    ranged = rows.withColumn("__tie", tie).repartitionByRange(*order, "__tie").sortWithinPartitions(*order, "__tie").drop("__tie")
    stored = materialize(ranged.withColumn("__task", F.spark_partition_id()).withColumn("__place", F.monotonically_increasing_id()), path)
    tasks = stored.groupBy("__task").agg(F.count(F.lit(1)).alias("__n"), F.min("__place").alias("__first"))
    earlier = Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("__task", (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__start"))
    return stored.join(F.broadcast(starts), "__task").withColumn(into, F.col("__start") + F.col("__place")).drop("__task", "__place", "__start")

"""How rows spread over partitions: as read, and after hashing on a key.

A layout is profiled by computing which partition each row would occupy and
counting per partition where the rows are read; no layout is materialized, so
profiling a two-partition layout never funnels the data through two tasks.

Partition ids are reported explicitly and zero-filled from ``spark.range``, so
an empty partition shows as 0 instead of vanishing from a ``groupBy``. The
zero-fill side has exactly ``n`` rows, so broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.text import java_hash_bucket

INPUT_LAYOUT = "input"
HASHED_LAYOUT = "hashed"


def _zero_fill(spark: SparkSession, sizes: DataFrame, n: int, id_col: str, count_cols: list[str]) -> DataFrame:
    ids = spark.range(n).select(F.col("id").cast("int").alias(id_col))
    filled = ids.join(F.broadcast(sizes), id_col, "left")
    return filled.select(id_col, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in count_cols])


def input_group(n_input: int, n: int):
    """The group (0..n-1) an input partition falls in when the input's partitions are
    merged, in order, into ``n`` contiguous groups without a shuffle."""
    return lambda pid: (pid * F.lit(n) / F.lit(max(n_input, 1))).cast("int")


def input_partition_sizes(df: DataFrame, n: int) -> DataFrame:
    """partition_id, n_rows of ``df``'s input partitions merged, in order, into ``n`` groups.

    Rows are counted where they are read (one counter per input partition) and
    the counts are then summed per group, so no task ever holds more than its
    own input split; merging the partitions themselves would funnel the whole
    input through ``n`` tasks.
    """
    spark = df.sparkSession
    n_input = df.rdd.getNumPartitions()
    per_input = df.select(F.spark_partition_id().alias("_pid")).groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    sizes = per_input.groupBy(input_group(n_input, n)(F.col("_pid")).alias("partition_id")).agg(
        F.sum("_n").alias("n_rows")
    )
    return _zero_fill(spark, sizes, n, "partition_id", ["n_rows"])


def hashed_partition_sizes(df: DataFrame, key: str, n: int) -> DataFrame:
    """partition_id, n_rows when rows are placed by the Java string hash of ``key`` mod ``n``.

    A null key goes to partition 0, as Java's ``HashPartitioner`` places it.
    Counting by bucket is a partial-then-final aggregate: no row moves, only
    ``n`` counters per task.
    """
    spark = df.sparkSession
    sizes = (
        df.select(java_hash_bucket(F.col(key), n).alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return _zero_fill(spark, sizes, n, "partition_id", ["n_rows"])


def two_layout_profile(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """layout, partition_id, n_rows for the input layout and the hashed layout."""
    return (
        input_partition_sizes(df, n)
        .select(F.lit(INPUT_LAYOUT).alias("layout"), "partition_id", "n_rows")
        .unionByName(
            hashed_partition_sizes(df, key, n).select(F.lit(HASHED_LAYOUT).alias("layout"), "partition_id", "n_rows")
        )
    )


def keyed_counts_by_layout(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """layout, partition_id, key, n: the per-key count as each layout computes it.

    On the input layout each of the ``n`` merged partitions counts the keys it
    holds, so a key can appear in several partitions. On the hashed layout all
    rows of a key sit in its Java-hash partition, so each key appears once.
    Both are computed with partial aggregation where the rows are read; only
    per-key counters move, never rows. Per key, both layouts sum to the same n.
    """
    n_input = df.rdd.getNumPartitions()
    group = input_group(n_input, n)(F.spark_partition_id())
    on_input = df.groupBy(group.alias("partition_id"), F.col(key)).agg(F.count(F.lit(1)).alias("n"))
    on_hashed = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "partition_id", java_hash_bucket(F.col(key), n)
    )
    return on_input.select(F.lit(INPUT_LAYOUT).alias("layout"), "partition_id", key, "n").unionByName(
        on_hashed.select(F.lit(HASHED_LAYOUT).alias("layout"), "partition_id", key, "n")
    )


def bucket_profile(df: DataFrame, key: str, n: int) -> DataFrame:
    """bucket, n_rows, n_keys, max_key_rows for ``n`` Java-hash buckets of ``key``.

    Rows are first counted per key (partial aggregation, so a hot key costs one
    counter per task), then the per-key counts are rolled up per bucket.
    """
    spark = df.sparkSession
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("key_rows"))
    per_bucket = (
        per_key.withColumn("bucket", java_hash_bucket(F.col(key), n))
        .groupBy("bucket")
        .agg(
            F.sum("key_rows").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
            F.max("key_rows").alias("max_key_rows"),
        )
    )
    return _zero_fill(spark, per_bucket, n, "bucket", ["n_rows", "n_keys", "max_key_rows"])


def partition_report_lines(profile: DataFrame) -> DataFrame:
    """Two report lines, ``Standard`` (input layout) then ``partition`` (hashed layout),
    each with the partition sizes in partition order."""
    label = F.when(F.col("layout") == INPUT_LAYOUT, F.lit("Standard")).otherwise(F.lit("partition"))
    sizes = F.array_sort(F.collect_list(F.struct("partition_id", "n_rows")))
    return (
        profile.groupBy("layout")
        .agg(sizes.alias("_sizes"))
        .select(
            label.alias("label"),
            F.array_join(F.transform("_sizes", lambda s: s["n_rows"].cast("string")), ",").alias("sizes"),
            F.when(F.col("layout") == INPUT_LAYOUT, 0).otherwise(1).alias("_order"),
        )
        .orderBy("_order")
        .drop("_order")
    )

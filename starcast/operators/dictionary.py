"""Dense integer ids for string keys, numbered 1..N in byte order, without gaps.

A global ``row_number()`` would move every key into one task. Instead:

1. range-partition the distinct keys and sort each partition, so partition p
   holds a contiguous run of the order;
2. number rows inside each partition (``monotonically_increasing_id`` is the
   partition id in the high bits and the position in the low bits);
3. write that result to a table in the shared checkpoint folder: range bounds
   come from a sample, and pinning them means the partition sizes and the
   positions are read from the same layout (one pass, unlike an RDD checkpoint
   of an uncached plan, which computes it twice);
4. an offset per (partition, kind) is the running total of the earlier
   partitions' sizes; it is a table of at most ``partitions x kinds`` rows,
   so it is broadcast.

The result equals ``row_number() OVER (PARTITION BY kind ORDER BY key)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.skew import hot_keys, salted_join
from starcast.session import job_folder


def dense_ids(keys: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """``kind``, ``key``, ``id`` (plus any other columns): number the keys of each kind
    1..N in key order.

    ``keys`` has columns ``kind`` and ``key`` and must hold each (kind, key) once;
    null keys are dropped. Other columns are carried through.
    """
    spark = keys.sparkSession
    n = n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    extra = [c for c in keys.columns if c not in ("kind", "key")]
    path = job_folder(spark, "dense_ids")
    (
        keys.where(F.col("key").isNotNull())
        .repartitionByRange(n, "kind", "key")
        .sortWithinPartitions("kind", "key")
        .select(
            "kind", "key", *extra, F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid")
        )
        .write.mode("overwrite")
        .parquet(path)
    )
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("pid", "kind").agg(F.count(F.lit(1)).alias("size"), F.min("mid").alias("first_mid"))
    # At most n_partitions x kinds rows: the window is tiny.
    earlier = Window.partitionBy("kind").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "pid", "kind", "first_mid", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset")
    )
    return ranged.join(F.broadcast(offsets), ["pid", "kind"]).select(
        "kind",
        "key",
        (F.col("offset") + F.col("mid") - F.col("first_mid") + 1).cast("int").alias("id"),
        *extra,
    )


def rating_keys(ratings: DataFrame) -> DataFrame:
    """kind ('user' or 'business') and key for every row of a rating table."""
    return ratings.select(F.lit("user").alias("kind"), F.col("user_id").alias("key")).unionByName(
        ratings.select(F.lit("business").alias("kind"), F.col("business_id").alias("key"))
    )


def id_dictionary(train_valid: DataFrame, test_valid: DataFrame | None = None) -> DataFrame:
    """kind, key, id (and in_train when test rows are given) for reviewers and businesses.

    Train and test keys are reduced to distinct keys in one aggregate, which
    also records whether a key occurs in training.
    """
    if test_valid is None:
        return dense_ids(rating_keys(train_valid).distinct())
    keys = (
        rating_keys(train_valid)
        .withColumn("in_train", F.lit(True))
        .unionByName(rating_keys(test_valid).withColumn("in_train", F.lit(False)))
        .groupBy("kind", "key")
        .agg(F.max("in_train").alias("in_train"))
    )
    return dense_ids(keys)


def encode(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add user_idx and business_idx from a dictionary (kind, key, id).

    The dictionary has one row per key, so each side of the join is keyed by a
    unique key on the dictionary side. The rows of a business that many ratings
    name are spread over several tasks.
    """
    users = dictionary.where(F.col("kind") == "user").select(
        F.col("key").alias("user_id"), F.col("id").alias("user_idx")
    )
    businesses = dictionary.where(F.col("kind") == "business").select(
        F.col("key").alias("business_id"), F.col("id").alias("business_idx")
    )
    rows = ratings.join(users, "user_id")
    return salted_join(rows, businesses, "business_id", hot_keys(ratings, "business_id"), spread_by=["user_idx"])


def decode(scored: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace user_idx and business_idx by user_id and business_id."""
    users = dictionary.where(F.col("kind") == "user").select(
        F.col("key").alias("user_id"), F.col("id").alias("user_idx")
    )
    businesses = dictionary.where(F.col("kind") == "business").select(
        F.col("key").alias("business_id"), F.col("id").alias("business_idx")
    )
    return scored.join(users, "user_idx").join(businesses, "business_idx").drop("user_idx", "business_idx")

"""Training-set preparation and per-key rating statistics.

``current_ratings`` is the training set of every neighbor-based job: one
rating per (reviewer, business), the latest one winning. Ratings are dealt by
pair, so a reviewer or business holding many rows never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.layout import bucket_profile
from starcast.operators.skew import attach_scalars


_NULL_TIME_KEY = -(1 << 63)  # below every real timestamp, so a null time counts as earliest


def current_ratings(valid: DataFrame) -> DataFrame:
    """user_id, business_id, rating, review_ts, n_rows: the latest rating of each pair.

    The latest ``review_ts`` wins, a null time counting as earliest; among rows
    tied on time, the highest rating wins, whatever the arrival order.

    Two hash aggregates with fixed-width buffers: per (pair, time) the highest
    rating and a row count, then per pair the rating at the latest time. (A
    ``max`` over a (time, rating) struct would force a sort-based aggregate.)
    """
    return merge_current(valid.withColumn("n_rows", F.lit(1).cast("bigint")))


def merge_current(rows: DataFrame) -> DataFrame:
    """Latest-wins reduction of rows that each stand for ``n_rows`` ratings.

    Rows are dealt by pair first, so both aggregates run where the rows then lie, and
    the ratings move once.

    Raw ratings have ``n_rows`` 1; a stored current table can be unioned with
    newly arrived ratings and reduced again, which gives the same table as
    reducing all ratings at once.
    """
    time_key = F.coalesce(F.unix_micros("review_ts"), F.lit(_NULL_TIME_KEY))
    per_time = (
        rows.select("user_id", "business_id", "rating", "n_rows", time_key.alias("_t"))
        .repartition("user_id", "business_id")
        .groupBy("user_id", "business_id", "_t")
        .agg(F.max("rating").alias("_r"), F.sum("n_rows").alias("_n"))
    )
    per_pair = per_time.groupBy("user_id", "business_id").agg(
        F.max_by("_r", "_t").alias("rating"), F.max("_t").alias("_t"), F.sum("_n").alias("n_rows")
    )
    return per_pair.select(
        "user_id",
        "business_id",
        "rating",
        F.when(F.col("_t") != _NULL_TIME_KEY, F.timestamp_micros("_t")).alias("review_ts"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def user_means(current: DataFrame) -> DataFrame:
    """user_id, n_items, mean_rating over current ratings."""
    return current.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("rating").alias("mean_rating")
    )


def business_means(current: DataFrame) -> DataFrame:
    """business_id, n_raters, mean_rating over current ratings."""
    return current.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_raters"), F.avg("rating").alias("mean_rating")
    )


def vector_chunks(current: DataFrame, key: str, member: str, max_entries: int = 100_000) -> DataFrame:
    """``key``, chunk, n_chunks, ratings, sum_sq: the rating vector of each ``key`` in maps of
    at most about ``max_entries`` entries from ``member`` to rating.

    A key with n ratings gets ceil(n / max_entries) chunks, and a member's chunk is a hash
    of its id, so no row and no task holds more than a chunk. Together the chunks of a key
    are exactly its vector, and their ``sum_sq`` add up to its squared length.
    """
    # Only keys with more than a chunk are looked up: a short list, so no rating moves for it.
    sizes = current.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > max_entries)
    long = sizes.select(key, F.ceil(F.col("_n") / F.lit(float(max_entries))).cast("int").alias("_chunks"))
    keyed = current.join(F.broadcast(long), key, "left").withColumn("n_chunks", F.coalesce("_chunks", F.lit(1))).withColumn(
        "chunk", F.pmod(F.xxhash64(member), F.col("n_chunks")).cast("int")
    )
    return keyed.groupBy(key, "chunk", "n_chunks").agg(
        F.map_from_entries(F.collect_list(F.struct(member, "rating"))).alias("ratings"),
        F.sum(F.col("rating") * F.col("rating")).alias("sum_sq"),
    )


def _top(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with a gapless rank; a per-task top-n then a merge."""
    top = df.orderBy(*order).limit(n)
    # The window runs over at most n rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def business_skew(valid: DataFrame, n: int = 20) -> DataFrame:
    """rank, business_id, n_rows, n_raters, share: the businesses with the most rows."""
    per_business = valid.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_raters")
    )
    top = _top(per_business, [F.col("n_rows").desc(), F.col("business_id").asc()], n)
    total = valid.agg(F.count(F.lit(1)).alias("_total"))
    return attach_scalars(top, total).select(
        "rank", "business_id", "n_rows", "n_raters", (F.col("n_rows") / F.col("_total")).alias("share")
    )


def user_skew(current: DataFrame, n: int = 20) -> DataFrame:
    """rank, user_id, n_items, pair_share: reviewers whose histories cost the most pairs."""
    per_user = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))
    top = _top(per_user, [F.col("n_items").desc(), F.col("user_id").asc()], n)
    total = per_user.agg(F.sum(F.col("n_items") * F.col("n_items")).alias("_pairs"))
    return attach_scalars(top, total).select(
        "rank", "user_id", "n_items", ((F.col("n_items") * F.col("n_items")) / F.col("_pairs")).alias("pair_share")
    )


def business_bucket_sizes(valid: DataFrame, n: int = 8) -> DataFrame:
    """bucket, n_rows, n_businesses, max_business_rows over ``n`` Java-hash buckets."""
    return bucket_profile(valid, "business_id", n).select(
        "bucket",
        "n_rows",
        F.col("n_keys").alias("n_businesses"),
        F.col("max_key_rows").alias("max_business_rows"),
    )


def star_distribution(train_valid: DataFrame, test_valid: DataFrame) -> DataFrame:
    """source, rating, n_rows, share per parsed rating value and file."""
    both = train_valid.select(F.lit("train").alias("source"), "rating").unionByName(
        test_valid.select(F.lit("test").alias("source"), "rating")
    )
    counts = both.groupBy("source", "rating").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per (source, distinct rating): the window is over a short list.
    per_source = F.sum("n_rows").over(Window.partitionBy("source"))
    return counts.select("source", "rating", "n_rows", (F.col("n_rows") / per_source).alias("share"))


def co_rating_pair_count(current: DataFrame) -> DataFrame:
    """n_users, n_ratings, n_ordered_pairs, max_items: the size of the reviewer self-join."""
    per_user = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce(F.sum(F.col("k") * F.col("k")), F.lit(0)).cast("bigint").alias("n_ordered_pairs"),
        F.max("k").cast("bigint").alias("max_items"),
    )

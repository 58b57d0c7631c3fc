"""Cosine similarity between businesses over their common reviewers.

sim(a, b) = sum(r_a * r_b) / (sqrt(sum r_a^2) * sqrt(sum r_b^2)), all three sums
over the reviewers who rated both; 0 when the denominator is 0. No centering,
support threshold or neighbor cap.

A reviewer with k ratings yields k(k-1)/2 pairs. :class:`Histories` moves ratings and
not pairs: each goes, with the rest of its reviewer's history, to the task that sums the
pairs of its business. :func:`co_ratings` is the plain self-join, for updates that
touch few reviewers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.dictionary import dense_ids
from starcast.operators.skew import DEFAULT_HOT_FRACTION, hot_from_counts, salted_join
from starcast.plans.common import materialize
from starcast.session import job_folder

PAIRS_PER_TASK = 1 << 22
PLACES_AT_ONCE = 1000
# Whether tables must be dealt by every key of a join, or may be by some of them.
ALL_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def cosine(dot: Column, sum_sq_a: Column, sum_sq_b: Column) -> Column:
    denominator = F.sqrt(sum_sq_a) * F.sqrt(sum_sq_b)
    return F.when(denominator > 0, dot / denominator).otherwise(F.lit(0.0))


def co_ratings(current: DataFrame, hot_users: DataFrame | None = None) -> DataFrame:
    """business_a, business_b, r_a, r_b per common reviewer, for business_a < business_b."""
    if hot_users is None:
        per_user = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"))
        hot_users = hot_from_counts(per_user, "user_id", "n_items", DEFAULT_HOT_FRACTION)
    left = current.select("user_id", F.col("business_id").alias("business_a"), F.col("rating").alias("r_a"))
    right = current.select("user_id", F.col("business_id").alias("business_b"), F.col("rating").alias("r_b"))
    pairs = salted_join(left, right, "user_id", hot_users, spread_by=["business_a"])
    return pairs.where(F.col("business_a") < F.col("business_b")).drop("user_id")


SUM_COLUMNS = ["n_common", "dot", "sum_sq_a", "sum_sq_b"]


def pair_sums(co: DataFrame) -> DataFrame:
    """business_a, business_b and the additive sums behind the cosine."""
    return co.groupBy("business_a", "business_b").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum(F.col("r_a") * F.col("r_b")).alias("dot"),
        F.sum(F.col("r_a") * F.col("r_a")).alias("sum_sq_a"),
        F.sum(F.col("r_b") * F.col("r_b")).alias("sum_sq_b"),
    )


def similarity_from_sums(sums: DataFrame) -> DataFrame:
    """business_a, business_b, n_common, similarity for pairs with a common reviewer."""
    return sums.where(F.col("n_common") > 0).select(
        "business_a",
        "business_b",
        F.col("n_common").cast("bigint").alias("n_common"),
        cosine(F.col("dot"), F.col("sum_sq_a"), F.col("sum_sq_b")).alias("similarity"),
    )


def aggregate_pairs(co: DataFrame) -> DataFrame:
    """business_a, business_b, n_common, similarity from co-ratings."""
    return similarity_from_sums(pair_sums(co))


def number_businesses(raters: DataFrame) -> DataFrame:
    """business_id, number from 1 for businesses with ``n`` raters, the most popular last."""
    by_popularity = F.concat(F.lpad(F.col("n").cast("string"), 19, "0"), "business_id")
    keys = raters.select(F.lit("business").alias("kind"), by_popularity.alias("key"), "business_id")
    return dense_ids(keys).select("business_id", F.col("id").alias("number"))


@dataclass
class Histories:
    """Every reviewer's current ratings in one row, with businesses as numbers.

    Numbers rise with a business's popularity. Each pair of businesses is summed in the task
    of the lower number, so the most popular ones, which meet most others, burden nobody.
    """

    rows: DataFrame  # user_id, numbers (ascending), ratings
    numbers: DataFrame  # business_id, number
    n_tasks: int

    @classmethod
    def of(
        cls, current: DataFrame, pairs_per_task: int = PAIRS_PER_TASK, numbers: DataFrame | None = None, path: str | None = None,
    ) -> "Histories":
        """Write the histories of ``current`` to ``path`` or else a job folder.

        Its businesses are numbered, unless ``numbers`` has them.
        """
        spark = current.sparkSession
        raters = current.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
        numbers = number_businesses(raters) if numbers is None else numbers
        rated = salted_join(
            current.select("user_id", "business_id", "rating"), numbers, "business_id",
            hot_from_counts(raters, "business_id", "n"), spread_by=["user_id"],
        )
        items = F.sort_array(F.collect_list(F.struct("number", "rating"))).alias("items")
        rows = rated.groupBy("user_id").agg(items).select(
            "user_id", F.col("items.number").alias("numbers"), F.col("items.rating").alias("ratings")
        )
        rows = materialize(rows, path or job_folder(spark, "histories"))
        size = F.size("numbers").cast("bigint")
        n_pairs = rows.agg(F.sum(size * (size - 1) / 2).alias("n")).first()["n"] or 0
        n_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(n_pairs // pairs_per_task))
        return cls(rows, numbers, n_tasks)

    def co_ratings(self) -> DataFrame:
        """business_a, business_b, r_a, r_b per common reviewer, as numbers with a below b.

        A rating moves once, with the part of the history above it; pairs arise only where
        they are summed. Long histories are dealt to several tasks by place. Columns that
        ``rows`` has besides its own are kept.
        """
        kept = [name for name in self.rows.columns if name not in ("user_id", "numbers", "ratings")]
        last = F.size("numbers") - 2
        short = self.rows.where(last.between(0, PLACES_AT_ONCE - 1)).withColumn("first", F.lit(0))
        firsts = F.sequence(F.lit(0), last, F.lit(PLACES_AT_ONCE))
        long = self.rows.where(last >= PLACES_AT_ONCE).withColumn("first", F.explode(firsts)).repartition("user_id", "first")
        places = F.sequence("first", F.least(last, F.col("first") + PLACES_AT_ONCE - 1))
        moved = short.unionByName(long).withColumn("place", F.explode(places)).select(
            F.get("numbers", "place").alias("business_a"), F.get("ratings", "place").alias("r_a"),
            *[F.slice(name, F.col("place") + 2, F.size(name)).alias(name) for name in ("numbers", "ratings")], *kept,
        )
        pairs = moved.repartition(self.n_tasks, "business_a").select(
            "business_a", "r_a", "ratings", *kept, F.posexplode("numbers").alias("at", "business_b")
        )
        return pairs.select("business_a", "business_b", "r_a", F.get("ratings", "at").alias("r_b"), *kept)

    def similarities(self) -> DataFrame:
        """business_a, business_b, n_common, similarity, with businesses as numbers."""
        return aggregate_pairs(self.co_ratings())

    def named(self, sims: DataFrame) -> DataFrame:
        """Numbers turned back into keys, business_a before business_b in byte order.

        The keys are broadcast, a row per business, so that no pair moves again.
        """
        names = [self.numbers.select(F.col("number").alias(f"business_{x}"), F.col("business_id").alias(x)) for x in "ab"]
        found = sims.join(F.broadcast(names[0]), "business_a").join(F.broadcast(names[1]), "business_b")
        return found.select(F.least("a", "b").alias("business_a"), F.greatest("a", "b").alias("business_b"), "n_common", "similarity")


def item_similarity(current: DataFrame) -> DataFrame:
    """All pairs of distinct businesses with at least one common reviewer.

    Rows come in order of one business within each file, which keeps stored results small.
    """
    histories = Histories.of(current)
    return histories.named(histories.similarities().sortWithinPartitions("business_b", "business_a"))


def materialize_beside(df: DataFrame, path: str) -> DataFrame:
    """Write a join of two tables dealt by ``business_a`` without dealing them again by pair."""
    conf = df.sparkSession.conf
    before = conf.get(ALL_KEYS)
    conf.set(ALL_KEYS, "false")
    try:
        return materialize(df, path)
    finally:
        conf.set(ALL_KEYS, before)

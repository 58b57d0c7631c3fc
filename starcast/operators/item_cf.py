"""Item-based collaborative filtering, as joins and aggregations.

For a test rating (u, i):

=========  ============  =====================================  ============
u known    i known       prediction                             method
=========  ============  =====================================  ============
yes        yes           sum r_uj*sim(i,j) / sum |sim(i,j)|     neighbors
                         over j rated by u (i itself included)
                         with sim(i,j) != 0; 3.0 if none        no_overlap
yes        no            mean of u's current ratings            user_mean
no         yes           mean of i's current ratings            item_mean
no         no            3.0                                    default
=========  ============  =====================================  ============

"Known" means present in the current training ratings T. Work is done once per
distinct test pair and joined back to the test rows, so repeated test rows
cost nothing extra.

Shuffles, in order: the test pairs' lookups of the reviewer and business
statistics (hot keys salted), the ratings of each reviewer into one history, the
histories to the tasks that sum the business pairs, the pairs that each known test
pair wants to the same tasks, and the aggregate per test pair.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ratings import user_means
from starcast.operators.similarity import Histories, cosine, materialize_beside
from starcast.operators.skew import DEFAULT_HOT_FRACTION, hot_from_counts, hot_keys, salted_join
from starcast.plans.common import materialize
from starcast.session import job_folder

DEFAULT_PREDICTION = 3.0
NEIGHBORS = "neighbors"
NO_OVERLAP = "no_overlap"
USER_MEAN = "user_mean"
ITEM_MEAN = "item_mean"
DEFAULT = "default"
METHODS = (NEIGHBORS, NO_OVERLAP, USER_MEAN, ITEM_MEAN, DEFAULT)

BOTH_KNOWN = "both_known"
NEW_BUSINESS = "new_business"
NEW_USER = "new_user"
BOTH_NEW = "both_new"
COLD_START_CASES = (BOTH_KNOWN, NEW_BUSINESS, NEW_USER, BOTH_NEW)


@dataclass
class Training:
    """The current training ratings and the per-key statistics every step looks up."""

    current: DataFrame
    users: DataFrame  # user_id, n_items, mean_rating
    businesses: DataFrame  # business_id, n_raters, mean_rating, sum_sq
    hot_users: DataFrame  # user_id, n_rows, n_splits
    hot_businesses: DataFrame  # business_id, n_rows, n_splits
    stored: DataFrame | None = None  # business_a, business_b, n_common, similarity, as numbers

    @cached_property
    def histories(self) -> Histories:
        return Histories.of(self.current)

    def with_similarities(self, folder: str) -> "Training":
        """The same training set with its pair similarities written once to ``folder``,
        for repeated scoring (a stream's micro-batches) against a fixed training set."""
        sims = materialize(self.histories.similarities(), folder)
        kept = replace(self, stored=sims)
        kept.histories = self.histories
        return kept

    @classmethod
    def of(cls, current: DataFrame, hot_fraction: float = DEFAULT_HOT_FRACTION,
           folder: str | None = None) -> "Training":
        """Statistics of a current-ratings table.

        With ``folder``, the current ratings are first written there as Parquet,
        and the statistics beside it, so the many joins and aggregates below read
        stored tables instead of each re-deriving them from the ratings.
        """
        if folder is not None:
            current = materialize(current.select("user_id", "business_id", "rating"), folder)
        users = user_means(current)
        businesses = current.groupBy("business_id").agg(
            F.count(F.lit(1)).alias("n_raters"),
            F.avg("rating").alias("mean_rating"),
            F.sum(F.col("rating") * F.col("rating")).alias("sum_sq"),
        )
        if folder is not None:
            users = materialize(users, f"{folder}_users")
            businesses = materialize(businesses, f"{folder}_businesses")
        return cls(
            current=current,
            users=users,
            businesses=businesses,
            hot_users=hot_from_counts(users, "user_id", "n_items", hot_fraction),
            hot_businesses=hot_from_counts(businesses, "business_id", "n_raters", hot_fraction),
        )


def per_test_row(test_rows: DataFrame, per_pair: DataFrame) -> DataFrame:
    """Join results computed once per distinct (user_id, business_id) back to the test rows.

    Copies of one test pair are a hot group of their own: pairs holding a large
    share of the test rows are salted, their copies spread by position.
    """
    keys = ["user_id", "business_id"]
    hot_pairs = hot_keys(test_rows.select(*keys), keys)
    return salted_join(test_rows, per_pair, keys, hot_pairs, spread_by=[])


def _flag_pairs(pairs: DataFrame, training: Training) -> DataFrame:
    """Attach the reviewer's and the business's statistics to (user_id, business_id) rows."""
    users = training.users.select(
        "user_id", F.lit(True).alias("user_known"), F.col("mean_rating").alias("user_mean")
    )
    businesses = training.businesses.select(
        "business_id",
        F.lit(True).alias("business_known"),
        F.col("mean_rating").alias("business_mean"),
        cosine(F.col("sum_sq"), F.col("sum_sq"), F.col("sum_sq")).alias("self_sim"),
    )
    flagged = salted_join(pairs, users, "user_id", training.hot_users, how="left")
    flagged = salted_join(flagged, businesses, "business_id", training.hot_businesses, how="left")
    return flagged.withColumn("user_known", F.coalesce(F.col("user_known"), F.lit(False))).withColumn(
        "business_known", F.coalesce(F.col("business_known"), F.lit(False))
    )


def cold_start_classes(test_valid: DataFrame, train_valid: DataFrame) -> DataFrame:
    """user_id, business_id, user_known, business_known, pair_known, case per test row.

    Only which keys occur in training matters here, not the ratings, so just the keys move.
    """
    keys = ["user_id", "business_id"]
    in_train = train_valid.select(*keys).distinct().withColumn("pair_known", F.lit(True))
    flagged = test_valid.select(*keys).distinct().join(in_train, keys, "left")
    for key, name in zip(keys, ("user_known", "business_known")):
        known = train_valid.select(key).distinct().withColumn(name, F.lit(True))
        flagged = salted_join(flagged, known, key, hot_keys(test_valid, key), how="left", spread_by=keys)
    flagged = flagged.withColumns({name: F.coalesce(name, F.lit(False)) for name in ("user_known", "business_known")})
    case = (
        F.when(F.col("user_known") & F.col("business_known"), F.lit(BOTH_KNOWN))
        .when(F.col("user_known"), F.lit(NEW_BUSINESS))
        .when(F.col("business_known"), F.lit(NEW_USER))
        .otherwise(F.lit(BOTH_NEW))
    )
    per_pair = flagged.select(
        "user_id",
        "business_id",
        "user_known",
        "business_known",
        F.coalesce(F.col("pair_known"), F.lit(False)).alias("pair_known"),
        case.alias("case"),
    )
    return per_test_row(test_valid.select("user_id", "business_id"), per_pair)


def with_similarities(expanded: DataFrame, sims: DataFrame, hot: DataFrame, how: str, spread_by: str = "user_id") -> DataFrame:
    """Join expanded test pairs to the similarities (``business_a``, ``business_b``, ...).

    A business pair can only repeat often when its test business does. ``hot`` lists
    those businesses: their rows are spread over ``n_splits`` tasks by ``spread_by``, and
    the similarities of their pairs are copied to each of these.
    """
    splits = F.broadcast(hot.select(F.col("business_id").alias("_hot"), "n_splits"))
    left = expanded.join(splits, F.col("business_id") == F.col("_hot"), "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.coalesce("n_splits", F.lit(1))).cast("int")
    )
    right = sims
    for side in ("a", "b"):
        own = splits.select(F.col("_hot").alias(f"_hot_{side}"), F.col("n_splits").alias(f"_n_{side}"))
        right = right.join(F.broadcast(own), F.col(f"business_{side}") == F.col(f"_hot_{side}"), "left")
    copies = F.greatest(F.coalesce("_n_a", F.lit(1)), F.coalesce("_n_b", F.lit(1)))
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), copies - 1))).drop("_hot_a", "_n_a", "_hot_b", "_n_b")
    return left.drop("_hot", "n_splits").join(right, ["business_a", "business_b", "_salt"], how).drop("_salt")


def numbered(known: DataFrame, training: Training) -> DataFrame:
    """Written once: ``known`` test pairs with a number of their own (test) and that of their business."""
    numbers = salted_join(known, training.histories.numbers, "business_id", training.hot_businesses, spread_by=["user_id"])
    path = job_folder(known.sparkSession, "test_pairs")
    return materialize(numbers.withColumn("test", F.monotonically_increasing_id()), path)


def wanted_pairs(tests: DataFrame, training: Training) -> DataFrame:
    """test, business_a, business_b, rating for each test pair and other business of its reviewer.

    The rating is the reviewer's of that other business; a has the lower number.
    """
    histories = training.histories.rows.select("user_id", "numbers", "ratings")
    expanded = salted_join(tests.select("user_id", "number", "test"), histories, "user_id", training.hot_users, spread_by=["test"])
    neighbors = expanded.select("test", "number", "ratings", F.posexplode("numbers").alias("at", "neighbor"))
    return neighbors.where("neighbor != number").select(
        "test", "number", F.least("number", "neighbor").alias("business_a"), F.greatest("number", "neighbor").alias("business_b"),
        F.get("ratings", "at").alias("rating"),
    )


def with_wanted(tests: DataFrame, training: Training) -> DataFrame:
    """The wanted pairs that have a similarity, beside it."""
    wanted = wanted_pairs(tests, training)
    if training.stored is not None:
        hot = hot_keys(tests, "number").withColumnRenamed("number", "business_id")
        return with_similarities(wanted.withColumnRenamed("number", "business_id"), training.stored, hot, "inner", "test")
    dealt = wanted.drop("number").repartition(training.histories.n_tasks, "business_a")
    return dealt.join(training.histories.similarities(), ["business_a", "business_b"])


def needed_similarities(pairs: DataFrame, training: Training) -> DataFrame:
    """Similarities of each test business with the other businesses of its reviewer."""
    histories = training.histories
    needed = wanted_pairs(numbered(pairs, training), training).select("business_a", "business_b")
    dealt = needed.repartition(histories.n_tasks, "business_a")
    found = histories.similarities().join(dealt, ["business_a", "business_b"], "left_semi")
    return histories.named(materialize_beside(found, job_folder(pairs.sparkSession, "needed_similarities")))


def neighbor_support(known: DataFrame, training: Training) -> DataFrame:
    """Per known test pair: n_history, n_neighbors, num (sum r_uj * sim),
    sum_abs_sim (sum |sim|) and self_rated, over the reviewer's history.

    ``known`` holds distinct (user_id, business_id, self_sim) whose reviewer and
    business both occur in training.
    """
    tests = numbered(known, training)
    similar = with_wanted(tests, training).where(F.col("similarity") != 0)
    others = materialize_beside(
        similar.groupBy("test").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("rating") * F.col("similarity")).alias("weighted"),
            F.sum(F.abs("similarity")).alias("weight"),
        ),
        job_folder(known.sparkSession, "neighbors"),
    )
    # Rating the test business itself: its similarity to itself needs no pair lookup.
    own_place = F.array_position("numbers", F.col("number")).cast("int") - 1
    rows = salted_join(tests, training.histories.rows, "user_id", training.hot_users, spread_by=["test"]).select(
        "test", "user_id", "business_id", "self_sim",
        F.size("numbers").cast("bigint").alias("n_history"), F.get("ratings", own_place).alias("own_rating"),
    )
    rows = rows.join(others, "test", "left")
    self_rated = F.col("own_rating").isNotNull()
    own_sim = F.when(self_rated, F.col("self_sim")).otherwise(0.0)
    return rows.select(
        "user_id",
        "business_id",
        "n_history",
        (F.coalesce("n", F.lit(0)) + F.when(own_sim != 0, 1).otherwise(0)).alias("n_neighbors"),
        (F.coalesce("weighted", F.lit(0.0)) + F.coalesce(F.col("own_rating") * own_sim, F.lit(0.0))).alias("num"),
        (F.coalesce("weight", F.lit(0.0)) + F.abs(own_sim)).alias("sum_abs_sim"),
        self_rated.alias("self_rated"),
    )


def pair_predictions(test_valid: DataFrame, training: Training) -> DataFrame:
    """user_id, business_id, prediction, method per distinct test pair, plus support columns."""
    pairs = test_valid.select("user_id", "business_id").distinct()
    flagged = materialize(_flag_pairs(pairs, training), job_folder(pairs.sparkSession, "flagged_pairs"))
    known = flagged.where(F.col("user_known") & F.col("business_known")).select(
        "user_id", "business_id", "self_sim"
    )
    support = neighbor_support(known, training)
    joined = flagged.join(support, ["user_id", "business_id"], "left")
    has_neighbors = F.coalesce(F.col("n_neighbors"), F.lit(0)) > 0
    both = F.col("user_known") & F.col("business_known")
    method = (
        F.when(both & has_neighbors, F.lit(NEIGHBORS))
        .when(both, F.lit(NO_OVERLAP))
        .when(F.col("user_known"), F.lit(USER_MEAN))
        .when(F.col("business_known"), F.lit(ITEM_MEAN))
        .otherwise(F.lit(DEFAULT))
    )
    prediction = (
        F.when(both & has_neighbors, F.col("num") / F.col("sum_abs_sim"))
        .when(both, F.lit(DEFAULT_PREDICTION))
        .when(F.col("user_known"), F.col("user_mean"))
        .when(F.col("business_known"), F.col("business_mean"))
        .otherwise(F.lit(DEFAULT_PREDICTION))
    )
    return joined.select(
        "user_id",
        "business_id",
        prediction.alias("prediction"),
        method.alias("method"),
        "user_known",
        "business_known",
        "n_history",
        "n_neighbors",
        "sum_abs_sim",
        "self_rated",
    )


def predictions(test_valid: DataFrame, training: Training) -> DataFrame:
    """user_id, business_id, stars, prediction, method: one row per valid test row."""
    per_pair = pair_predictions(test_valid, training).select("user_id", "business_id", "prediction", "method")
    return per_test_row(test_valid.select("user_id", "business_id", F.col("rating").alias("stars")), per_pair)


def neighbor_support_rows(test_valid: DataFrame, training: Training) -> DataFrame:
    """Per test row whose reviewer and business are known: history size, neighbors used,
    their total absolute weight and whether the reviewer rated the business itself."""
    per_pair = (
        pair_predictions(test_valid, training)
        .where(F.col("user_known") & F.col("business_known"))
        .select(
            "user_id",
            "business_id",
            F.coalesce(F.col("n_history"), F.lit(0)).cast("bigint").alias("n_history"),
            F.coalesce(F.col("n_neighbors"), F.lit(0)).cast("bigint").alias("n_neighbors"),
            F.coalesce(F.col("sum_abs_sim"), F.lit(0.0)).alias("sum_abs_sim"),
            F.coalesce(F.col("self_rated"), F.lit(False)).alias("self_rated"),
        )
    )
    return per_test_row(test_valid.select("user_id", "business_id"), per_pair)


def similarity_support(test_valid: DataFrame, training: Training) -> DataFrame:
    """n_common, n_contributions, n_test_pairs, mean_abs_sim: the support behind the
    similarities neighbor predictions use.

    Over distinct test pairs whose reviewer and business are known, every
    neighbor j other than the business itself with a nonzero similarity is one
    contribution; contributions are grouped by the number of common reviewers
    of the pair. Many contributions at n_common 1 mean many predictions lean on
    similarities of exactly 1 computed from a single shared reviewer.
    """
    pairs = test_valid.select("user_id", "business_id").distinct()
    known = _flag_pairs(pairs, training).where(F.col("user_known") & F.col("business_known")).select(
        "user_id", "business_id"
    )
    used = with_wanted(numbered(known, training), training).where(F.col("similarity") != 0)
    per_count = used.groupBy("n_common").agg(
        F.count(F.lit(1)).alias("n_contributions"),
        F.countDistinct("test").alias("n_test_pairs"),
        F.avg(F.abs(F.col("similarity"))).alias("mean_abs_sim"),
    )
    return materialize_beside(per_count, job_folder(known.sparkSession, "similarity_support"))

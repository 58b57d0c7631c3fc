"""Model-based recommender: explicit-feedback ALS matrix factorization (``pyspark.ml``).

Observations are every valid training row, repeats kept, with reviewer and
business keys replaced by dense ids (ALS needs 32-bit integer ids). Test rows
whose reviewer or business has no factors are dropped (cold-start strategy
``drop``); predictions are plain dot products, not clamped.

ALS checkpoints its factor lineage every ``checkpoint_interval`` iterations to
the shared checkpoint folder, so a lost executor is recomputed from the last
checkpoint rather than from iteration one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import dictionary
from starcast.operators.skew import attach_scalars, hot_keys, salted_join
from starcast.plans.common import materialize
from starcast.session import ensure_checkpoint_dir, job_folder


@dataclass(frozen=True)
class AlsSettings:
    rank: int = 3
    max_iter: int = 22
    reg_param: float = 0.28
    user_blocks: int = 3
    item_blocks: int = 3
    seed: int = 0
    checkpoint_interval: int = 10


DEFAULT_SETTINGS = AlsSettings()
# The tuning settings recorded for this model: the default, and two neighbours.
SWEEP_SETTINGS = (
    AlsSettings(rank=3, max_iter=22, reg_param=0.28),
    AlsSettings(rank=3, max_iter=23, reg_param=0.27),
    AlsSettings(rank=3, max_iter=22, reg_param=0.29),
)


def estimator(settings: AlsSettings = DEFAULT_SETTINGS) -> ALS:
    return ALS(
        rank=settings.rank,
        maxIter=settings.max_iter,
        regParam=settings.reg_param,
        numUserBlocks=settings.user_blocks,
        numItemBlocks=settings.item_blocks,
        seed=settings.seed,
        implicitPrefs=False,
        nonnegative=False,
        checkpointInterval=settings.checkpoint_interval,
        userCol="user_idx",
        itemCol="business_idx",
        ratingCol="rating",
        coldStartStrategy="drop",
    )


def fit(observations: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS, path: str | None = None) -> ALSModel:
    """Fit on rows with user_idx, business_idx, rating."""
    return fit_all(observations, [settings], path)[0]


def fit_all(observations: DataFrame, settings: Sequence[AlsSettings], path: str | None = None) -> list[ALSModel]:
    """A model for each of ``settings``, all fitted at the same time.

    A fit keeps only as many tasks busy as it has blocks. It reads its input more than
    once, so the observations are written first, to ``path`` when given.
    """
    spark = observations.sparkSession
    ensure_checkpoint_dir(spark)
    stored = materialize(observations.select("user_idx", "business_idx", "rating"), path or job_folder(spark, "observations"))
    with ThreadPool(len(settings)) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda one: estimator(one).fit(stored)), settings)


def scored_pairs(test_valid: DataFrame, train_valid: DataFrame) -> DataFrame:
    """user_id, business_id, stars for test rows whose reviewer and business both occur
    in the training rows (as separate keys)."""
    rows = test_valid.select("user_id", "business_id", F.col("rating").alias("stars"))
    for key in ("user_id", "business_id"):
        # Rows of a key that many test rows name are spread over several tasks.
        rows = salted_join(rows, train_valid.select(key).distinct(), key, hot_keys(test_valid, key), spread_by=[])
    return rows.select("user_id", "business_id", "stars")


def score(model: ALSModel, test_valid: DataFrame, ids: DataFrame) -> DataFrame:
    """user_id, business_id, stars, prediction for every scorable test row (repeats kept)."""
    encoded = dictionary.encode(test_valid, ids).select(
        "user_id", "business_id", "user_idx", "business_idx", F.col("rating").alias("stars")
    )
    return model.transform(encoded).select(
        "user_id", "business_id", "stars", F.col("prediction").cast("double").alias("prediction")
    )


def factors(model: ALSModel, ids: DataFrame) -> DataFrame:
    """kind, key, id, factors for every reviewer and business the model has factors for."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id"), F.col("features").alias("factors"))
    items = model.itemFactors.select(F.lit("business").alias("kind"), F.col("id"), F.col("features").alias("factors"))
    return users.unionByName(items).join(ids.select("kind", "key", "id"), ["kind", "id"]).select(
        "kind", "key", "id", "factors"
    )


def fold_in(rated: DataFrame, key: str, rank: int, reg_param: float) -> DataFrame:
    """``key`` and ``factors`` of reviewers that a model was not fitted on.

    ``rated`` has a row per rating with the business's ``factors``. A reviewer's vector
    minimizes the squared errors of their ratings plus ``reg_param`` times their number times
    its squared length, as in one step of the fit. The sums behind it are plain aggregates;
    Python only solves one small system per reviewer.
    """
    y = [F.get("factors", F.lit(i)).cast("double") for i in range(rank)]
    sums = rated.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(y[i] * y[j]) for i in range(rank) for j in range(rank)]).alias("squares"),
        F.array(*[F.sum(y[i] * F.col("rating")) for i in range(rank)]).alias("products"),
    )

    @F.arrow_udf("array<double>")
    def solved(n: pa.Array, squares: pa.Array, products: pa.Array) -> pa.Array:
        left = squares.flatten().to_numpy().reshape(-1, rank, rank) + reg_param * n.to_numpy()[:, None, None] * np.eye(rank)
        return pa.array(list(np.linalg.solve(left, products.flatten().to_numpy().reshape(-1, rank, 1))[:, :, 0]), pa.list_(pa.float64()))

    return sums.select(key, solved("n", "squares", "products").alias("factors"))


def global_mean_baseline(train_valid: DataFrame, pairs: DataFrame) -> DataFrame:
    """n_rows, global_mean, rmse of predicting the training mean on ``pairs`` (with stars)."""
    mean = train_valid.agg(F.avg("rating").alias("global_mean"))
    errors = attach_scalars(pairs, mean).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("stars") - F.col("global_mean"), 2))).alias("rmse"),
    )
    return attach_scalars(errors, mean).select("n_rows", "global_mean", "rmse")

"""Model-based recommender jobs, the whole ALS run, and the side-by-side comparison
with the neighbor-based recommender."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import als, backtest, dictionary, evaluation, item_cf, recommend
from starcast.operators.ratings import current_ratings
from starcast.operators.skew import attach_scalars, hot_keys, salted_join
from starcast.plans.common import materialize, run_folder, sub
from starcast.plans.ratings import test_valid, train_valid
from starcast.session import job_folder
from starcast.sources import rating_lines, reviews
from starcast.sources.files import read_path
from starcast.sources.sinks import write_csv, write_table
from starcast.sources.tables import read_table, table_path


def fit_model(train: DataFrame, test: DataFrame, settings: als.AlsSettings = als.DEFAULT_SETTINGS):
    """(model, ids): ids number the keys of train and test together, in key order."""
    ids = dictionary.id_dictionary(train, test)
    observations = dictionary.encode(train, ids)
    return als.fit(observations, settings), ids


def run_als(spark: SparkSession, train_path: str, test_path: str, out: str,
            settings: als.AlsSettings = als.DEFAULT_SETTINGS, strict: bool = False) -> dict:
    """The whole model-based run.

    Reads training and test tables at the given locations, quarantines header
    rows and unparsable stars under ``out/quarantine``, numbers keys of both
    files together, fits ALS, saves the model under ``out/model``, scores the
    test rows whose reviewer and business are known, writes ``out/predictions``
    as CSV with header ``User_id,Business_id,Rating`` sorted by user then
    business, and returns the scored table, the band counts and the RMSE.
    ``strict`` stops at the first unusable row instead of quarantining it.
    """
    train, train_rejects = reviews.ingest(read_path(spark, train_path, "review_train"), "train", sub(out, "train"), strict)
    test, test_rejects = reviews.ingest(read_path(spark, test_path, "review_test"), "test", sub(out, "test"), strict)
    write_table(train_rejects.unionByName(test_rejects), sub(out, "quarantine"))
    # The numbered layout behind the ids is written once; the ids read from it.
    ids = dictionary.id_dictionary(train, test)
    model = als.fit(dictionary.encode(train, ids), settings)
    model.write().overwrite().save(sub(out, "model"))
    scored = materialize(als.score(model, test, ids), sub(out, "scored"))
    write_csv(
        scored.orderBy("user_id", "business_id").select(
            F.col("user_id").alias("User_id"),
            F.col("business_id").alias("Business_id"),
            F.col("prediction").alias("Rating"),
        ),
        sub(out, "predictions"),
        header=True,
    )
    bands = {r["band"]: r["n_rows"] for r in evaluation.error_bands(scored).collect()}
    error = evaluation.rmse(scored).first()
    return {"predictions": scored, "bands": bands, "rmse": error["rmse"], "n_rows": error["n_rows"],
            "model_path": sub(out, "model"), "ids": ids}


def als_recommender(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole ALS run on ``folder``'s tables; user_id, business_id, stars, prediction."""
    target = run_folder(spark, "als_recommender", out)
    result = run_als(spark, table_path(folder, "review_train"), table_path(folder, "review_test"), target)
    return result["predictions"]


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    train, test = train_valid(spark, folder), test_valid(spark, folder)
    model, ids = fit_model(train, test)
    return als.score(model, test, ids)


def als_scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows whose reviewer and business both occur in training."""
    return als.scored_pairs(test_valid(spark, folder), train_valid(spark, folder))


def fit_and_save(spark: SparkSession, folder: str, target: str) -> tuple[str, str]:
    """Fit the default model on ``folder``'s tables; save the model, the id dictionary and the
    encoded ratings (observations) under ``target``; returns (model path, ids path)."""
    train, test = train_valid(spark, folder), test_valid(spark, folder)
    ids = materialize(dictionary.id_dictionary(train, test), sub(target, "ids"))
    model = als.fit(dictionary.encode(train, ids), path=sub(target, "observations"))
    model.write().overwrite().save(sub(target, "model"))
    return sub(target, "model"), sub(target, "ids")


def als_factors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """kind, key, id, factors of every training reviewer and business; the model is saved
    so later runs can score without refitting."""
    target = run_folder(spark, "als_factors", out)
    model_path, ids_path = fit_and_save(spark, folder, target)
    factors = als.factors(load_model(model_path), spark.read.parquet(ids_path))
    return materialize(factors, sub(target, "factors"))


def load_model(path: str) -> ALSModel:
    return ALSModel.load(path)


def top_recommendations(model: ALSModel, ids: DataFrame, observations: DataFrame, path: str, k: int = 10) -> DataFrame:
    """user_id, rank, business_id, prediction: the ``k`` best businesses that each reviewer hasn't rated.

    ``observations`` are the encoded training ratings. The lists are written to ``path`` in
    order of the reviewer, so a filter on ``user_id`` reads only the files, and in them the
    parts, that may hold the reviewer.
    """
    users, items = (
        factors.join(ids.where(F.col("kind") == kind), "id").select(
            F.col("id").alias(f"{kind}_idx"), F.col("key").alias(f"{kind}_id"), F.col("features").alias("factors")
        )
        for kind, factors in (("user", model.userFactors), ("business", model.itemFactors))
    )
    lists = recommend.top_businesses(users, items, observations, k).select("user_id", "rank", "business_id", "prediction")
    return in_order(lists, path)


def in_order(lists: DataFrame, path: str) -> DataFrame:
    """Write ``lists`` in order of the reviewer. They are stored before, since finding the order reads them twice."""
    stored = materialize(lists, job_folder(lists.sparkSession, "lists"))
    return materialize(stored.repartitionByRange("user_id").sortWithinPartitions("user_id", "rank"), path)


def als_top_recommendations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten businesses for every training reviewer, in a table to look them up by reviewer."""
    target = run_folder(spark, "als_top_recommendations", out)
    model_path, ids_path = fit_and_save(spark, folder, target)
    ids = spark.read.parquet(ids_path)
    observations = spark.read.parquet(sub(target, "observations"))
    return top_recommendations(load_model(model_path), ids, observations, sub(target, "recommendations"))


def als_newcomer_recommendations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten businesses for every reviewer who is new in the rating export files.

    The model is fitted on the training ratings and saved; newcomers get their vectors from
    their own ratings and the saved vectors of the businesses.
    """
    target = run_folder(spark, "als_newcomer_recommendations", out)
    model_path, ids_path = fit_and_save(spark, folder, target)
    arrived = rating_lines.judge_lines(read_table(spark, folder, "review_lines")).where(F.col("outcome") == rating_lines.RATING)
    return newcomer_recommendations(load_model(model_path), spark.read.parquet(ids_path), arrived, target)


def newcomer_recommendations(model: ALSModel, ids: DataFrame, ratings: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """user_id, rank, business_id, prediction for the reviewers in ``ratings`` whom ``model`` doesn't know.

    ``ids`` is the dictionary of the model. Reviewers without a rating of a business that the
    model knows get no list. Everything is written under ``folder``.
    """
    known_users = model.userFactors.join(ids.where("kind = 'user'"), "id").select(F.col("key").alias("user_id"))
    businesses = model.itemFactors.join(ids.where("kind = 'business'"), "id").select(
        F.col("key").alias("business_id"), F.col("id").alias("business_idx"), F.col("features").alias("factors")
    )
    new = ratings.select("user_id", "business_id", "rating").join(known_users, "user_id", "left_anti")
    rated = materialize(salted_join(new, businesses, "business_id", hot_keys(new, "business_id"), spread_by=["user_id"]), sub(folder, "rated"))
    vectors = materialize(als.fold_in(rated, "user_id", model.rank, als.DEFAULT_SETTINGS.reg_param), sub(folder, "vectors"))
    numbers = dictionary.dense_ids(vectors.select(F.lit("user").alias("kind"), F.col("user_id").alias("key"))).select(
        F.col("key").alias("user_id"), F.col("id").alias("user_idx")
    )
    best = recommend.top_businesses(vectors.join(numbers, "user_id"), businesses, rated.join(numbers, "user_id"), k)
    return in_order(best.select("user_id", "rank", "business_id", "prediction"), sub(folder, "recommendations"))


def als_error_bands(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.error_bands(_scored(spark, folder))


def als_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """n_test_rows, n_scored, coverage, rmse."""
    test = test_valid(spark, folder)
    scored = _scored(spark, folder)
    n_test = test.agg(F.count(F.lit(1)).alias("n_test_rows"))
    stats = scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(evaluation.squared_error())).alias("rmse"),
    )
    return attach_scalars(stats, n_test).select(
        "n_test_rows", "n_scored", F.try_divide(F.col("n_scored"), F.col("n_test_rows")).alias("coverage"), "rmse"
    )


def global_mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    train = train_valid(spark, folder)
    return als.global_mean_baseline(train, als.scored_pairs(test_valid(spark, folder), train))


def als_parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """rank, iterations, reg_param, n_scored, rmse for each recorded tuning setting.

    The dictionary and the encoded observations are written once and shared by
    the fits, which run side by side.
    """
    target = run_folder(spark, "als_parameter_sweep", None)
    train, test = train_valid(spark, folder), test_valid(spark, folder)
    ids = materialize(dictionary.id_dictionary(train, test), sub(target, "ids"))
    models = als.fit_all(dictionary.encode(train, ids), als.SWEEP_SETTINGS)
    results = None
    for settings, model in zip(als.SWEEP_SETTINGS, models):
        scored = als.score(model, test, ids)
        row = scored.agg(
            F.lit(settings.rank).alias("rank"),
            F.lit(settings.max_iter).alias("iterations"),
            F.lit(float(settings.reg_param)).alias("reg_param"),
            F.count(F.lit(1)).alias("n_scored"),
            F.sqrt(F.avg(evaluation.squared_error())).alias("rmse"),
        )
        results = row if results is None else results.unionByName(row)
    return results


def recommender_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid test row with the neighbor-based prediction and method, and the ALS
    prediction (null when ALS cannot score the row)."""
    train, test = train_valid(spark, folder), test_valid(spark, folder)
    cf = item_cf.pair_predictions(test, item_cf.Training.of(current_ratings(train), folder=sub(run_folder(spark, "training"), "current"))).select(
        "user_id", "business_id", F.col("prediction").alias("item_cf_prediction"), F.col("method").alias("item_cf_method")
    )
    model, ids = fit_model(train, test)
    # Predictions are a function of the pair, so score distinct pairs once.
    pairs = test.select("user_id", "business_id").distinct().withColumn("rating", F.lit(0.0))
    als_pairs = als.score(model, pairs, ids).select("user_id", "business_id", F.col("prediction").alias("als_prediction"))
    per_pair = cf.join(als_pairs, ["user_id", "business_id"], "left")
    return item_cf.per_test_row(test.select("user_id", "business_id", F.col("rating").alias("stars")), per_pair)


def recommender_backtest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Both recommenders' errors on each calendar year's ratings, learned from earlier ones only."""
    return backtest.by_year(train_valid(spark, folder), run_folder(spark, "recommender_backtest", out))


def recommender_ranking_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """recommender, n_reviewers, n_pairs, n_right, n_tied, accuracy: how often each recommender
    puts two test businesses of a reviewer in the order of their stars.

    Only rows that both recommenders score count, so both are judged on the same pairs.
    """
    rows = recommender_comparison(spark, folder).where(F.col("als_prediction").isNotNull())
    both = F.inline(F.array(*[
        F.struct(F.lit(name).alias("recommender"), F.col(f"{name}_prediction").alias("prediction")) for name in ("item_cf", "als")
    ]))
    found = evaluation.ordered_pairs(rows.select("user_id", "stars", both))
    names = spark.createDataFrame([("item_cf",), ("als",)], ["recommender"])
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_reviewers", "n_pairs", "n_right", "n_tied")]
    accuracy = F.try_divide(F.col("n_right") + F.col("n_tied") / 2, F.col("n_pairs"))
    return names.join(F.broadcast(found), "recommender", "left").select("recommender", *counts).withColumn("accuracy", accuracy)


def recommender_evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per recommender: n_test_rows, n_scored, rmse, band_0..band_4.

    Each recommender's scores are stored, since the errors and the bands both read them.
    """
    target = run_folder(spark, "recommender_evaluation_summary")
    train, test = train_valid(spark, folder), test_valid(spark, folder)
    n_test = test.agg(F.count(F.lit(1)).alias("n_test_rows"))
    cf_scored = item_cf.predictions(test, item_cf.Training.of(current_ratings(train), folder=sub(target, "current")))
    cf_scored = materialize(cf_scored.select("stars", "prediction"), sub(target, "item_cf"))
    model, ids = fit_model(train, test)
    als_scored = materialize(als.score(model, test, ids).select("stars", "prediction"), sub(target, "als"))
    rows = None
    for name, scored in (("item_cf", cf_scored), ("als", als_scored)):
        stats = attach_scalars(evaluation.rmse(scored), evaluation.band_columns(evaluation.error_bands(scored)))
        row = attach_scalars(stats, n_test).select(
            F.lit(name).alias("recommender"),
            "n_test_rows",
            F.col("n_rows").alias("n_scored"),
            "rmse",
            *[f"band_{b}" for b in range(evaluation.N_BANDS)],
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def recommender_rmse_by_case(spark: SparkSession, folder: str) -> DataFrame:
    """case, n_rows, item_cf_rmse, als_n_scored, als_rmse: both recommenders' errors per
    cold-start case of the test rows, to show which rows each can serve and how well.

    The case comes from how the neighbor-based recommender scored the row (a
    known reviewer and business, or which of them is new); the factor model
    scores only rows whose reviewer and business it has factors for.
    """
    rows = recommender_comparison(spark, folder)
    case = (
        F.when(F.col("item_cf_method").isin(item_cf.NEIGHBORS, item_cf.NO_OVERLAP), F.lit(item_cf.BOTH_KNOWN))
        .when(F.col("item_cf_method") == item_cf.USER_MEAN, F.lit(item_cf.NEW_BUSINESS))
        .when(F.col("item_cf_method") == item_cf.ITEM_MEAN, F.lit(item_cf.NEW_USER))
        .otherwise(F.lit(item_cf.BOTH_NEW))
    )
    per_case = rows.groupBy(case.alias("case")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("stars") - F.col("item_cf_prediction"), 2))).alias("item_cf_rmse"),
        F.count("als_prediction").alias("als_n_scored"),
        F.sqrt(F.avg(F.pow(F.col("stars") - F.col("als_prediction"), 2))).alias("als_rmse"),
    )
    cases = spark.createDataFrame([(c,) for c in item_cf.COLD_START_CASES], ["case"])
    return cases.join(F.broadcast(per_case), "case", "left").select(
        "case",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "item_cf_rmse",
        F.coalesce(F.col("als_n_scored"), F.lit(0)).cast("bigint").alias("als_n_scored"),
        "als_rmse",
    )

"""Number texts with line breaks, empty inputs, and a business pair that dominates."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starcast.functions.text import clean_amount, decimal_or_null, strip_controls
from starcast.operators import item_cf, similarity
from starcast.plans import ratings as rating_plans
from starcast.plans import survey as survey_plans
from starcast.sources import reviews
from starcast.sources.tables import SCHEMAS


def test_numbers_end_where_the_text_ends(spark):
    texts = ["5", "5\n", "5\r", "5\u0085", "5 ", "5.5", '"5\n"', '"5\r"']
    rows = spark.createDataFrame([(text,) for text in texts], "t string")
    stars = [r[0] for r in rows.select(decimal_or_null(strip_controls("t"))).collect()]
    assert stars == [5.0, 5.0, 5.0, None, None, 5.5, None, None]
    pay = [r[0] for r in rows.select(decimal_or_null(clean_amount("t"), exponent=True)).collect()]
    assert pay == [5.0, 5.0, 5.0, None, None, 5.5, None, None]


@pytest.mark.parametrize(
    ("table", "job"),
    [("review_train", rating_plans.review_train_scan), ("review_test", rating_plans.review_test_scan), ("survey_lines", survey_plans.survey_lines_parse)],
)
def test_empty_tables_give_empty_results(spark, table, job):
    folder = tempfile.mkdtemp(prefix="starcast-empty-")
    spark.createDataFrame([], SCHEMAS[table]).write.parquet(os.path.join(folder, f"{table}.parquet"))
    assert job(spark, folder).count() == 0


def test_ratings_without_a_key_are_rejected(spark):
    rows = spark.createDataFrame([("u", "b", "4"), (None, "b", "4"), ("u", None, "4"), ("u", "", "4")], SCHEMAS["review_test"])
    assert rows.transform(reviews.valid_reviews).count() == 2  # an empty key is a key
    assert {r.reason for r in reviews.rejected_reviews(rows, "test").collect()} == {reviews.MISSING_KEY}


def test_a_dominant_business_pair_is_spread_over_tasks(spark):
    expanded = spark.range(4000).select(
        F.col("id").cast("string").alias("user_id"), F.lit("b").alias("business_id"), F.lit("a").alias("neighbor_id"),
        F.lit("a").alias("business_a"), F.lit("b").alias("business_b"),
    )
    sims = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.1)], "business_a string, business_b string, sim double")
    hot = spark.createDataFrame([("b", 4000, 50)], "business_id string, n_rows long, n_splits int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = item_cf.with_similarities(expanded, sims, hot, "left")
        per_task = joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"), F.sum("sim").alias("sim")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(r.n for r in per_task) == 4000 and sum(r.sim for r in per_task) == 2000.0


def test_long_histories_dealt_by_place_give_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PLACES_AT_ONCE", 3)
    rows = [("long", f"b{i}", float(i % 5 + 1)) for i in range(11)] + [("short", "b1", 2.0), ("short", "b2", 4.0), ("one", "b1", 1.0)]
    found = similarity.item_similarity(spark.createDataFrame(rows, "user_id string, business_id string, rating double")).collect()
    assert len(found) == len({(r.business_a, r.business_b) for r in found}) == 55
    assert all(r.business_a < r.business_b for r in found)
    assert {(r.business_a, r.business_b) for r in found if r.n_common == 2} == {("b1", "b2")}

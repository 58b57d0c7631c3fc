"""What the rating jobs store on their way: each table once, and none that the result can do without."""

from __future__ import annotations

import os

import pytest

from starcast.operators.item_cf import Training
from starcast.plans import als as als_plans
from starcast.plans import ratings as rating_plans
from starcast.sources.tables import REVIEW_TEST, REVIEW_TRAIN


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Rating tables made up for the test."""
    path = str(tmp_path_factory.mktemp("ratings"))
    train = [("u1", "b1", "4", None), ("u1", "b2", "2", None), ("u2", "b1", "5", None), ("u2", "b2", "1", None)]
    spark.createDataFrame(train, REVIEW_TRAIN).write.parquet(f"{path}/review_train.parquet")
    spark.createDataFrame([("u1", "b1", "3"), ("u2", "b3", "4")], REVIEW_TEST).write.parquet(f"{path}/review_test.parquet")
    return path


def parents(df) -> set[str]:
    return {os.path.dirname(path.removeprefix("file://")) for path in df.inputFiles()}


def test_vectors_need_no_table_but_the_current_ratings(spark, folder):
    stored = parents(rating_plans.business_vector_chunks(spark, folder))
    assert len(stored) == 1
    assert os.listdir(os.path.dirname(*stored)) == ["current"]


def test_statistics_of_a_stored_training_set_are_stored_too(spark, tmp_path):
    ratings = spark.createDataFrame([("u1", "b1", 4.0), ("u1", "b2", 2.0)], "user_id string, business_id string, rating double")
    training = Training.of(ratings, folder=str(tmp_path / "current"))
    for name in ("users", "businesses"):
        assert all(f"current_{name}/" in path for path in getattr(training, name).inputFiles())
        assert getattr(training, name).inputFiles()


def test_summary_reads_stored_scores(spark, folder):
    read = parents(als_plans.recommender_evaluation_summary(spark, folder))
    assert {os.path.basename(path) for path in read} == {"item_cf", "als"}

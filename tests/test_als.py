"""ALS jobs: fixed row sets against SQL, learned values against their laws."""

from __future__ import annotations

import math
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from starcast.operators import als
from starcast.plans import als as plans
from starcast.plans import query_sql
from tests.conftest import data_dir, duck_for

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def folder():
    return data_dir(FOLDER)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


def test_factors_cover_training_keys(spark, folder, duck):
    got = plans.als_factors(spark, folder).collect()
    keys = {(r.kind, r.key) for r in got}
    expected = duck.execute(query_sql("rating_id_dictionary_all")).fetchall()
    train_keys = {(k, key) for k, key, _id, in_train in expected if in_train}
    assert keys == train_keys
    ids = {(k, key): i for k, key, i, _ in expected}
    assert all(ids[(r.kind, r.key)] == r.id and len(r.factors) == 3 for r in got)


def test_fits_run_side_by_side_and_read_their_input_once(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(rating):
        read.add(1)
        return rating

    together, fit = Barrier(2), als.ALS.fit

    def met(self, *args):
        together.wait(60)
        return fit(self, *args)

    monkeypatch.setattr(als.ALS, "fit", met)
    rows = spark.createDataFrame([(i % 7, i % 5, float(i % 4)) for i in range(60)], "user_idx int, business_idx int, stars double")
    settings = [als.AlsSettings(rank=rank, max_iter=2) for rank in (2, 3)]
    models = als.fit_all(rows.withColumn("rating", counted("stars")), settings)
    assert [model.rank for model in models] == [2, 3]
    assert read.value == 60

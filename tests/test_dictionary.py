"""Dense ids: numbering, and decoding as the exact inverse of encoding."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starcast.operators import dictionary, ratings
from starcast.plans import ratings as rating_plans
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_decode_undoes_encode(spark):
    folder = data_dir("odd")
    train, test = rating_plans.train_valid(spark, folder), rating_plans.test_valid(spark, folder)
    ids = dictionary.id_dictionary(train, test)
    encoded = dictionary.encode(train, ids)
    decoded = dictionary.decode(encoded.drop("user_id", "business_id"), ids)
    assert_same_rows(
        decoded.select("user_id", "business_id", "rating").collect(),
        train.select("user_id", "business_id", "rating").collect(),
    )


def test_ids_are_gapless_per_kind_with_many_partitions(spark):
    # Made-up keys spread over more range partitions than there are keys per partition.
    keys = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, "user").otherwise("business").alias("kind"),
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
    )
    ids = dictionary.dense_ids(keys, n_partitions=37).collect()
    for kind in ("user", "business"):
        rows = sorted((r.key, r.id) for r in ids if r.kind == kind)
        assert [i for _, i in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize(("key", "member"), [("business_id", "user_id"), ("user_id", "business_id")])
def test_vector_chunks_reassemble_the_vectors(spark, key, member):
    current = rating_plans.train_current(spark, data_dir("sf0.01")).cache()
    whole: dict = {}
    for r in current.collect():
        whole.setdefault(r[key], {})[r[member]] = r.rating
    chunks = ratings.vector_chunks(current, key, member, max_entries=20).collect()
    rebuilt: dict = {}
    for r in chunks:
        assert len(r.ratings) <= 4 * 20 and r.sum_sq == sum(x * x for x in r.ratings.values())
        part = rebuilt.setdefault(r[key], {})
        assert not part.keys() & r.ratings.keys()
        part.update(r.ratings)
    assert rebuilt == whole
    assert any(r.n_chunks > 1 for r in chunks)

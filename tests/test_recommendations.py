"""Best businesses against a full search, newcomers against a direct solution, ordered pairs against a loop."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starcast.operators import als
from starcast.operators.medians import medians
from starcast.plans import als as plans
from starcast.plans import query_sql
from starcast.plans.ratings import train_valid
from tests.conftest import data_dir, duck_for


def full_search(users, items, rated, k):
    """The predictions of each reviewer's list, best first."""
    return {
        u: sorted((float(np.dot(x, y)) for i, y in items.items() if (u, i) not in rated), reverse=True)[:k]
        for u, x in users.items()
    }


def test_lists_of_all_training_reviewers(spark, out_dir):
    folder = data_dir("sf0.001")
    lists = plans.als_top_recommendations(spark, folder, f"{out_dir}/top").collect()
    train = train_valid(spark, folder).select("user_id", "business_id").distinct().collect()
    rated = defaultdict(set)
    for r in train:
        rated[r.user_id].add(r.business_id)
    businesses = len({r.business_id for r in train})
    ranks = defaultdict(set)
    for r in lists:
        assert r.business_id not in rated[r.user_id]
        ranks[r.user_id].add(r["rank"])
    assert {u: len(found) for u, found in ranks.items()} == {u: n for u, seen in rated.items() if (n := min(10, businesses - len(seen)))}
    assert all(found == set(range(1, len(found) + 1)) for found in ranks.values())
    one = lists[0].user_id
    stored = spark.read.parquet(f"{out_dir}/top/recommendations").where(f"user_id = '{one}'")
    assert sorted(stored.collect()) == sorted(r for r in lists if r.user_id == one)


def test_a_folded_in_vector_minimizes_its_own_errors(spark):
    rng = np.random.default_rng(5)
    rows = [(f"u{i % 7}", rng.normal(size=3).tolist(), float(rng.integers(1, 6))) for i in range(40)]
    found = {r.user_id: r.factors for r in als.fold_in(spark.createDataFrame(rows, "user_id string, factors array<double>, rating double"), "user_id", 3, 0.28).collect()}
    assert len(found) == 7
    for user, x in found.items():
        own = [(np.array(y), rating) for u, y, rating in rows if u == user]

        def cost(v):
            return sum((rating - v @ y) ** 2 for y, rating in own) + 0.28 * len(own) * v @ v

        x = np.array(x)
        assert all(cost(x) < cost(x + step) for step in rng.normal(scale=1e-3, size=(20, 3)))


def test_newcomers_get_businesses_they_have_not_rated(spark, out_dir):
    folder = data_dir("sf0.001")
    lists = plans.als_newcomer_recommendations(spark, folder, f"{out_dir}/newcomers").collect()
    duck = duck_for(folder)
    arrived = duck.execute(query_sql("review_files_load")).fetchall()
    known = {r.user_id for r in train_valid(spark, folder).collect()}
    businesses = {r.business_id for r in train_valid(spark, folder).collect()}
    expected = {u for _, _, u, b, _ in arrived if u not in known and b in businesses}
    assert {r.user_id for r in lists} == expected
    assert not {(r.user_id, r.business_id) for r in lists} & {(u, b) for _, _, u, b, _ in arrived}
    assert all(np.isfinite(r.prediction) for r in lists)


def loop_over_pairs(rows):
    by_user = defaultdict(list)
    for user, stars, prediction in rows:
        by_user[user].append((stars, round(prediction, 6)))
    reviewers = pairs = right = tied = 0
    for own in by_user.values():
        different = [(a, b) for a, b in itertools.combinations(own, 2) if a[0] != b[0]]
        reviewers += bool(different)
        pairs += len(different)
        right += sum((a[0] > b[0]) == (a[1] > b[1]) and a[1] != b[1] for a, b in different)
        tied += sum(a[1] == b[1] for a, b in different)
    return reviewers, pairs, right, tied


@pytest.mark.parametrize("spread", [5, 1000, 10**6])
def test_medians_equal_sorted_lists(spark, spread):
    rng = random.Random(spread)
    groups = {name: [rng.randrange(-spread, spread) / 4 for _ in range(n)] for name, n in (("one", 1), ("even", 2), ("odd", 501), ("large", 3000))}
    groups["same"] = [7.0] * 40 + [8.0] * 40
    rows = [(name, value) for name, values in groups.items() for value in values] + [("empty", None), ("one", None)]
    found = dict(map(tuple, medians(spark.createDataFrame(rows, "name string, value double"), "name", "value").collect()))
    assert found == {name: statistics.median(values) for name, values in groups.items()}

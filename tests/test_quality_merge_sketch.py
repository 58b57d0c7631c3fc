"""Quality report, idempotent survey merge and the distinct-rater sketch."""

from __future__ import annotations

import os

import pytest

from starcast.plans import query_sql
from starcast.plans import ratings as rating_plans
from starcast.plans import survey as survey_plans
from starcast.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_matches_sql_and_reconciles(spark, folder):
    path = data_dir(folder)
    duck = duck_for(path)
    rows = rating_plans.ingest_quality_report(spark, path).collect()
    assert_same_rows(rows, duck.execute(query_sql("ingest_quality_report")).fetchall())
    per_source = {}
    for r in rows:
        per_source[r.source] = per_source.get(r.source, 0) + r.n_rows
    for source, n in per_source.items():
        assert n == duck.execute(f"SELECT count(*) FROM {source}").fetchone()[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_is_idempotent(spark, folder, out_dir):
    path = data_dir(folder)
    table = os.path.join(out_dir, f"merge-{folder}")
    first = survey_plans.survey_responses_merge(spark, path, out=table).collect()
    assert_same_rows(first, duck_for(path).execute(query_sql("survey_responses_merge")).fetchall())
    responses = read_table(spark, path, "survey_responses")
    again = survey_plans.merge_survey_responses(spark, responses, os.path.join(table, "responses")).collect()
    subset = survey_plans.merge_survey_responses(
        spark, responses.sample(fraction=0.3, seed=7), os.path.join(table, "responses")
    ).collect()
    assert_same_rows(again, first)
    assert_same_rows(subset, first)

"""Physical-plan properties: pruned and filtered scans, no Cartesian products, no
Python evaluation in batch jobs, bounded top-k."""

from __future__ import annotations

import re

import pytest

from starcast.plans import als as als_plans
from starcast.plans import ratings as rating_plans
from starcast.plans import survey as survey_plans
from starcast.operators import survey
from starcast.sources.tables import read_table
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + "\n" + df._jdf.queryExecution().optimizedPlan().toString()


def formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize(
    "job",
    [
     rating_plans.review_business_skew, rating_plans.rating_id_dictionary_all, als_plans.als_rmse,
     survey_plans.survey_country_report],
)
def test_no_cartesian_products_or_python_in_batch_jobs(spark, folder, job):
    text = formatted(job(spark, folder))
    for name in FORBIDDEN:
        assert name not in text, name


def test_survey_scan_reads_three_columns_and_pushes_the_sentinel_filter(spark, folder):
    text = formatted(survey.salary_stats(read_table(spark, folder, "survey_responses")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<country:string,salary:string,salary_type:string>"]
    assert re.search(r"PushedFilters: \[.*salary.*\]", text)


def test_country_counts_scan_the_input_once(spark, folder):
    text = formatted(survey.country_counts(read_table(spark, folder, "survey_responses")))
    assert len(set(re.findall(r"\((\d+)\) Scan parquet", text))) == 1


def test_skew_report_takes_the_top_without_a_global_sort(spark, folder):
    text = formatted(rating_plans.review_business_skew(spark, folder))
    assert "TakeOrderedAndProject" in text


def test_current_ratings_move_once(spark, folder):
    assert plan_text(rating_plans.review_train_current(spark, folder)).count("Exchange hashpartitioning") == 1


def test_rater_sketches_can_fall_back_to_sorting(spark, folder):
    text = plan_text(rating_plans.approx_distinct_raters(spark, folder))
    assert "ObjectHashAggregate(keys=[business_id" in text


@pytest.mark.parametrize("job", [survey.salary_stats, survey.country_report, survey.country_variants])
def test_survey_statistics_scan_the_input_once(spark, folder, job):
    text = formatted(job(read_table(spark, folder, "survey_responses")))
    assert len(set(re.findall(r"\((\d+)\) Scan parquet", text))) == 1

"""Estimated salaries: useful, complete, and independent of a respondent's own salary."""

from __future__ import annotations

import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from starcast.operators.salary_model import estimates
from starcast.plans import survey as plans
from starcast.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_beat_the_median_and_cover_everyone(spark, folder):
    rows = plans.survey_salary_estimates(spark, data_dir(folder)).collect()
    people = read_table(spark, data_dir(folder), "survey_responses").select("respondent").distinct().count()
    assert len(rows) == len({r.respondent for r in rows}) == people
    assert all(0 < r.estimate < math.inf for r in rows)
    paid = [r for r in rows if r.annual_salary and r.annual_salary > 0]
    middle = math.log(median(r.annual_salary for r in paid))
    error = sum(abs(math.log(r.estimate / r.annual_salary)) for r in paid)
    assert error < 0.8 * sum(abs(math.log(r.annual_salary) - middle) for r in paid)
    known = {r.respondent: r.annual_salary for r in plans.survey_annual_salaries(spark, data_dir(folder)).collect()}
    assert all(r.annual_salary == known.get(r.respondent) for r in rows)


def test_own_salary_plays_no_part(spark, tmp_path):
    responses = read_table(spark, data_dir("sf0.001"), "survey_responses").dropDuplicates(["respondent"])
    before = {r.respondent: r for r in estimates(responses, str(tmp_path / "before")).collect()}
    someone = min(r.respondent for r in before.values() if r.annual_salary and r.annual_salary > 0)
    raised = responses.withColumn("salary", F.when(F.col("respondent") == someone, F.lit("987654321")).otherwise(F.col("salary")))
    after = {r.respondent: r for r in estimates(raised, str(tmp_path / "after")).collect()}
    assert after[someone].annual_salary != before[someone].annual_salary
    assert math.isclose(after[someone].estimate, before[someone].estimate, rel_tol=1e-9)
    assert any(not math.isclose(after[k].estimate, before[k].estimate, rel_tol=1e-6) for k in before)


def test_without_salaries_there_are_no_estimates(spark, tmp_path):
    responses = read_table(spark, data_dir("sf0.001"), "survey_responses").withColumn("salary", F.lit("NA"))
    rows = estimates(responses, str(tmp_path / "unpaid")).collect()
    assert rows and all(r.estimate is None and r.annual_salary is None for r in rows)
    assert estimates(responses.limit(0), str(tmp_path / "empty")).count() == 0

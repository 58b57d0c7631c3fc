"""Raw export files: text lines with exact line numbers, rating CSV files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from starcast.operators import survey
from starcast.plans import query_sql
from starcast.plans import survey as survey_plans
from starcast.sources.survey_lines import parse_lines
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _n_fields(line: str) -> int:
    """Fields of a line split at commas outside double quotes."""
    quotes, n = 0, 1
    for ch in line:
        quotes += ch == '"'
        n += ch == "," and quotes % 2 == 0
    return n


def test_survey_report_run_writes_reports(spark, out_dir):

    folder = data_dir("sf0.01")
    out = os.path.join(out_dir, "survey-run")
    result = survey_plans.run_survey_reports(spark, os.path.join(folder, "survey_lines.parquet"), out, by_position=True)
    expected = duck_for(folder).execute(query_sql("survey_country_counts_raw")).fetchall()
    assert_same_rows(result["counts"].collect(), expected)
    report = spark.read.csv(os.path.join(out, "counts", "report")).collect()
    assert report[0][0] == "Total" and int(report[0][1]) == [n for t, _, n in expected if t][0]
    assert [r[0] for r in report[1:]] == sorted(r[0] for r in report[1:])
    stats = spark.read.csv(os.path.join(out, "stats", "report")).collect()
    assert len(stats) == result["stats"].count()
    lines = spark.read.csv(os.path.join(out, "partitions", "report")).collect()
    assert [r[0] for r in lines] == ["Standard", "partition"]

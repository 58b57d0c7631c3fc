"""Rating export files: each line's verdict, whole loads, and strict loads that leave nothing."""

from __future__ import annotations

import os

import pytest

from starcast.plans import query_sql
from starcast.plans import ratings as plans
from starcast.sources.tables import TEXT_LINES
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

# Made-up lines with their verdicts.
LINES = {
    "user_id,business_id,stars": "header",
    "user_id,business_id,stars\r": "header",
    " user_id,business_id,stars": "bad_stars",
    "u,b,4": 4.0,
    "u,b,4.\r": 4.0,
    "u,b, .5\t": 0.5,
    "u,b,-1": -1.0,
    "u,b,5,,": 5.0,
    '"u",b,5': 5.0,
    "u,b,": "field_count",
    "u,b,5,x": "field_count",
    "": "field_count",
    ",,,": "field_count",
    "u,,5": "blank_key",
    "\t,b,x": "blank_key",
    "u,b,.": "bad_stars",
    "u,b,4 5": "bad_stars",
    "u,b,5\r\r": 5.0,
    "u,b,1e1": "bad_stars",
}


def lines_of(spark, texts, file_name="a.csv"):
    return spark.createDataFrame([(file_name, i + 1, text) for i, text in enumerate(texts)], TEXT_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["review_files_load", "review_files_check"])
def test_matches_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(getattr(plans, name)(spark, path).collect(), duck_for(path).execute(query_sql(name)).fetchall())

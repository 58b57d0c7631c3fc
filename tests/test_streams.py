"""Stream jobs: final tables equal the batch results, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from starcast.operators.ratings import current_ratings
from starcast.plans import query_sql
from starcast.sources.tables import read_table
from starcast.streaming import survey_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

FOLDER = "sf0.01"


def _split_table(folder: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files in stored order, in a fresh source folder (not yet visible)."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="stream-source-"), files


def _arrive(source: str, files: list[str]) -> None:
    for f in files:
        os.rename(f, os.path.join(source, os.path.basename(f)))


@pytest.fixture(scope="module")
def duck():
    return duck_for(data_dir(FOLDER))


def test_survey_line_ingest_restarts(spark, duck):
    source, files = _split_table(data_dir(FOLDER), "survey_lines", 4)
    out = tempfile.mkdtemp(prefix="stream-out-")
    _arrive(source, files[:2])
    survey_stream.ingest_lines(spark, source, out, max_files_per_trigger=1)
    _arrive(source, files[2:])
    survey_stream.ingest_lines(spark, source, out, max_files_per_trigger=1)
    survey_stream.ingest_lines(spark, source, out)
    assert_same_rows(survey_stream.ingested_lines(spark, out).collect(), duck.execute(query_sql("survey_lines_parse")).fetchall())
    assert_same_rows(survey_stream.quarantined_lines(spark, out).collect(), duck.execute(query_sql("survey_lines_rejects")).fetchall())


def test_country_counts_stream_restarts(spark, duck):
    source, files = _split_table(data_dir(FOLDER), "survey_lines", 3)
    out = tempfile.mkdtemp(prefix="stream-out-")
    _arrive(source, files[:1])
    survey_stream.count_countries(spark, source, out)
    survey_stream.compact_counts(spark, out)
    _arrive(source, files[1:])
    survey_stream.count_countries(spark, source, out, max_files_per_trigger=1)
    got = survey_stream.current_country_counts(spark, out).collect()
    assert_same_rows(got, duck.execute(query_sql("survey_country_counts_raw")).fetchall())
    survey_stream.compact_counts(spark, out)
    got = survey_stream.current_country_counts(spark, out).collect()
    assert_same_rows(got, duck.execute(query_sql("survey_country_counts_raw")).fetchall())

"""Survey jobs against their SQL statements on the test tables."""

from __future__ import annotations

import pytest

from starcast.plans import query_sql
from starcast.plans import survey as plans
from tests.conftest import data_dir, duck_for

FOLDERS = ["sf0.01", "odd"]

QUERIES = {
    "survey_country_counts": plans.survey_country_counts,
    "survey_country_counts_raw": plans.survey_country_counts_raw,
    "survey_salary_stats": plans.survey_salary_stats,
    "survey_salary_stats_raw": plans.survey_salary_stats_raw,
    "survey_country_report": plans.survey_country_report,
    "survey_wave_comparison": plans.survey_wave_comparison,
    "survey_country_languages": plans.survey_country_languages,
    "survey_question_profile": plans.survey_question_profile,
    "survey_usable_salaries": plans.survey_usable_salaries,
    "survey_annual_salaries": plans.survey_annual_salaries,
    "survey_salary_rejects": plans.survey_salary_rejects,
    "survey_country_variants": plans.survey_country_variants,
    "survey_lines_parse": plans.survey_lines_parse,
    "survey_lines_rejects": plans.survey_lines_rejects,
    "survey_header_check": plans.survey_header_check,
}


@pytest.mark.parametrize("folder", FOLDERS)
def test_layouts_count_the_same_keys(spark, folder):
    path = data_dir(folder)
    rows = plans.survey_layout_keyed_counts(spark, path).collect()
    per_layout = {}
    for r in rows:
        assert r.partition_id in (0, 1)
        per_layout.setdefault(r.layout, {}).setdefault(r.country, 0)
        per_layout[r.layout][r.country] += r.n
    assert per_layout["input"] == per_layout["hashed"]
    expected = duck_for(path).execute(
        "SELECT country, count(*) FROM survey_responses "
        "WHERE (salary IS NULL OR salary NOT IN ('NA', '0')) AND country IS NOT NULL GROUP BY country"
    ).fetchall()
    assert per_layout["hashed"] == dict(expected)
    hashed_keys = [r.country for r in rows if r.layout == "hashed"]
    assert len(hashed_keys) == len(set(hashed_keys))


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_layouts_count_the_same_keys(spark, folder):
    rows = plans.survey_layout_keyed_counts_raw(spark, data_dir(folder)).collect()
    totals = {}
    for r in rows:
        totals.setdefault(r.layout, {}).setdefault(r.country, 0)
        totals[r.layout][r.country] += r.n
    assert totals["input"] == totals["hashed"]
    parsed = duck_for(data_dir(folder)).execute(
        "SELECT country, count(*) FROM (" + query_sql("survey_lines_parse") + ") "
        "WHERE salary NOT IN ('NA', '0') GROUP BY country"
    ).fetchall()
    assert totals["hashed"] == dict(parsed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_partition_balance_profiles(spark, folder):
    path = data_dir(folder)
    for job, sql in ((plans.survey_partition_balance, "survey_country_counts"),
                     (plans.survey_partition_balance_raw, "survey_country_counts_raw")):
        rows = job(spark, path).collect()
        assert sorted((r.layout, r.partition_id) for r in rows) == [("hashed", 0), ("hashed", 1), ("input", 0), ("input", 1)]
        totals = {}
        for r in rows:
            totals[r.layout] = totals.get(r.layout, 0) + r.n_rows
        assert totals["input"] == totals["hashed"]


HASHED_SIZES_SQL = """
SELECT CASE WHEN country IS NULL OR country = '' THEN 0
            ELSE CAST(list_sum(flatten(list_transform(string_split(country, ''), lambda c:
                 CASE WHEN unicode(c) > 65535
                      THEN [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)]
                      ELSE [unicode(c)] END))) % 2 AS INTEGER) END AS partition_id,
       count(*) AS n_rows
FROM survey_responses
WHERE salary IS NULL OR salary NOT IN ('NA', '0')
GROUP BY 1
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_hashed_layout_sizes_match_sql(spark, folder):
    path = data_dir(folder)
    rows = plans.survey_partition_balance(spark, path).collect()
    got = {r.partition_id: r.n_rows for r in rows if r.layout == "hashed"}
    expected = dict(duck_for(path).execute(HASHED_SIZES_SQL).fetchall())
    assert got == {p: expected.get(p, 0) for p in (0, 1)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_total_is_the_sum_of_the_countries(spark, folder):
    for job in (plans.survey_country_counts, plans.survey_country_counts_raw):
        rows = job(spark, data_dir(folder)).collect()
        totals = [r.n for r in rows if r.is_total]
        assert len(totals) == 1 and totals[0] == sum(r.n for r in rows if not r.is_total)


@pytest.mark.parametrize("folder", FOLDERS)
def test_input_partition_sizes_cover_the_kept_rows(spark, folder):
    path = data_dir(folder)
    rows = plans.survey_input_partition_sizes(spark, path).collect()
    kept = duck_for(path).execute(
        "SELECT count(*) FROM survey_responses WHERE salary IS NULL OR salary NOT IN ('NA', '0')"
    ).fetchone()[0]
    assert sorted(r.partition_id for r in rows) == list(range(len(rows)))
    assert sum(r.n_rows for r in rows) == kept
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    assert abs(sum(r.ratio_to_mean for r in rows) - len(rows)) < 1e-9


def test_question_profile_reads_the_lines_once(spark):
    profile = plans.survey_question_profile(spark, data_dir("sf0.01"))
    profile.collect()
    final = profile._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final

"""Hand-computed answers on tiny inputs that reach every rule and every fallback.

All rows here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from starcast.functions.text import java_string_hash
from starcast.operators import item_cf, layout, survey
from starcast.operators.ratings import current_ratings
from starcast.operators.similarity import item_similarity
from starcast.sources import reviews
from starcast.sources import survey_lines as lines_src
from starcast.sources.tables import SURVEY_RESPONSE_COLUMNS, SURVEY_RESPONSES, TEXT_LINES
from tests.compare import assert_same_rows

# (country, salary, salary_type): made up to hit sentinels, commas, periods, a quoted
# comma in a country, truncation, 32-bit saturation and half-even cent rounding.
SURVEY_SMALL = [
    ("India", "1,000", "Monthly"),
    ("India", "500", "Weekly"),
    ("India", "30000", "NA"),
    ("India", "NA", "Yearly"),
    ("India", "0", "Yearly"),
    ("Iran, Islamic Republic of", "100.75", "Yearly"),
    ("Canada", "0.0", "Yearly"),
    ("Canada", "50000", "Yearly"),
    ("Canada", "20", "Hourly"),
    ("Peru", "100000000", "Weekly"),
    ("Togo", "1.015", "Yearly"),
]

EXPECTED_COUNTS = {"Canada": 3, "India": 3, "Iran, Islamic Republic of": 1, "Peru": 1, "Togo": 1}
EXPECTED_STATS = [
    ("Canada", 2, 0, 50000, 25000.0),
    ("India", 3, 12000, 30000, 22666.67),
    ("Iran, Islamic Republic of", 1, 100, 100, 100.75),
    ("Peru", 1, 2147483647, 2147483647, 5200000000.0),
    ("Togo", 1, 1, 1, 1.01),
]


def _responses(spark, rows):
    full = []
    for i, (country, salary, period) in enumerate(rows):
        values = {c: None for c in SURVEY_RESPONSE_COLUMNS}
        values.update(respondent=i + 1, country=country, salary=salary, salary_type=period)
        full.append(tuple(values[c] for c in SURVEY_RESPONSE_COLUMNS))
    return spark.createDataFrame(full, SURVEY_RESPONSES)


def _quote(field: str) -> str:
    if any(ch in field for ch in ',"'):
        return '"' + field.replace('"', '""') + '"'
    return field


def _line(country: str, salary: str, period: str, width: int = 55) -> str:
    fields = ["x"] * width
    fields[3], fields[52], fields[53] = _quote(country), _quote(salary), _quote(period)
    return ",".join(fields)


def _lines(spark, texts, file_name="export.csv"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], TEXT_LINES)


HEADER_LINE = _line("Country", "Salary", "SalaryType")


def test_country_counts_by_name(spark):
    rows = survey.country_counts(_responses(spark, SURVEY_SMALL)).collect()
    expected = [(False, c, n) for c, n in EXPECTED_COUNTS.items()] + [(True, "Total", 9)]
    assert_same_rows(rows, expected)


def test_salary_stats_by_name(spark):
    assert_same_rows(survey.salary_stats(_responses(spark, SURVEY_SMALL)).collect(), EXPECTED_STATS)


def test_positional_reader_agrees_with_the_named_reader(spark):
    texts = [HEADER_LINE] + [_line(*r) for r in SURVEY_SMALL[:6]] + [HEADER_LINE] + [_line(*r) for r in SURVEY_SMALL[6:]]
    parsed = lines_src.parse_lines(_lines(spark, texts))
    assert parsed.count() == len(SURVEY_SMALL)
    counts = survey.country_counts(parsed).collect()
    assert_same_rows(counts, [(False, c, n) for c, n in EXPECTED_COUNTS.items()] + [(True, "Total", 9)])
    assert_same_rows(survey.salary_stats(parsed).collect(), EXPECTED_STATS)


def test_hashed_layout_uses_the_java_string_hash(spark):
    kept = _responses(spark, SURVEY_SMALL).where(~survey.is_sentinel(survey.F.col("salary")))
    sizes = {r.partition_id: r.n_rows for r in layout.hashed_partition_sizes(kept, "country", 2).collect()}
    # Java hashes mod 2: Canada 0, India 1, Iran 1, Peru 0, Togo 1.
    assert sizes == {0: 4, 1: 5}


def test_java_hash_matches_known_values(spark):

    # String.hashCode values: "" -> 0, "a" -> 97, "hello" -> 99162322,
    # "polygenelubricants" -> Integer.MIN_VALUE, and a surrogate pair.
    cases = {"": 0, "a": 97, "hello": 99162322, "polygenelubricants": -2147483648, "\U0001F600": 1772899}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.h for r in df.select("s", java_string_hash(df.s).alias("h")).collect()}
    assert got == cases


def test_partition_profile_zero_fills(spark):
    one_key = _responses(spark, [("Peru", "1", "Yearly")] * 3)
    sizes = {r.partition_id: r.n_rows for r in layout.hashed_partition_sizes(one_key, "country", 2).collect()}
    assert sizes == {0: 3, 1: 0}
    profile = layout.two_layout_profile(one_key, "country", 2).collect()
    assert sorted((r.layout, r.partition_id) for r in profile) == [("hashed", 0), ("hashed", 1), ("input", 0), ("input", 1)]
    assert sum(r.n_rows for r in profile if r.layout == "input") == 3


def test_header_only_survey_reports_a_zero_total(spark):
    assert survey.country_counts(_responses(spark, [])).collect() == [(True, "Total", 0)]
    parsed = lines_src.parse_lines(_lines(spark, [HEADER_LINE, HEADER_LINE]))
    assert survey.country_counts(parsed).collect() == [(True, "Total", 0)]


def test_line_edge_cases(spark):
    texts = [
        HEADER_LINE,
        _line('Say "hi", Land', "10", "Yearly"),  # a doubled quote inside a quoted field
        _line("\tCanada ", "10", "Yearly"),  # padded country merges with the bare name
        _line("Canada", "", "Yearly"),  # empty salary: counted, no annual value
        _line("Canada", "abc", "Yearly"),  # not a number
        ",".join(["x"] * 20),  # too few fields
        'a,"b,c',  # unbalanced quote
        "\r",  # empty once the carriage return is ignored
        HEADER_LINE + "\r",  # the CR sits in the last field, so this is still a header copy
        _line("Chad", "5", "Yearly", width=60),  # extra fields are kept
    ]
    classified = {r.line_no: r.outcome for r in lines_src.classify_lines(_lines(spark, texts)).collect()}
    assert classified == {
        1: "header", 2: "parsed", 3: "parsed", 4: "parsed", 5: "parsed",
        6: "short", 7: "unbalanced_quote", 8: "empty", 9: "header", 10: "parsed",
    }
    parsed = lines_src.parse_lines(_lines(spark, texts))
    assert {r.country for r in parsed.collect()} == {'Say "hi", Land', "\tCanada ", "Canada", "Chad"}
    # Cleaning deletes the quotes that parsing left in the country.
    counts = {r.country: r.n for r in survey.country_counts(parsed).collect()}
    assert counts == {"Total": 5, "Say hi, Land": 1, "Canada": 3, "Chad": 1}
    stats = {r.country: r.n for r in survey.salary_stats(parsed).collect()}
    assert stats == {"Say hi, Land": 1, "Canada": 1, "Chad": 1}
    reasons = {r.salary: r.reason for r in survey.salary_rejects(parsed.withColumn("respondent", survey.F.lit(1))).collect()}
    assert reasons == {"": "null_salary", "abc": "not_a_number"}


# Ratings made up for the test: five similarities and every fallback are reachable.
TRAIN = [("u1", "a", "5"), ("u1", "b", "3"), ("u2", "a", "4"), ("u2", "b", "2"), ("u2", "c", "1"),
         ("u3", "b", "4"), ("u3", "c", "5"), ("u4", "d", "2"), ("u5", "e", "5")]
TEST = [("u1", "a", "5"), ("u1", "c", "4"), ("u1", "z", "1"), ("u3", "a", "2"), ("u4", "a", "1"),
        ("u9", "e", "1"), ("u9", "z", "4")]
EXPECTED = {
    ("u1", "a"): (4.001883, "neighbors"),
    ("u1", "c"): (4.017934, "neighbors"),
    ("u1", "z"): (4.0, "user_mean"),
    ("u3", "a"): (4.500942, "neighbors"),
    ("u4", "a"): (3.0, "no_overlap"),
    ("u9", "e"): (5.0, "item_mean"),
    ("u9", "z"): (3.0, "default"),
}


def _train(spark, rows):
    return spark.createDataFrame([(u, b, s, ts) for u, b, s, *rest in rows for ts in [rest[0] if rest else None]],
                                 "user_id string, business_id string, stars string, review_ts timestamp")


def _test(spark, rows):
    return spark.createDataFrame(rows, "user_id string, business_id string, stars string")


@pytest.fixture(scope="module")
def scored(spark):
    t = item_cf.Training.of(current_ratings(reviews.valid_reviews(_train(spark, TRAIN))))
    return item_cf.predictions(reviews.valid_reviews(_test(spark, TEST)), t)


def test_similarities_over_common_reviewers(spark):
    sims = {(r.business_a, r.business_b): r.similarity for r in
            item_similarity(current_ratings(reviews.valid_reviews(_train(spark, TRAIN)))).collect()}
    assert sims.keys() == {("a", "b"), ("a", "c"), ("b", "c")}
    assert math.isclose(sims[("a", "b")], 23 / (math.sqrt(41) * math.sqrt(13)))
    assert math.isclose(sims[("b", "c")], 22 / (math.sqrt(20) * math.sqrt(26)))
    assert sims[("a", "c")] == 1.0


def test_predictions_and_fallbacks(scored):
    rows = scored.collect()
    assert len(rows) == len(TEST)
    for r in rows:
        prediction, method = EXPECTED[(r.user_id, r.business_id)]
        assert r.method == method and math.isclose(r.prediction, prediction, abs_tol=5e-7)


def test_latest_rating_wins_and_repeats_are_scored_each_time(spark):
    t0, t1 = dt.datetime(2015, 1, 1), dt.datetime(2016, 1, 1)
    train = TRAIN + [("u1", "a", "1", t1), ("u1", "a", "4", t0), ("u1", "a", " 2 ", t1)]
    current = current_ratings(reviews.valid_reviews(_train(spark, train)))
    row = current.where("user_id = 'u1' AND business_id = 'a'").first()
    # Latest time wins; among rows tied on it, the higher rating; the untimed 5 counts as earliest.
    assert (row.rating, row.n_rows) == (2.0, 4)
    test = TEST + [("u1", "c", "4"), ("u1", "c", "4.5")]
    preds = item_cf.predictions(reviews.valid_reviews(_test(spark, test)), item_cf.Training.of(current))
    assert preds.where("user_id = 'u1' AND business_id = 'c'").count() == 3


def test_zero_ratings_give_zero_similarity(spark):
    train = [("u1", "a", "0"), ("u1", "b", "0"), ("u2", "a", "0"), ("u2", "b", "3")]
    sims = item_similarity(current_ratings(reviews.valid_reviews(_train(spark, train)))).collect()
    assert [(r.business_a, r.business_b, r.n_common, r.similarity) for r in sims] == [("a", "b", 2, 0.0)]


def test_review_rejects_reasons(spark):
    rows = [("user_id", "business_id", "stars"), ("u", "b", None), ("u", "b", " \t"), ("u", "b", "NA"),
            ("u", "b", "4.0"), ("u", "b", "-2"), ("u", "b", "5d"), ("u", "b", "1e3")]
    rejects = {r.stars: r.reason for r in reviews.rejected_reviews(_test(spark, rows), "test").collect()}
    assert rejects == {"stars": "header", None: "missing_stars", " \t": "missing_stars", "NA": "bad_stars",
                       "5d": "bad_stars", "1e3": "bad_stars"}
    assert sorted(r.rating for r in reviews.valid_reviews(_test(spark, rows)).collect()) == [-2.0, 4.0]

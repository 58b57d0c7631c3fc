"""Column rules and the salted join against plain Python versions of the same rules."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions.text import clean_amount, clean_label, is_decimal, java_string_hash, strip_controls
from starcast.operators import survey
from starcast.operators.skew import hot_keys, salted_join
from starcast.sources.survey_lines import split_fields
from starcast.sources.tables import SURVEY_RESPONSE_COLUMNS, SURVEY_RESPONSES
from tests.compare import assert_same_rows


def java_hash(s: str) -> int:
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split() if s else []:
        h = (h * 31 + int(unit, 16)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def py_strip(s: str) -> str:
    return s.strip("".join(chr(c) for c in range(0x21)))


def py_split(line: str) -> list[str]:
    """Split at commas preceded by an even number of double quotes."""
    fields, current, quotes = [], [], 0
    for ch in line:
        if ch == "," and quotes % 2 == 0:
            fields.append("".join(current))
            current = []
            continue
        quotes += ch == '"'
        current.append(ch)
    fields.append("".join(current))
    return fields


text = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x1F64F, exclude_categories=("Cs",)), max_size=30)


@settings(max_examples=30, deadline=None)
@given(st.lists(text, min_size=1, max_size=20))
def test_string_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(
        "s", java_string_hash(F.col("s")).alias("h"), strip_controls("s").alias("t"),
        clean_label("s").alias("c"), clean_amount("s").alias("a"),
    ).collect()
    for r in rows:
        assert r.h == java_hash(r.s)
        assert r.t == py_strip(r.s)
        assert r.c == py_strip(r.s).replace('"', "")
        assert r.a == py_strip(r.s).replace('"', "").replace(",", "")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list('ab,"\\ \t')), max_size=25), min_size=1, max_size=20))
def test_field_split_matches_python_on_balanced_lines(spark, lines):
    lines = [ln for ln in lines if ln.count('"') % 2 == 0]
    if not lines:
        return
    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    for r in df.select("line", split_fields(F.col("line")).alias("f")).collect():
        assert list(r.f) == py_split(r.line)


def test_decimal_grammar(spark):
    cases = {"5": True, "-5": True, "+4.50": True, "4.": True, ".5": True, "-.5": True, ".": False, "+.": False, "1.2.3": False, "1e3": False, "5d": False,
             "Infinity": False, "NaN": False, " 5": False, "": False, "0x10": False, "٣": False}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.ok for r in df.select("s", is_decimal(F.col("s")).alias("ok")).collect()}
    assert got == cases
    with_exp = {r.s: r.ok for r in df.select("s", is_decimal(F.col("s"), exponent=True).alias("ok")).collect()}
    assert with_exp["1e3"] is True and with_exp["5d"] is False
    assert all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", k) is not None for k, v in cases.items() if v)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    # Made-up keys: "hot" holds most rows on both sides, so it is salted over many splits.
    rng = random.Random(3)
    left_rows = [("hot" if rng.random() < 0.6 else f"k{rng.randrange(30)}", i) for i in range(3000)]
    right_rows = [("hot", j) for j in range(40)] + [(f"k{rng.randrange(40)}", 100 + j) for j in range(200)]
    left = spark.createDataFrame(left_rows, "key string, a int")
    right = spark.createDataFrame(right_rows, "key string, b int")
    hot = hot_keys(left, "key", fraction=0.05)
    assert {r.key: r.n_splits for r in hot.collect()}["hot"] > 1
    got = salted_join(left, right, "key", hot, how=how).select("key", "a", "b").collect()
    expected = left.join(right, "key", how).select("key", "a", "b").collect()
    assert_same_rows(got, expected)


def test_salted_join_spreads_identical_copies(spark):
    # Made-up rows: one (user, business) pair repeated many times, as copies.
    left = spark.createDataFrame([("u", "b", 1.0)] * 2000 + [("v", "c", 2.0)] * 5, "user_id string, business_id string, s double")
    right = spark.createDataFrame([("u", "b", 9.0), ("v", "c", 8.0)], "user_id string, business_id string, p double")
    keys = ["user_id", "business_id"]
    hot = hot_keys(left, keys, fraction=0.05)
    assert hot.first().n_splits > 1
    got = salted_join(left, right, keys, hot, spread_by=[])
    assert_same_rows(got.collect(), left.join(right, keys).collect())


CONTROLS = "".join(chr(c) for c in range(0x21))
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def py_outcome(country, salary, period):
    """The survey row rules, stated directly."""
    if salary in ("NA", "0"):
        return "sentinel", None
    cleaned_country = None if country is None else country.strip(CONTROLS).replace('"', "")
    if not cleaned_country:
        return "no_country", None
    stripped = None if salary is None else salary.strip(CONTROLS)
    if not stripped:
        return "null_salary", None
    amount_text = stripped.replace('"', "").replace(",", "")
    if not DECIMAL.fullmatch(amount_text):
        return "not_a_number", None
    p = None if period is None else period.strip(CONTROLS)
    p = "Yearly" if p == "NA" else p
    factor = {"Weekly": 52, "Monthly": 12, "Yearly": 1}.get(p)
    if factor is None:
        return "unknown_period", None
    return "annualized", float(amount_text) * factor


salaries = st.one_of(
    st.none(),
    st.sampled_from(["NA", "0", "0.0", "00", " 0", "", " ", '"1,200"', "1,200.50", "-5", "1e3", "50k", "n/a", "3.", "7\t"]),
    st.from_regex(r"[ ]?[0-9]{1,7}(\.[0-9]{1,2})?[ ]?", fullmatch=True),
)
periods = st.one_of(st.none(), st.sampled_from(["NA", "Weekly", "Monthly", "Yearly", "yearly", "Monthly ", "\tWeekly", "Hourly", ""]))
countries = st.one_of(st.none(), st.sampled_from(["India", " India\t", '"Peru"', "", " ", '""', "Côte d'Ivoire", "CANADA"]))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(countries, salaries, periods), min_size=1, max_size=40))
def test_survey_rules_match_python(spark, rows):
    full = []
    for i, (c, s, p) in enumerate(rows):
        values = dict.fromkeys(SURVEY_RESPONSE_COLUMNS)
        values.update(respondent=i, country=c, salary=s, salary_type=p)
        full.append(tuple(values[k] for k in SURVEY_RESPONSE_COLUMNS))
    df = spark.createDataFrame(full, SURVEY_RESPONSES)
    got = {r.respondent: (r.outcome, r.annual_salary) for r in survey.classify_responses(df).collect()}
    for i, (c, s, p) in enumerate(rows):
        outcome, annual = py_outcome(c, s, p)
        assert got[i][0] == outcome, (c, s, p, got[i])
        if annual is not None:
            assert got[i][1] == pytest.approx(annual, rel=1e-12)

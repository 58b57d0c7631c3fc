"""Survey reports: respondents per country and annualized pay statistics.

Every survey row is classified once by :func:`classify_responses`; the reports
below are projections and single aggregations over that classification, so
each report scans its input once and the quarantine, the usable rows and the
annual values always reconcile.

Rules (applied in this order, each row takes the first that applies):

``sentinel``        salary is exactly ``NA`` or ``0`` as stored (nothing else is a
                    sentinel: null, ``0.0``, ``00`` and `` 0`` stay);
``no_country``      the cleaned country (controls stripped, quotes deleted) is null
                    or empty;
``null_salary``     salary is null or empty once stripped;
``not_a_number``    stripped salary without quotes and commas is not a decimal;
``unknown_period``  stripped pay period is not Weekly, Monthly, Yearly or NA;
``annualized``      salary x 52 (Weekly), x 12 (Monthly) or x 1 (Yearly, NA).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.numeric import round_cents_half_even, truncate_to_int32
from starcast.functions.text import clean_amount, clean_label, decimal_or_null, strip_controls
from starcast.operators.medians import medians

SENTINELS = ("NA", "0")
# Pay period -> multiplier to a yearly amount; "NA" means the amount is yearly.
PERIOD_FACTORS = {"Weekly": 52, "Monthly": 12, "Yearly": 1}
MISSING_PERIOD = "NA"
DEFAULT_PERIOD = "Yearly"

SENTINEL = "sentinel"
NO_COUNTRY = "no_country"
NULL_SALARY = "null_salary"
NOT_A_NUMBER = "not_a_number"
UNKNOWN_PERIOD = "unknown_period"
ANNUALIZED = "annualized"
RESPONSE_OUTCOMES = (SENTINEL, NO_COUNTRY, NULL_SALARY, NOT_A_NUMBER, UNKNOWN_PERIOD, ANNUALIZED)
SALARY_REJECT_REASONS = (NULL_SALARY, NOT_A_NUMBER, UNKNOWN_PERIOD)

TOTAL_LABEL = "Total"


def is_sentinel(salary: Column) -> Column:
    """Salary text that means "no answer": exactly NA or 0, compared before cleaning."""
    return salary.isNotNull() & salary.isin(*SENTINELS)


def annual_factor(period: Column) -> Column:
    """Multiplier to a yearly amount, matched case-sensitively; null for other periods."""
    chain = None
    for name, factor in PERIOD_FACTORS.items():
        cond = period == name
        chain = F.when(cond, F.lit(factor)) if chain is None else chain.when(cond, F.lit(factor))
    return chain


def classify_responses(df: DataFrame) -> DataFrame:
    """Add ``country_clean``, ``salary_amount``, ``salary_type_clean``, ``period``,
    ``annual_salary`` and ``outcome`` to rows with ``country``, ``salary``,
    ``salary_type``."""
    salary = F.col("salary")
    country_clean = clean_label("country")
    stripped_salary = strip_controls(salary)
    amount = decimal_or_null(clean_amount(salary), exponent=True)
    period_text = strip_controls("salary_type")
    period = F.when(period_text == MISSING_PERIOD, F.lit(DEFAULT_PERIOD)).otherwise(period_text)
    factor = annual_factor(period)
    out = (
        df.withColumn("country_clean", country_clean)
        .withColumn("salary_amount", amount)
        .withColumn("salary_type_clean", period_text)
        .withColumn("period", F.when(factor.isNotNull(), period))
        .withColumn("annual_salary", F.col("salary_amount") * factor)
    )
    outcome = (
        F.when(is_sentinel(salary), F.lit(SENTINEL))
        .when(F.col("country_clean").isNull() | (F.col("country_clean") == ""), F.lit(NO_COUNTRY))
        .when(stripped_salary.isNull() | (stripped_salary == ""), F.lit(NULL_SALARY))
        .when(F.col("salary_amount").isNull(), F.lit(NOT_A_NUMBER))
        .when(F.col("period").isNull(), F.lit(UNKNOWN_PERIOD))
        .otherwise(F.lit(ANNUALIZED))
    )
    return out.withColumn("outcome", outcome)


def kept_rows(classified: DataFrame) -> DataFrame:
    """Rows past the sentinel filter with a non-empty cleaned country."""
    return classified.where(~F.col("outcome").isin(SENTINEL, NO_COUNTRY))


def without_sentinels(rows: DataFrame) -> DataFrame:
    """Drop sentinel salaries with a predicate on the raw column, which the scan can apply."""
    return rows.where(~is_sentinel(F.col("salary")))


def usable_salaries(responses: DataFrame) -> DataFrame:
    """respondent, country (cleaned), salary_amount (null when unparsable), salary_type (stripped)."""
    return kept_rows(classify_responses(without_sentinels(responses))).select(
        "respondent",
        F.col("country_clean").alias("country"),
        "salary_amount",
        F.col("salary_type_clean").alias("salary_type"),
    )


def annual_salaries(responses: DataFrame) -> DataFrame:
    """respondent, country, period (Weekly/Monthly/Yearly), annual_salary; unrounded."""
    return (
        classify_responses(without_sentinels(responses))
        .where(F.col("outcome") == ANNUALIZED)
        .select("respondent", F.col("country_clean").alias("country"), "period", "annual_salary")
    )


def salary_rejects(responses: DataFrame) -> DataFrame:
    """Kept rows without an annual salary: respondent, country, salary, salary_type, reason."""
    return (
        classify_responses(without_sentinels(responses))
        .where(F.col("outcome").isin(*SALARY_REJECT_REASONS))
        .select(
            "respondent",
            F.col("country_clean").alias("country"),
            "salary",
            "salary_type",
            F.col("outcome").alias("reason"),
        )
    )


def with_total(counts: DataFrame, key: str = "country", value: str = "n") -> DataFrame:
    """Prepend a total row (``is_total`` true, key ``Total``) to a per-key count.

    The total is a global aggregate over the per-key counts, so it exists even
    when there are no keys (sum 0), and both branches share one shuffle of the
    input (the per-key aggregate is planned once and reused).
    """
    total = counts.agg(F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(value)).select(
        F.lit(True).alias("is_total"), F.lit(TOTAL_LABEL).alias(key), value
    )
    return total.unionByName(counts.select(F.lit(False).alias("is_total"), key, value))


def country_counts(rows: DataFrame) -> DataFrame:
    """is_total, country, n: usable-salary rows per cleaned country plus the total.

    One scan and one aggregate: a rollup yields the per-country counts and the
    grand total together. A rollup over no rows yields nothing, so a zero total
    row is added and the (at most countries + 2) rows are summed once more,
    which guarantees exactly one total row.
    """
    kept = kept_rows(classify_responses(without_sentinels(rows)))
    rolled = kept.rollup(F.col("country_clean").alias("country")).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g")
    )
    labelled = rolled.select(
        (F.col("_g") == 1).alias("is_total"),
        F.when(F.col("_g") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("country")).alias("country"),
        "n",
    )
    zero = rows.sparkSession.range(1).select(
        F.lit(True).alias("is_total"), F.lit(TOTAL_LABEL).alias("country"), F.lit(0).cast("bigint").alias("n")
    )
    return labelled.unionByName(zero).groupBy("is_total", "country").agg(F.sum("n").cast("bigint").alias("n"))


def salary_stats(rows: DataFrame) -> DataFrame:
    """country, n, min_salary, max_salary, avg_salary over annual salaries.

    One aggregate: min and max are truncated toward zero and saturated to 32 bits
    after aggregation; the mean is of the unclamped values, rounded half-even to
    cents.
    """
    annual = classify_responses(without_sentinels(rows)).where(F.col("outcome") == ANNUALIZED)
    agg = annual.groupBy(F.col("country_clean").alias("country")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("annual_salary").alias("_min"),
        F.max("annual_salary").alias("_max"),
        F.avg("annual_salary").alias("_avg"),
    )
    return agg.select(
        "country",
        "n",
        truncate_to_int32(F.col("_min")).alias("min_salary"),
        truncate_to_int32(F.col("_max")).alias("max_salary"),
        round_cents_half_even(F.col("_avg")).alias("avg_salary"),
    )


def country_report(rows: DataFrame) -> DataFrame:
    """Counts and salary statistics in one aggregate, one row per cleaned country."""
    kept = kept_rows(classify_responses(without_sentinels(rows)))
    agg = kept.groupBy(F.col("country_clean").alias("country")).agg(
        F.count(F.lit(1)).alias("n_respondents"),
        F.count("annual_salary").alias("n_salaried"),
        F.min("annual_salary").alias("_min"),
        F.max("annual_salary").alias("_max"),
        F.avg("annual_salary").alias("_avg"),
    )
    return agg.select(
        "country",
        "n_respondents",
        "n_salaried",
        truncate_to_int32(F.col("_min")).alias("min_salary"),
        truncate_to_int32(F.col("_max")).alias("max_salary"),
        round_cents_half_even(F.col("_avg")).alias("avg_salary"),
    )


def country_variants(responses: DataFrame) -> DataFrame:
    """country_raw, country, n_rows, n_variants: how stored spellings merge when cleaned.

    The window runs over one row per distinct stored spelling, not over survey
    rows, so its partitions are as small as the spelling list.
    """
    per_raw = (
        responses.where(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("country_raw"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("country", clean_label("country_raw"))
    )
    return per_raw.select(
        "country_raw",
        "country",
        "n_rows",
        F.count(F.lit(1)).over(Window.partitionBy("country")).alias("n_variants"),
    )


def wave_comparison(first: DataFrame, second: DataFrame) -> DataFrame:
    """country, n_first, n_second, median_first, median_second, median_change: usable responses
    and median annual salary of two waves per country, and how much the median rose."""
    rows = None
    for name, wave in (("first", first), ("second", second)):
        kept = kept_rows(classify_responses(without_sentinels(wave))).select(
            F.lit(name).alias("wave"), F.col("country_clean").alias("country"), F.when(F.col("outcome") == ANNUALIZED, F.col("annual_salary")).alias("annual_salary")
        )
        rows = kept if rows is None else rows.unionByName(kept)
    rows = rows.withColumn("group", F.struct("country", "wave"))
    middle = medians(rows, "group", "annual_salary").select("group.country", "group.wave", "median")
    sizes = rows.groupBy("country", "wave").agg(F.count(F.lit(1)).alias("n"))

    def of(name: str, column: str) -> Column:
        return F.max(F.when(F.col("wave") == name, F.col(column)))

    compared = sizes.join(middle, ["country", "wave"], "left").groupBy("country").agg(
        F.coalesce(of("first", "n"), F.lit(0)).alias("n_first"), F.coalesce(of("second", "n"), F.lit(0)).alias("n_second"),
        of("first", "median").alias("median_first"), of("second", "median").alias("median_second"),
    )
    return compared.withColumn("median_change", F.try_divide("median_second", "median_first") - 1)


def picked_answers(field: Column | str) -> Column:
    """The different answers of a field that separates them by semicolons, without "NA"."""
    return F.array_distinct(F.filter(F.transform(F.split(field, ";"), strip_controls), lambda x: (x != "") & (x != "NA")))


def question_profile(fields: DataFrame, questions: DataFrame, top: int = 10) -> DataFrame:
    """column_name, position, question_text, n_answered, n_distinct, top_answers: the codebook of an export.

    ``fields`` has ``position`` and ``field``, one row per line and question. Lines with any
    answer are counted as one more answer, so one aggregate gives all numbers. A question
    with as many answers as lines (a response number) is spread over tasks by answer; each
    task cuts its share to ``top`` before they meet.
    """
    anyone = F.lit("")
    counts = (
        fields.select("position", picked_answers("field").alias("named")).where(F.size("named") > 0)
        .select("position", F.explode(F.array_append("named", anyone)).alias("answer"))
        .groupBy("position", "answer").agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("position").agg(
        F.max(F.when(F.col("answer") == anyone, F.col("n"))).alias("n_answered"), F.count(F.when(F.col("answer") != anyone, 1)).alias("n_distinct")
    )
    # The added answer ranks first and goes at the end: dropped earlier, it would cost a second pass over the lines.
    rank = F.row_number().over(Window.partitionBy("position").orderBy(F.desc(F.col("answer") == anyone), F.desc("n"), "answer"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= top + 1)
    listed = best.groupBy("position").agg(F.sort_array(F.collect_list(F.struct("rank", "answer", "n"))).alias("listed"))
    found = questions.join(totals, "position", "left").join(listed, "position", "left")
    answers = F.transform(F.slice("listed", 2, top), lambda x: F.struct(x["answer"].alias("answer"), x["n"].alias("n")))
    return found.select(
        "column_name", "position", "question_text",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("n_answered", "n_distinct")],
        F.coalesce(answers, F.array().cast("array<struct<answer: string, n: bigint>>")).alias("top_answers"),
    )


def country_languages(responses: DataFrame, top: int = 10) -> DataFrame:
    """country, rank, language, n_respondents, share: the languages that most respondents of a
    country name, ties in byte order.

    The share is of the respondents who name any language. They are counted as one more entry
    of every list, so one aggregate gives both numbers, and only its result is ranked.
    """
    people = responses.select("respondent", clean_label("country").alias("country"), picked_answers("languages").alias("named")).dropDuplicates(["respondent"])
    anyone = F.lit("")
    counts = (
        people.where((F.col("country") != "") & (F.size("named") > 0))
        .select("country", F.explode(F.array_append("named", anyone)).alias("language"))
        .groupBy("country", "language").agg(F.count(F.lit(1)).alias("n_respondents"))
    )
    totals = counts.where(F.col("language") == anyone).select("country", F.col("n_respondents").alias("n_naming"))
    rank = F.row_number().over(Window.partitionBy("country").orderBy(F.desc("n_respondents"), "language"))
    best = counts.where(F.col("language") != anyone).withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(totals, "country").select("country", "rank", "language", "n_respondents", (F.col("n_respondents") / F.col("n_naming")).alias("share"))


def report_order(df: DataFrame) -> DataFrame:
    """Total line first, then countries ascending (byte order)."""
    return df.orderBy(F.col("is_total").desc(), F.col("country").asc())

"""Survey jobs over ``survey_responses`` (read by column name) and ``survey_lines``
(raw export lines read by field position)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcast.operators import layout, merge, salary_model, survey
from starcast.plans.common import materialize, run_folder, sub
from starcast.sources import survey_lines as lines_src
from starcast.sources.files import read_path
from starcast.sources.sinks import write_csv, write_table
from starcast.sources.tables import read_table


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def _parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return lines_src.parse_lines(read_table(spark, folder, "survey_lines"))


def write_count_report(counts: DataFrame, path: str) -> None:
    """Headerless ``Total,<n>`` line, then ``<country>,<n>`` in ascending country order."""
    write_csv(survey.report_order(counts).select("country", "n"), path, single_file=True)


def write_stats_report(stats: DataFrame, path: str) -> None:
    """Headerless ``country,n,min,max,mean`` lines ordered by country."""
    write_csv(stats.orderBy("country"), path, single_file=True)


def _counts_job(spark: SparkSession, rows: DataFrame, job: str, out: str | None) -> DataFrame:
    folder = run_folder(spark, job, out)
    counts = materialize(survey.country_counts(rows), sub(folder, "table"))
    write_count_report(counts, sub(folder, "report"))
    return counts


def _stats_job(spark: SparkSession, rows: DataFrame, job: str, out: str | None) -> DataFrame:
    folder = run_folder(spark, job, out)
    stats = materialize(survey.salary_stats(rows), sub(folder, "table"))
    write_stats_report(stats, sub(folder, "report"))
    return stats


def survey_country_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Usable-salary respondents per cleaned country plus a Total row; writes the CSV report."""
    return _counts_job(spark, _responses(spark, folder), "survey_country_counts", out)


def survey_country_counts_raw(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """As :func:`survey_country_counts`, from raw export lines parsed by position."""
    return _counts_job(spark, _parsed_lines(spark, folder), "survey_country_counts_raw", out)


def survey_salary_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count, min, max and mean annual salary per country; writes the CSV report."""
    return _stats_job(spark, _responses(spark, folder), "survey_salary_stats", out)


def survey_salary_stats_raw(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """As :func:`survey_salary_stats`, from raw export lines parsed by position."""
    return _stats_job(spark, _parsed_lines(spark, folder), "survey_salary_stats_raw", out)


def survey_country_report(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents, salaried respondents and salary statistics per country."""
    return survey.country_report(_responses(spark, folder))


def survey_wave_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Usable responses and median annual salary per country in the survey table and in the raw export."""
    return survey.wave_comparison(_responses(spark, folder), _parsed_lines(spark, folder))


def survey_country_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten languages that most respondents of each country name."""
    return survey.country_languages(_responses(spark, folder))


def survey_question_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The codebook of the raw export: answers per question, and the ten most common ones."""
    fields = lines_src.answered_fields(read_table(spark, folder, "survey_lines"))
    return survey.question_profile(fields, read_table(spark, folder, "survey_questions"))


def survey_salary_estimates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every respondent's annual salary and what their other answers let expect."""
    return salary_model.estimates(_responses(spark, folder), run_folder(spark, "survey_salary_estimates", out))


def survey_usable_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Rows past the sentinel filter with cleaned country and parsed amount."""
    return survey.usable_salaries(_responses(spark, folder))


def survey_annual_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable salary annualized from its pay period."""
    return survey.annual_salaries(_responses(spark, folder))


def survey_salary_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Usable rows that give no annual salary, with the reason; written to a quarantine table."""
    target = run_folder(spark, "survey_salary_rejects", out)
    return materialize(survey.salary_rejects(_responses(spark, folder)), sub(target, "quarantine"))


def survey_country_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Stored country spellings, what each cleans to, and how many merge."""
    return survey.country_variants(_responses(spark, folder))


def _balance_job(spark: SparkSession, rows: DataFrame, job: str, out: str | None) -> DataFrame:
    folder = run_folder(spark, job, out)
    kept = rows.where(~survey.is_sentinel(F.col("salary")))
    profile = materialize(layout.two_layout_profile(kept, "country", 2), sub(folder, "profile"))
    # The keyed count the layouts are compared on, run on each of them.
    write_table(layout.keyed_counts_by_layout(kept, "country", 2), sub(folder, "keyed_counts"))
    write_csv(layout.partition_report_lines(profile), sub(folder, "report"), single_file=True)
    return profile


def survey_partition_balance(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Two-partition balance of usable survey rows: as read, and hashed on the stored country."""
    return _balance_job(spark, _responses(spark, folder), "survey_partition_balance", out)


def survey_partition_balance_raw(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Two-partition balance of usable raw lines: as read, and hashed on the country field."""
    return _balance_job(spark, _parsed_lines(spark, folder), "survey_partition_balance_raw", out)


def survey_input_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """partition_id, n_rows, share, ratio_to_mean per input partition of the usable rows.

    No shuffle happens before the count, so the ids are the input splits; a
    ratio far above 1 marks a split that will straggle.
    """
    rows = _responses(spark, folder).where(~survey.is_sentinel(F.col("salary")))
    n = rows.rdd.getNumPartitions()
    sizes = layout.input_partition_sizes(rows, n)
    # One row per input partition: the global window is over a handful of rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return sizes.select(
        "partition_id",
        "n_rows",
        F.try_divide(F.col("n_rows"), total).alias("share"),
        F.try_divide(F.col("n_rows") * F.lit(n), total).alias("ratio_to_mean"),
    )


def survey_lines_parse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Data lines as (file_name, line_no, country, salary, salary_type); rejects quarantined.

    One pass classifies every line and writes parsed lines and rejected lines
    to their own folders of one table (partitioned by outcome).
    """
    target = run_folder(spark, "survey_lines_parse", out)
    classified = lines_src.classify_lines(read_table(spark, folder, "survey_lines"))
    rejected_line = F.when(F.col("outcome") != lines_src.PARSED, F.col("line")).alias("line")
    rows = classified.where(F.col("outcome") != lines_src.HEADER).select(
        "file_name", "line_no", "country", "salary", "salary_type", rejected_line, "outcome"
    )
    rows.write.mode("overwrite").partitionBy("outcome").parquet(sub(target, "lines"))
    stored = spark.read.schema(rows.schema).parquet(sub(target, "lines"))
    return stored.where(F.col("outcome") == lines_src.PARSED).select(
        "file_name", "line_no", "country", "salary", "salary_type"
    )


def survey_lines_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw lines that cannot be parsed, with the reason; written to a quarantine table."""
    target = run_folder(spark, "survey_lines_rejects", out)
    rejects = lines_src.rejected_lines(read_table(spark, folder, "survey_lines"))
    return materialize(rejects, sub(target, "quarantine"))


def survey_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, header copies, whether line 1 is the header, and whether
    the column list puts Country, Salary and SalaryType where the parser reads them.

    The expected header comes from ``survey_questions``, the export's fixed column
    list (one row per column), so fetching it as a single string is bounded.
    Raises ``ValueError`` when the three report columns are not at their positions.
    """
    questions = read_table(spark, folder, "survey_questions")

    def name_at(position: int) -> F.Column:
        return F.max(F.when(F.col("position") == position, F.col("column_name")))

    ordered = F.array_sort(F.collect_list(F.struct("position", "column_name")))
    fields_ok = F.lit(True)
    for position, name in lines_src.HEADER_NAMES.items():
        fields_ok = fields_ok & F.coalesce(name_at(position) == name, F.lit(False))
    row = questions.agg(
        F.array_join(F.transform(ordered, lambda q: q["column_name"]), ",").alias("header"),
        fields_ok.alias("fields_ok"),
    ).first()
    if not row["fields_ok"]:
        raise ValueError("survey_questions does not put Country, Salary and SalaryType at fields 3, 52 and 53")
    lines = read_table(spark, folder, "survey_lines")
    is_header = F.regexp_replace(F.col("line"), r"\r\z", "") == F.lit(row["header"] or "")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_header, 1)).alias("n_header_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, is_header)), F.lit(False)).alias("header_first"),
        F.lit(True).alias("fields_ok"),
    )


def merge_survey_responses(spark: SparkSession, incoming: DataFrame, table_path: str) -> DataFrame:
    """Merge survey answers into the table at ``table_path`` keyed by respondent; returns the table."""
    merge.merge_new_keys(spark, table_path, incoming, "respondent")
    return spark.read.parquet(table_path)


def survey_responses_merge(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per respondent with all columns as stored, after merging the survey table
    into a keyed table (a rerun appends nothing)."""
    target = sub(run_folder(spark, "survey_responses_merge", out), "responses")
    return merge_survey_responses(spark, _responses(spark, folder), target)


def survey_layout_keyed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """layout, partition_id, country, n: the per-country count of usable rows as the
    input layout (input partitions merged into two) and the country-hashed layout of
    two partitions each compute it.

    The counts are keyed by the country as stored. Per country both layouts give
    the same total; they differ in which partitions do the counting.
    """
    kept = _responses(spark, folder).where(~survey.is_sentinel(F.col("salary")))
    return layout.keyed_counts_by_layout(kept.where(F.col("country").isNotNull()), "country", 2)


def run_survey_reports(spark: SparkSession, export_path: str, out: str, by_position: bool = False) -> dict:
    """Every survey report from one export, written under ``out``.

    ``export_path`` holds the export as CSV files (a path ending in ``.csv``) or
    as a Parquet table; ``by_position`` reads raw lines and takes country,
    salary and pay period from fields 3, 52 and 53, otherwise columns are
    matched by name. Writes ``counts`` (Total line first), ``stats`` and
    ``partitions`` reports plus the quarantined rows, and returns the tables.
    """
    if by_position:
        lines = read_path(spark, export_path, "survey_lines")
        write_table(lines_src.rejected_lines(lines), sub(out, "quarantine_lines"))
        rows = lines_src.parse_lines(lines)
    else:
        rows = read_path(spark, export_path, "survey_responses")
        write_table(survey.salary_rejects(rows), sub(out, "quarantine_salaries"))
    counts = _counts_job(spark, rows, "survey_counts", sub(out, "counts"))
    stats = _stats_job(spark, rows, "survey_stats", sub(out, "stats"))
    profile = _balance_job(spark, rows, "survey_partitions", sub(out, "partitions"))
    return {"counts": counts, "stats": stats, "partitions": profile}


def survey_layout_keyed_counts_raw(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`survey_layout_keyed_counts`, for raw export lines parsed by position
    (keyed by the country field as split)."""
    kept = _parsed_lines(spark, folder).where(~survey.is_sentinel(F.col("salary")))
    return layout.keyed_counts_by_layout(kept, "country", 2)

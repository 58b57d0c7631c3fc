"""Explicit schemas for the raw tables and a typed reader.

Every job reads its inputs through :func:`read_table`, so no schema is ever
inferred: text columns stay text until a rule in ``starcast.functions`` parses
them, and a file with an unexpected layout fails at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

REVIEW_TRAIN = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("business_id", _S),
        T.StructField("stars", _S),
        T.StructField("review_ts", T.TimestampType()),
    ]
)

REVIEW_TEST = T.StructType(
    [
        T.StructField("user_id", _S),
        T.StructField("business_id", _S),
        T.StructField("stars", _S),
    ]
)

SURVEY_RESPONSE_COLUMNS = [
    "respondent",
    "hobby",
    "open_source",
    "country",
    "student",
    "employment",
    "education",
    "major",
    "org_size",
    "dev_roles",
    "years_coding",
    "years_coding_pro",
    "job_satisfaction",
    "career_satisfaction",
    "languages",
    "currency",
    "salary",
    "salary_type",
    "currency_symbol",
]

SURVEY_RESPONSES = T.StructType(
    [T.StructField("respondent", T.LongType())]
    + [T.StructField(name, _S) for name in SURVEY_RESPONSE_COLUMNS[1:]]
)

# Text files line by line: survey exports and rating exports.
TEXT_LINES = T.StructType(
    [
        T.StructField("file_name", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", _S),
    ]
)

SURVEY_QUESTIONS = T.StructType(
    [
        T.StructField("column_name", _S),
        T.StructField("position", T.IntegerType()),
        T.StructField("question_text", _S),
    ]
)

SCHEMAS = {
    "review_train": REVIEW_TRAIN,
    "review_test": REVIEW_TEST,
    "survey_responses": SURVEY_RESPONSES,
    "review_lines": TEXT_LINES,
    "survey_lines": TEXT_LINES,
    "survey_questions": SURVEY_QUESTIONS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its fixed schema."""
    return read_parquet(spark, table_path(folder, name), name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder holding table ``name`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)

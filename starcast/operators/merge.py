"""Insert-if-absent merge into a Parquet table keyed by a column.

The table only ever grows by appending rows whose key it does not hold yet:
incoming rows are reduced to one per key, anti-joined with the keys already
stored, and appended. Merging the same input again, or any subset of it,
appends nothing, so reruns and retries leave the table unchanged. This fits
sources whose rows with the same key are identical copies (a resubmitted
answer). The anti-join reads only the key column of the stored table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def merge_new_keys(spark: SparkSession, table_path: str, incoming: DataFrame, key: str) -> None:
    """Append the rows of ``incoming`` whose ``key`` the table does not hold yet."""
    one_per_key = incoming.dropDuplicates([key])
    stored = read_or_none(spark, table_path)
    fresh = one_per_key if stored is None else one_per_key.join(stored.select(key), key, "left_anti")
    fresh.select(*incoming.columns).write.mode("append").parquet(table_path)

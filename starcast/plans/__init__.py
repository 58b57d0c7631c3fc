"""Whole jobs.

Query functions take ``(spark, folder)`` where ``folder`` holds the raw tables
as ``<name>.parquet`` and return a DataFrame. Jobs that must also write (reports,
quarantines, prediction files, merged tables) write under a fresh folder in the
shared checkpoint root (``spark.checkpoint.dir``) and return what they wrote.

``sql/`` holds, per query, an independent SQL statement of the same result over
the raw tables (DuckDB dialect); the test-suite compares the two.
"""

from __future__ import annotations

from importlib import resources


# Jobs whose final table equals another job's result, and so share its statement.
SAME_RESULT_AS = {
}


def query_sql(name: str) -> str:
    """The SQL statement of query ``name`` from ``sql/<name>.sql``."""
    name = SAME_RESULT_AS.get(name, name)
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def sql_names() -> list[str]:
    """Names of the queries that have a SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    own = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(own + list(SAME_RESULT_AS))

"""Hot keys and salted joins.

A key that holds a large share of the rows would put all of its rows, and for
a self-join the square of them, into one task. These helpers find such keys
with a bounded result and spread their work over several tasks without
changing the answer.

Bounds: a key is hot when it holds more than ``fraction`` of all rows, so at
most ``1 / fraction`` keys can be hot. That list is what gets broadcast; its
size never grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_FRACTION = 0.002  # at most 500 hot keys


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame (a global aggregate) to every row of ``df``.

    Each column becomes a scalar subquery; Spark merges subqueries over the same
    aggregate and runs it once, then reads the value in every task.
    """
    out = df
    for name in one_row.columns:
        out = out.withColumn(name, one_row.select(name).scalar())
    return out


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(
    df: DataFrame,
    key: str | list[str],
    fraction: float = DEFAULT_HOT_FRACTION,
    rows_per_split: int | None = None,
) -> DataFrame:
    """The key column(s), ``n_rows``, ``n_splits`` for keys holding more than ``fraction`` of the rows."""
    per_key = df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("n_rows"))
    return hot_from_counts(per_key, key, "n_rows", fraction, rows_per_split)


def hot_from_counts(
    per_key: DataFrame,
    key: str | list[str],
    count_col: str,
    fraction: float = DEFAULT_HOT_FRACTION,
    rows_per_split: int | None = None,
) -> DataFrame:
    """Hot keys from an existing per-key count (one row per key).

    ``n_splits`` is how many tasks the key's rows are spread over: by default
    enough that each split holds about ``fraction`` of all rows.
    """
    total = per_key.agg(F.sum(count_col).alias("_total"))
    with_total = attach_scalars(per_key, total)
    threshold = F.col("_total") * F.lit(fraction)
    split_size = F.lit(float(rows_per_split)) if rows_per_split else F.greatest(threshold, F.lit(1.0))
    return with_total.where(F.col(count_col) > threshold).select(
        *_keys(key),
        F.col(count_col).alias("n_rows"),
        F.ceil(F.col(count_col) / split_size).cast("int").alias("n_splits"),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str | list[str],
    hot: DataFrame,
    how: str = "inner",
    spread_by: list[str] | None = None,
) -> DataFrame:
    """Join ``left`` and ``right`` on ``key``, spreading hot keys over several tasks.

    Rows of a hot key on the left get a salt in ``[0, n_splits)`` from a hash
    of ``spread_by`` (default: all left columns; pass ``[]`` to spread identical
    rows by their position instead); the right rows of that key are copied once
    per salt. Every left row still meets every right row of its key exactly
    once, whatever salt it gets, so the result equals the plain join. Cold keys
    get salt 0 and are not copied. ``hot`` (from :func:`hot_keys`) is bounded,
    so it is broadcast.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    keys = _keys(key)
    splits = F.broadcast(hot.select(*keys, F.col("n_splits").alias("__splits")))
    spread = left.columns if spread_by is None else spread_by
    position = F.xxhash64(*spread) if spread else F.xxhash64(F.monotonically_increasing_id())
    salted_left = (
        left.join(splits, keys, "left")
        .withColumn("__n", F.coalesce(F.col("__splits"), F.lit(1)))
        .withColumn("__salt", F.pmod(position, F.col("__n")).cast("int"))
        .drop("__splits", "__n")
    )
    salted_right = (
        right.join(splits, keys, "left")
        .withColumn("__salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__splits"), F.lit(1)) - 1)))
        .drop("__splits")
    )
    return salted_left.join(salted_right, [*keys, "__salt"], how).drop("__salt")

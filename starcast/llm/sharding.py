"""Deal rows to shards in a shuffled order that can be computed again.

Rows are numbered in the order of their ids, and a Feistel permutation sends each number to a
place in the shuffled order. Places go round the shards, so shard sizes differ by one row at
most. Shard and slot follow from the row number, the number of rows and the seed alone:
:func:`place` computes where a row went, and :func:`row_at` which row a slot holds, without a
table of either.

The permutation works on a grid that is barely larger than the number of rows. A place beyond
the last row is permuted again until it is a row's: this walk along a cycle keeps the mapping
one to one.

Defined cases: a null text has no bytes; rows without an id come first; repeated rows each get
a slot of their own; a column ``row``, ``shard`` or ``slot`` of the input gives way.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.numbering import numbered
from starcast.session import job_folder

ROUNDS = 4
# Fewer than one place in sqrt(n) lies beyond the last row, so a walk this long has no chance
# of happening; should one ever be needed, the job stops instead of giving two rows one place.
LONGEST_WALK = 16


def grid(n: int) -> tuple[int, int]:
    """Sides of the smallest near-square grid with at least ``n`` cells."""
    width = max(1, isqrt(max(n, 1) - 1) + 1)
    return max(1, -(-n // width)), width


def permuted(x: Column, n: int, seed: int, back: bool = False) -> Column:
    """One pass of the permutation of a grid's cells, or its inverse."""
    height, width = grid(n)
    halves = [F.floor(x / width), x % width]  # row and column of the cell
    for step in reversed(range(ROUNDS)) if back else range(ROUNDS):
        side, size = step % 2, (height, width)[step % 2]
        moved = F.pmod(F.xxhash64(halves[1 - side], F.lit(step), F.lit(seed)), F.lit(size))
        halves[side] = F.pmod(halves[side] - moved if back else halves[side] + moved, F.lit(size))
    return halves[0] * width + halves[1]


def walked(x: Column, n: int, seed: int, back: bool = False) -> Column:
    steps = F.sequence(F.lit(1), F.lit(LONGEST_WALK))
    found = F.aggregate(steps, permuted(x, n, seed, back), lambda at, _: F.when(at < n, at).otherwise(permuted(at, n, seed, back)))
    return F.when(found < n, found).otherwise(F.raise_error(F.lit("a row found no place")).cast("bigint"))


def place(row: Column, n: int, n_shards: int, seed: int = 0) -> tuple[Column, Column]:
    """Shard and slot of row number ``row`` among ``n`` rows."""
    at = walked(row, n, seed)
    return (at % n_shards).cast("int"), F.floor(at / n_shards)


def row_at(shard: Column, slot: Column, n: int, n_shards: int, seed: int = 0) -> Column:
    """The number of the row in a slot: the inverse of :func:`place`."""
    return walked(slot * n_shards + shard, n, seed, back=True)


def deal(rows: DataFrame, order: list[str], n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with their number ``row`` in the order of the columns ``order``, ``shard`` and ``slot``."""
    placed = numbered(rows.drop("row", "shard", "slot"), order, job_folder(rows.sparkSession, "sharding"))
    shard, slot = place(F.col("row"), placed.count(), n_shards, seed)
    return placed.withColumn("shard", shard).withColumn("slot", slot)

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.plans.common import materialize, sub


def both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def star(links: DataFrame, folder: str, large: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node under its smallest neighbour."""
    directed = materialize(both_ways(links) if large else links, sub(folder, "directed"))
    least = materialize(directed.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), sub(folder, "least"))
    hung = directed.join(least, "a")
    if large:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = hung.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b"))
        )
    return materialize(moved.where("a <> b").distinct(), sub(folder, "moved"))


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every linked node.

    ``links`` has a row (``a``, ``b``) per link. Alternates between hanging larger and
    smaller neighbours under the smallest one, which takes a number of rounds that grows
    with the logarithm of the graph's size. Each round is written under ``folder``, so a
    lost executor costs one round at most.
    """
    current = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        sub(folder, "links"),
    )
    seen, step = (0, None), 0  # the state without links
    state = F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    while (now := tuple(current.agg(*state).first())) != seen:
        seen = now
        for large in (True, False):
            current, step = star(current, sub(folder, f"step_{step}"), large), step + 1
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

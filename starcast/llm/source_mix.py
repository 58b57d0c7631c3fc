"""Mix documents of several sources to target weights.

Every source gets a target number of words: its share by weight of all words, at most
``max_repeats`` times its own size, with the excess shared out again among the others. A
document is then wanted ``target / size`` times on average. The whole part of that number
is taken outright; the fraction is a copy probability, settled by pivotal rounding: two
documents meet, and one hands words to the other at random until the copy probability of
one of them is 0 or 1. Blocks of documents settle in parallel and each leaves
at most one open fraction; these meet in the next level of a tree until none is left.
The words taken from a source thus miss its target by less than one document, and since every
draw is seeded by the block, reruns give the same mix.

Defined cases: a null source is a source of its own, ordered last; documents without words
have size 0 and take no words; rows with the same ``doc_id`` in :func:`mixed_documents` are
taken equally often; an empty table gives an empty mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.texts import WORD
from starcast.plans.common import materialize, sub
from starcast.session import job_folder

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_ROWS = 20_000
SETTLED = "source string, doc_id long, size long, whole int, chance double, block long"


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of the whole text."""
    return docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source_size``, ``n_docs`` and ``target`` words.

    Sources fill up in proportion to their weights until they reach their ceiling. The
    common level is the largest one found when the sources that fill first are set aside
    one after the other.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = per_source.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    ).withColumn("ceiling", F.col("source_size") * float(max_repeats))
    by_fill = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("ceiling").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighed.withColumn("level", (F.sum("source_size").over(everything) - full_before) / weight_left)
        .withColumn("target", F.least("ceiling", F.max("level").over(everything) * F.col("weight")))
        .select("source", "source_size", "n_docs", "target")
    )


def settle(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Pivotal rounding of copy probabilities, in order; all but at most one end as 0 or 1.

    Two open documents trade words, not probability, so their expected number of words
    stays the same. Both directions are drawn such that each document's expected number of
    copies stays the same too. The last level also rounds the one that is left.
    """
    out, draws = chances.tolist(), rng.random(len(chances)).tolist()
    held = -1  # the open document
    for i, size in enumerate(sizes.tolist()):
        if not 0.0 < out[i] < 1.0:
            continue
        if size == 0:
            out[i] = float(draws[i] < out[i])
            continue
        if held < 0:
            held = i
            continue
        a, b, held_size = out[held], out[i], sizes[held]
        more = min((1.0 - a) * held_size, b * size)  # words the open one can take
        less = min(a * held_size, (1.0 - b) * size)  # words it can give
        words = more if draws[i] * (more + less) < less else -less
        out[held], out[i] = a + words / held_size, b - words / size
        for k in (held, i):
            if min(out[k], 1.0 - out[k]) < 1e-9:
                out[k] = float(round(out[k]))
        held = next((k for k in (held, i) if 0.0 < out[k] < 1.0), -1)
    if last and held >= 0:
        out[held] = float(rng.random() < out[held])
    return np.array(out)


def settle_block(level: int, last: bool, seed: int):
    """Settle one block, longest documents first, so that a short one is left open."""

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=False, kind="stable")
        rng = np.random.default_rng([seed, level, int(rows["block"].iloc[0])])
        return rows.assign(chance=settle(rows["chance"].to_numpy(float), rows["size"].to_numpy(float), rng, last))

    return settled


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = 3, seed: int = 7, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every document."""
    folder = job_folder(docs.sparkSession, "source_mix")
    sizes = materialize(document_sizes(docs), sub(folder, "sizes"))
    targets = materialize(source_targets(sizes, weights, max_repeats), sub(folder, "targets"))
    wanted = F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(float(max_repeats))), F.lit(0.0))
    same_source = sizes["source"].eqNullSafe(targets["source"])
    rows = (
        sizes.join(targets, same_source)
        .select(sizes["source"], "doc_id", "size", wanted.alias("wanted"), "n_docs")
        .select(
            "source", "doc_id", "size", F.floor("wanted").cast("int").alias("whole"),
            (F.col("wanted") - F.floor("wanted")).alias("chance"),
            F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / block_rows)).alias("block"),
        )
    )
    blocks = (targets.agg(F.max("n_docs")).first()[0] or 0) // block_rows + 1
    done, level = [], 0
    while True:
        last = blocks == 1
        settled = rows.groupBy("source", "block").applyInPandas(settle_block(level, last, seed), SETTLED)
        settled = materialize(settled, sub(folder, f"level_{level}"))
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(settled.where(~is_open))
        if last:
            break
        rows = settled.where(is_open).withColumn("block", F.floor(F.col("block") / block_rows))
        blocks, level = (blocks - 1) // block_rows + 1, level + 1
    chosen = done[0]
    for more in done[1:]:
        chosen = chosen.union(more)
    return chosen.join(targets, chosen["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("whole") + F.col("chance").cast("int")).alias("copies")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as it was taken, with the columns of ``docs``."""
    copies = mix(docs, **settings).groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    return (
        docs.join(copies.where("__copies > 0"), docs["doc_id"].eqNullSafe(F.col("__id")))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
        .select(docs.columns)
    )

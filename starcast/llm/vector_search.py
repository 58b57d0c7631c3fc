"""Find the vectors with the largest inner products in a sharded small-world index.

Vectors are dealt to shards by a hash of their content. Each shard is a graph of its own,
stored as one row of flat arrays. Queries are packed into blocks; every block is searched in
every shard, and the best of all shards are merged. Products are recomputed in double
precision from the original vectors.

Equal vectors are one node of the graph. Since they tie, only the smallest ids of a node can
be among the nearest ``k``, and one more for the query itself; that many are kept with it.

Defined cases: vectors that are null, all zero, or hold null or non-finite components are
neither indexed nor searched for; vectors only meet others with as many components; a query
never finds its own id; with fewer than ``k`` candidates all are returned; ties go to the
smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.world_graph import Graph, GraphSettings, same_length
from starcast.plans.common import materialize, sub
from starcast.session import job_folder

SHARD_ROWS = 1 << 14
QUERY_ROWS = 1 << 11
INDEX = "shard int, size int, vectors array<float>, ids array<long>, id_ends array<int>, layer_sizes array<int>, neighbours array<int>"
BLOCKS = "block int, query_size int, query_ids array<long>, queries array<float>"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` and ``size`` of the vectors that have a direction."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (
        vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in column.chunks])


def build_shard(k: int, settings: GraphSettings):
    """Turn the vectors of one shard into its row of the index."""

    def built(rows: pa.Table) -> pa.Table:
        size = rows["size"][0].as_py()
        vectors, node = np.unique(flat(rows["vector"]).reshape(-1, size), axis=0, return_inverse=True)
        order = np.random.default_rng(len(vectors)).permutation(len(vectors))
        node = np.argsort(order)[node.ravel()]
        vec_ids = rows["vec_id"].to_numpy()
        by_node = np.lexsort([vec_ids, node])
        graph = Graph(same_length(vectors[order]), settings)
        row = {
            "shard": rows["shard"][0].as_py(),
            "size": size,
            "vectors": vectors[order].ravel(),
            "ids": vec_ids[by_node],
            "id_ends": np.cumsum(np.bincount(node)),
            "layer_sizes": [len(layer) for layer in graph.layers],
            "neighbours": np.concatenate([layer.ravel() for layer in graph.layers]),
        }
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.float32()), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3]
        return pa.table([pa.array([value], kind) for value, kind in zip(row.values(), kinds)], names=list(row))

    return built


def build_index(vectors: DataFrame, folder: str, k: int = 20, settings: GraphSettings = GraphSettings(), shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index every usable vector; returns the stored index, a row per shard."""
    found = usable(vectors)
    n_shards = max(1, -(-found.count() // shard_rows))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id")) <= k + 1
    distinct = found.withColumn("__first", first).where("__first").drop("__first")
    shard = F.pmod(F.xxhash64("vector"), F.lit(n_shards)).cast("int")
    index = distinct.withColumn("shard", shard).groupBy("size", "shard").applyInArrow(build_shard(k, settings), INDEX)
    return materialize(index, sub(folder, "index"))


def pack(rows: pa.Table) -> pa.Table:
    return pa.table(
        [pa.array([rows["block"][0].as_py()], pa.int32()), pa.array([rows["size"][0].as_py()], pa.int32()), pa.array([rows["vec_id"].to_numpy()], pa.list_(pa.int64())),
         pa.array([flat(rows["vector"])], pa.list_(pa.float32()))],
        names=["block", "query_size", "query_ids", "queries"],
    )


def search_shards(k: int, settings: GraphSettings):
    """Search blocks of queries in the shards they are paired with."""

    def nearest(row: dict) -> pa.RecordBatch:
        size = row["size"].as_py()
        values = {name: value.values.to_numpy() for name, value in row.items() if name not in ("size", "query_size")}
        vectors, queries = values["vectors"].reshape(-1, size), values["queries"].reshape(-1, size)
        cuts = np.cumsum(values["layer_sizes"])[:-1]
        layers = np.split(values["neighbours"].reshape(-1, settings.neighbours), cuts)
        found = Graph(same_length(vectors), settings, layers).search(queries, k + 1)
        query, place = np.nonzero(found >= 0)
        node = found[query, place]
        scores = np.einsum("ij,ij->i", vectors[node].astype(np.float64), queries[query].astype(np.float64))
        ends = np.append(0, values["id_ends"])
        copies = np.diff(ends)[node]
        offset = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        query, scores = np.repeat(query, copies), np.repeat(scores, copies)
        ids, query_ids = values["ids"][np.repeat(ends[node], copies) + offset], values["query_ids"][query]
        order = np.lexsort([ids, -scores, query])
        order = order[ids[order] != query_ids[order]]
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < k]
        return pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (query_ids, ids, scores)], ["query_id", "vec_id", "score"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield nearest({name: batch[name][i] for name in batch.schema.names})

    return searched


def meetings(index: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every shard beside every block of queries of its vector size, each pair a key of its own.

    The number of tasks is set, since merging small ones would put long searches one after the other.
    Neither side is broadcast: the stored queries are small, but not their copies for every shard.
    """
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards, numbers = (rows.groupBy().agg(F.collect_set(name)).scalar() for rows, name in ((index, "shard"), (blocks, "block")))
    left = index.withColumn("block", F.explode(numbers)).repartition(tasks, "shard", "block")
    right = blocks.withColumn("shard", F.explode(shards)).repartition(tasks, "shard", "block")
    return left.join(right.hint("merge"), ["shard", "block"]).where("size = query_size").drop("shard", "block")


def search(
    vectors: DataFrame, is_query: Column, k: int = 20, settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` nearest of each query row.

    Every row of ``vectors`` (``vec_id``, ``embedding``) is a candidate.
    """
    folder = job_folder(vectors.sparkSession, "vector_search")
    index = build_index(vectors, folder, k, settings, shard_rows)
    queries = usable(vectors.where(is_query))
    n_blocks = max(1, -(-queries.count() // query_rows))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    blocks = materialize(queries.withColumn("block", block).groupBy("size", "block").applyInArrow(pack, BLOCKS), sub(folder, "queries"))
    found = meetings(index, blocks).mapInArrow(search_shards(k, settings), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

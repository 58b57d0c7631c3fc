"""A tree of hashes over a table, and a proof for every row that it belongs to the table.

Each row is a leaf. The leaves of a source, in order of their ids, are hashed in runs of
sixteen, the results again, until one hash is left; the hashes of all sources, in order of
their names, are joined to one root likewise. A row's proof holds its siblings in each run on
the way to the root.

Proofs are made for many leaves at once. Leaves lie in blocks of neighbours. A block first
works out which nodes it cannot compute from its own leaves, as the smallest union over all of
its proofs, and fetches each of them once. It then computes all inner nodes that its leaves
share, and reads every single proof off them.

Defined cases: a null field is written as ``-`` and so differs from an empty one; a source or a
table of one row has no siblings, and its proof is the hash of nothing; rows that repeat an id
are leaves of their own, in order of their hashes; null sources and ids come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.numbering import numbered
from starcast.operators.skew import attach_scalars
from starcast.plans.common import materialize, sub
from starcast.session import job_folder

RUN = 16
BLOCK_LEAVES = 1 << 12
TOP = -1  # the tree over the sources, whose leaves are the roots of their trees
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = "block long, tree long, level int, at long"


def leaf_hash(**changed: Column) -> Column:
    """The hash of a row's fields, each with its length; ``changed`` replaces fields."""

    def written(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, FIELDS)), 256)


def parents(nodes: DataFrame) -> DataFrame:
    """The level above ``nodes`` (tree, size, at, digest): one hash per run."""
    run = F.array_sort(F.collect_list(F.struct("at", "digest")))
    joined = F.array_join(F.transform(run, lambda x: x["digest"]), "")
    above = nodes.where("size > 1").groupBy("tree", F.floor(F.col("at") / RUN).alias("up"), F.ceil(F.col("size") / RUN).alias("above"))
    return above.agg(F.sha2(joined, 256).alias("digest")).select("tree", F.col("above").alias("size"), F.col("up").alias("at"), "digest")


def grow(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """All nodes (tree, level, at, digest) over ``leaves`` (tree, size, at, digest), and the trees' roots (tree, digest)."""
    columns = "tree", "size", "at", "digest"
    level, nodes, roots = materialize(leaves.select(*columns), sub(folder, "level_0")), None, None
    for height in range(64):
        own, done = level.select("tree", F.lit(height).alias("level"), "at", "digest"), level.where("size = 1").select("tree", "digest")
        nodes, roots = (own, done) if nodes is None else (nodes.union(own), roots.union(done))
        if level.where("size > 1").isEmpty():
            break
        level = materialize(parents(level), sub(folder, f"level_{height + 1}"))
    return nodes, roots


class Paths:
    """The way to the root for the leaves of one block."""

    def __init__(self, rows: pa.Table):
        self.tree, self.at, self.size, self.n_trees = (rows[name].to_numpy() for name in ("tree", "at", "size", "n_trees"))

    def levels(self) -> Iterator[tuple[int, int, np.ndarray, int]]:
        """Tree, level, the block's places there and the level's size, from the leaves up."""
        trees, first = np.unique(self.tree, return_index=True)
        for tree, size in [*zip(trees.tolist(), self.size[first].tolist()), (TOP, int(self.n_trees[0]))]:
            places, level = np.unique(self.at[self.tree == tree]) if tree != TOP else trees, 0
            while True:
                yield tree, level, places, size
                if size == 1:
                    break
                places, size, level = np.unique(places // RUN), -(-size // RUN), level + 1


def missing(rows: pa.Table) -> pa.Table:
    """The nodes that the proofs of a block need and its own leaves don't give."""
    found = []
    for tree, level, places, size in Paths(rows).levels():
        if size > 1:
            needed = (np.unique(places // RUN)[:, None] * RUN + np.arange(RUN)).ravel()
            found += [(tree, level, at) for at in np.setdiff1d(needed[needed < size], places).tolist()]
    trees, levels, places = zip(*found) if found else ((), (), ())
    block = pa.array([rows["block"][0].as_py()] * len(found), pa.int64())
    return pa.table([block, pa.array(trees, pa.int64()), pa.array(levels, pa.int32()), pa.array(places, pa.int64())], names=["block", "tree", "level", "at"])


def hashed(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def expand(rows: pa.Table, fetched: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, and the root that it gives with the digest on offer."""
    paths, nodes = Paths(rows), {}
    for tree, level, at, digest in zip(*(fetched[name].to_pylist() for name in ("tree", "level", "at", "digest"))):
        nodes[tree, level, at] = digest
    for tree, at, digest in zip(paths.tree.tolist(), paths.at.tolist(), rows["digest"].to_pylist()):
        nodes[tree, 0, at] = digest
    sizes, runs = {}, {}
    for tree, level, places, size in paths.levels():
        sizes.setdefault(tree, []).append(size)
        if size == 1:
            if tree != TOP:
                nodes[TOP, 0, tree] = nodes[tree, level, 0]
            continue
        for up in np.unique(places // RUN).tolist():
            run = [nodes[tree, level, i] for i in range(up * RUN, min(size, (up + 1) * RUN))]
            runs[tree, level, up], nodes[tree, level + 1, up] = run, hashed(run)

    out = []
    for tree, at, offered in zip(paths.tree.tolist(), paths.at.tolist(), rows["offered"].to_pylist()):
        siblings, digest = [], offered
        for part, place in ((tree, at), (TOP, tree)):
            for level in range(len(sizes[part]) - 1):
                run, own = runs[part, level, place // RUN], place % RUN
                before, after = run[:own], run[own + 1 :]
                siblings += before + after
                digest, place = hashed([*before, digest, *after]), place // RUN
        out.append((nodes[TOP, 0, tree], hashed(siblings), digest))
    proofs = {name: pa.array(values, pa.string()) for name, values in zip(("subroot", "proof_sha256", "folded_root"), zip(*out))}
    return pa.table({"doc_id": rows["doc_id"], "leaf": rows["digest"]} | proofs)


def prove(docs: DataFrame, offered: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified`` of every row.

    ``offered`` is the hash of the row as somebody presents it (see :func:`leaf_hash`). It is
    verified when its way up, with the row's own siblings, ends at the root of the table.
    """
    folder = job_folder(docs.sparkSession, "manifest")
    rows = docs.select("doc_id", "source", leaf_hash().alias("digest"), offered.alias("offered"))
    placed = numbered(rows, ["source", "doc_id", "digest"], sub(folder, "rows"))
    per_source = placed.groupBy("source").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = numbered(per_source, ["source"], sub(folder, "sources"), into="tree").withColumnRenamed("source", "name")
    with_count = attach_scalars(sources, sources.agg(F.count(F.lit(1)).alias("n_trees")))
    leaves = materialize(
        placed.join(with_count, placed["source"].eqNullSafe(F.col("name"))).select(
            "doc_id", "tree", "size", (F.col("row") - F.col("first")).alias("at"), "digest", "offered", "n_trees",
            F.floor(F.col("row") / BLOCK_LEAVES).alias("block"),
        ),
        sub(folder, "leaves"),
    )
    nodes, subroots = grow(leaves, sub(folder, "sources_tree"))
    tops = subroots.join(with_count.select("tree", "n_trees"), "tree").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("n_trees").alias("size"), F.col("tree").alias("at"), "digest"
    )
    top_nodes, root = grow(tops, sub(folder, "top_tree"))
    needed = leaves.groupBy("block").applyInArrow(missing, NODE)
    fetched = needed.join(nodes.union(top_nodes), ["tree", "level", "at"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    proofs = leaves.groupBy("block").cogroup(fetched.groupBy("block")).applyInArrow(
        expand, f"doc_id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    rooted = attach_scalars(proofs, root.select(F.col("digest").alias("root")))
    return rooted.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

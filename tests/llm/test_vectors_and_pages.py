"""The vector index against a full search, and web archives against the pages they hold."""

from __future__ import annotations

import os
from base64 import b32encode
from hashlib import sha1

import numpy as np
from pyspark.sql import functions as F

from starcast.llm import vector_search, warc_archive
from starcast.plans.common import materialize
from starcast.session import job_folder


def test_search_finds_the_nearest(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    # Vectors that take no part: null, zero, and with null or non-finite components.
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [None] + [1.0] * 15), (5060, [float("nan")] * 16), (5080, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    found = vector_search.search(table, F.col("vec_id") % 20 == 0, k=10)
    by_query: dict[int, list] = {}
    for row in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(by_query) == set(range(0, 3000, 20))
    exact, hits = vectors.astype(float), 0
    for query, near in by_query.items():
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort([np.arange(3000), -np.round(scores, 9)])[:10]
        hits += len(set(best) & {i for i, _ in near})
        assert all(abs(score - scores[i]) < 1e-9 for i, score in near) and query not in dict(near)
    assert hits >= 0.9 * 10 * len(by_query)
    assert vector_search.search(table.limit(0), F.lit(True)).count() == 0


def test_few_vectors_return_all_others(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0]) for i in range(4)], "vec_id long, embedding array<float>")
    rows = vector_search.search(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(row.rank, row.vec_id, row.score) for row in rows] == [(1, 3, 5.0), (2, 2, 4.0), (3, 1, 3.0)]


def test_copies_of_the_queries_are_not_broadcast(spark):
    index = spark.createDataFrame([(0, 2, [1.0, 2.0]), (1, 2, [3.0, 4.0])], "shard int, size int, vectors array<float>")
    blocks = spark.createDataFrame([(0, 2, [5.0, 6.0])], "block int, query_size int, queries array<float>")
    folder = job_folder(spark, "test_meetings")
    stored = [materialize(table, os.path.join(folder, name)) for name, table in (("index", index), ("queries", blocks))]
    met = vector_search.meetings(*stored)
    assert met.count() == 2
    assert "BroadcastHashJoin" not in met._jdf.queryExecution().executedPlan().toString()


def archived(spark, pages, **settings):
    folder = job_folder(spark, "test_archives")
    manifest = materialize(warc_archive.write_archives(pages, folder, **settings), os.path.join(folder, "manifest"))
    return manifest, warc_archive.read_archives(manifest)


def test_archives_hold_every_page(spark):
    html = [f"<html><p>page {i % 70} " + "text " * (i % 50) + "é</p></html>" for i in range(300)] + [None, "", None]
    rows = [(i, f"http://a.example/{i}?q=ä b\r\nX: 1" if i % 9 else None, page, "x") for i, page in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    manifest, read = archived(spark, warc_archive.with_revisits(pages))
    assert manifest.agg(F.sum("n_records")).first()[0] == len(rows)
    last = {page or "": i for i, page in enumerate(html)}
    found = {row.page_id: row for row in read.collect()}
    assert len(found) == len(rows)
    for i, page in enumerate(html):
        payload, row = (page or "").encode(), found[i]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), b32encode(sha1(payload).digest()).decode())
        first = last[page or ""]
        assert (row.record_type, row.refers_to) == (("response", None) if first == i else ("revisit", first))


def test_no_pages_give_no_archive(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    manifest, read = archived(spark, warc_archive.with_revisits(pages))
    assert manifest.count() == read.count() == 0


def test_many_shards_and_query_blocks_are_merged_and_spread_over_tasks(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(2400, 16)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = vector_search.search(frame, F.col("vec_id") % 5 == 0, k=10, shard_rows=500, query_rows=100)
    scores = vectors.astype(np.float64) @ vectors.T.astype(np.float64)
    np.fill_diagonal(scores, -np.inf)
    hits = sum(r.vec_id in np.argsort(-scores[r.query_id])[:10] for r in found.collect())
    assert hits >= 0.9 * 10 * 480
    index = spark.range(5).selectExpr("int(id) shard", "16 size")
    pairs = vector_search.meetings(index, spark.range(5).selectExpr("int(id) block", "16 query_size"))
    tasks = pairs.select(F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 25 and len({r.task for r in tasks}) > 4

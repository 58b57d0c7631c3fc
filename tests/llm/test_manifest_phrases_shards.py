"""Proofs, phrases and shards against direct versions of their rules."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starcast.llm import collocations, manifest, queries, sharding
from tests.conftest import data_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = [None if row[name] is None else str(row[name]) for name in manifest.FIELDS]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str], place: int, siblings: list[str]) -> str:
    """The root over ``nodes``; adds what the proof of one of them needs."""
    while len(nodes) > 1:
        run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
        siblings += run[: place % 16] + run[place % 16 + 1 :]
        nodes, place = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], place // 16
    return nodes[0]


def fold(nodes: list[str], place: int, own: str) -> str:
    while len(nodes) > 1:
        start = place // 16 * 16
        run = nodes[start : start + 16]
        run[place - start] = own
        own = digest("".join(run))
        nodes, place = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], place // 16
    return own


def expected_proofs(rows, offered):
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r))):
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [climb([leaf(r) for r in by_source[name]], 0, []) for name in names]
    out = []
    for i, name in enumerate(names):
        leaves = [leaf(r) for r in by_source[name]]
        for j, row in enumerate(by_source[name]):
            siblings = []
            climb(leaves, j, siblings)
            root = climb(subroots, i, siblings)
            folded = fold(subroots, i, fold(leaves, j, offered(row)))
            out.append((row.doc_id, leaf(row), subroots[i], root, digest("".join(siblings)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17}, {"a": 300, None: 5, "é": 1, "Z": 33}, {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_proofs_follow_the_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 50)  # so blocks hold parts of several sources
    rng, rows = random.Random(2), []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Ab c", "näive Text " + str(rng.random())])
            rows.append((len(rows) * 7 % 1009, text, rng.choice(["en", None]), source, rng.choice([None, 4])))
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = manifest.prove(docs, manifest.leaf_hash(text=F.lower("text"))).collect()

    def offered(row):
        return leaf(row.asDict() | {"text": row.text and row.text.lower()})

    assert sorted(map(tuple, found), key=str) == expected_proofs(docs.collect(), offered)


def test_proofs_with_repeated_rows_and_without_rows(spark):
    rows = [(1, "x", "en", "a", 1)] * 3 + [(None, None, None, None, None)] * 2
    found = manifest.prove(spark.createDataFrame(rows, DOCUMENTS), manifest.leaf_hash()).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    assert manifest.prove(spark.createDataFrame([], DOCUMENTS), manifest.leaf_hash()).count() == 0


def test_changed_documents_fail_their_proof(spark):
    folder = data_dir("sf0.001")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.membership_proofs(spark, folder).collect()
    assert len(found) == len(docs) and len({r.root for r in found}) == 1
    for r in found:
        text = docs[r.doc_id].text or ""
        assert r.verified == (zlib.crc32(str(r.doc_id).encode()) % 5 != 0 or not re.search("[A-Z]", text))


def mined(rows, least, top):
    """Phrases by plain counting."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            if len(p) == 2 and any(100 * b >= 50 * a for q, b in candidates.items() if len(q) == 3 and p in (q[:2], q[1:])):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(4)
    words = ["New", "york", "the", "of", "café", "a\x1cb", "x y", "city"]
    rows = [(None, None), ("en", ""), ("en", " . ,")]
    for _ in range(300):
        text = "".join(rng.choice(words[: rng.choice([3, 8])]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "de", None]), text))
    rows += [("en", "the new york times said")] * 200  # one phrase repeated throughout
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for top in (2000, 7):
        found = collocations.mine_phrases(docs, collocations.Settings(top=top)).collect()
        assert sorted(map(tuple, found)) == mined(rows, 10, top)


def test_phrases_with_split_leading_words(spark, monkeypatch):
    monkeypatch.setattr(collocations, "ROUTE_BYTES", 1000)
    monkeypatch.setattr(collocations, "SAMPLED", 0.5)
    monkeypatch.setattr(collocations, "TOKENS_AT_ONCE", 500)
    rng = random.Random(6)
    rows = [("en", " ".join(rng.choice("abcdefgh") for _ in range(60))) for _ in range(100)]
    found = collocations.mine_phrases(spark.createDataFrame(rows, "lang string, text string")).collect()
    assert sorted(map(tuple, found)) == mined(rows, 10, 2000)


def test_scores_beyond_64_bits_are_exact(spark):
    a, left, right = 3_000_000_019, 3_000_000_021, 3_000_000_033
    (row,) = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(collocations.score()).collect()
    assert row[0] == 10**6 * a * a // (left * right)


def test_no_phrases(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5, 24, 257, 5000])
def test_every_row_gets_one_slot_and_can_be_found_there(spark, n):
    shard, slot = sharding.place(F.col("id"), n, 7, seed=3)
    back = sharding.row_at(F.col("shard"), F.col("slot"), n, 7, seed=3)
    rows = spark.range(n).select("id", shard.alias("shard"), slot.alias("slot")).withColumn("back", back).collect()
    assert all(r.id == r.back for r in rows)
    assert {(r.shard, r.slot) for r in rows} == {(i % 7, i // 7) for i in range(n)}


def test_shards_are_even_shuffled_and_the_same_again(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    one, other = (sorted(sharding.deal(docs.repartition(parts), ["doc_id"], 24).collect()) for parts in (3, 11))
    assert one == other
    sizes = Counter(r["shard"] for r in one)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    # Neighbours in the table are no neighbours in the shards: their distance is that of random places.
    places = [r["shard"] + 24 * r["slot"] for r in one]
    distance = sum(abs(a - b) for a, b in zip(places, places[1:])) / len(places)
    assert math.isclose(distance, len(places) / 3, rel_tol=0.1)


def test_shards_of_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1,)] * 40 + [(None,)] * 9, "doc_id long")
    found = sharding.deal(docs, ["doc_id"], 5).collect()
    assert len({(r["shard"], r["slot"]) for r in found}) == 49
    assert sharding.deal(docs.limit(0), ["doc_id"], 5).count() == 0


def test_shard_sizes_and_checksums(spark):
    folder = data_dir("sf0.001")
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.shuffled_shards(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    assert all(r.law == "rows" and 0 <= r.shard < 24 and r.grown_shard is None for r in found)

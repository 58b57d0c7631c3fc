"""Operators on documents, on small rows made up here and against plain statements of the rules."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.llm import lattice_scores, line_rules, near_duplicates, piece_encoding, private_data, secret_scan, source_mix, text_quality
from starcast.llm.pieces import read_vocabulary

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone carries light over water until morning comes back again with wind from north hills".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) * (rng.random() < 0.3) for _ in range(n)) + "."


# Made-up rows: nulls, empty texts, a very long one, repeated rows, and made-up identifiers.
ODD = [
    (1, prose(1, 60), "en", "a", 0),
    (2, None, None, None, None),
    (3, "", "en", "a", 0),
    (4, " \n\t ", "en", None, 3),
    (5, prose(5, 12_000), "en", "b", 0),
    (6, prose(1, 60), "en", "b", 0),
    (7, "mail x.y@mail.example.com or +1 (743) 555-3824, card 4111-1111-1111-1111\n" + prose(7, 40), "en", "b", 0),
    (7, "mail x.y@mail.example.com or +1 (743) 555-3824, card 4111-1111-1111-1111\n" + prose(7, 40), "en", "b", 0),
    (8, 'é日本 ▁ token = "3f9c0b7d1e5a48c2960d7be4a1c85f20" 10.0.0.1', "fr", "c", 0),
    (9, "word", "en", "c", 4),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS).withColumn("key", F.lit(1)).withColumn("n", F.lit("x")).cache()


@pytest.fixture(scope="module")
def empty(odd):
    return odd.limit(0)


def test_line_rules_count_and_judge(odd, empty):
    rows = line_rules.judge_lines(odd).select("doc_id", "text", "quality.*").collect()
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.base_failed or row.n_words >= 20
    assert {row.doc_id for row in rows if row.kept} == {1, 5, 6, 7}
    assert line_rules.judge_lines(empty).count() == 0


def test_failing_lines_are_removed(spark):
    good = "\n".join(prose(i, 15) for i in range(4))
    rows = [(1, f"Home | News | Sport | Login | More\n{good}\nAll rights reserved.", 1), (2, "Buy!! now!! and!! save!! " * 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    assert [tuple(row) for row in line_rules.clean_documents(docs).collect()] == [(1, good, len(good))]


def test_a_phrase_fails_only_lines_that_it_makes_up(spark):
    article = f"{prose(3, 60)} They read the privacy policy once. {prose(4, 60)}"
    footer = "Read our privacy policy and terms of use"
    docs = spark.createDataFrame([(1, article), (2, f"{article}\n{footer}")], "doc_id long, text string")
    assert {row.doc_id: row.text for row in line_rules.clean_documents(docs).collect()} == {1: article, 2: article}
    # A phrase inside other words is none.
    assert not line_rules.is_boilerplate(b"The talk then came back to topology and its uses", 10, line_rules.LineRules())
    assert line_rules.is_boilerplate(b"Back to top.", 3, line_rules.LineRules())


def test_repeated_words_match_a_direct_count():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice("abc") for _ in range(rng.randrange(40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        inside = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(8)}
        hashes = np.array([ord(word) * 1_000_003 for word in words], np.uint64)
        assert line_rules.repeated_words(hashes, 8) == len(inside)


def test_secrets(odd):
    found = {row.doc_id: row.s for row in odd.select("doc_id", secret_scan.find_secrets("text").alias("s")).collect()}
    start = ODD[8][1].index("token")
    expected = f"assign:{start}:{start + 41},hex:{start + 9}:{start + 41}"
    assert found[8].spans == expected and (found[8].n_assign, found[8].n_hex) == (1, 1)
    assert found[8].base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
    assert found[2].spans == found[1].spans == ""


def test_random_strings_are_secrets_unless_allowed():
    # A made-up credential, a public identifier, an alphabet and an ordinary long name.
    random_key, public = "q7Zk2Lw9Xc4Vb8Nm1Rt6Yp3", "3f9c0b7d-1e5a-48c2-960d-7be4a1c85f20"
    text = f"{random_key} {public} abcdefghijklmnopqrstuvwxyz0123456789 internationalisation_of_names_2024"
    assert secret_scan.scanned(text)[-1] == f"entropy:0:{len(random_key)}"


def test_random_strings_of_every_alphabet_are_found_and_names_are_not():
    # Made-up keys and names.
    rng = random.Random(9)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    kinds = [
        ("0123456789abcdef", 20), (upper + "234567", 32), (upper + digits, 20), (lower + digits, 32), (lower + digits, 20),
        (lower + upper + digits, 20), (lower + upper + digits + "+/", 20), (lower + upper + digits + "_-", 20),
    ]
    for alphabet, size in kinds:
        keys = ["".join(rng.choices(alphabet, k=size)) for _ in range(1000)]
        keys = [key for key in keys if any(map(str.isdigit, key))]
        assert sum(map(secret_scan.looks_random, keys)) >= 0.97 * len(keys), alphabet
    words = "river stone carries light water until morning comes back again wind north hills number report section".split()
    for join in (str.lower, str.upper, str.title):
        for between in ("", "_", "-", "/"):
            names = [between.join(map(join, rng.sample(words, 4))) + str(rng.randrange(2100)) for _ in range(500)]
            assert sum(map(secret_scan.reads_like_words, names)) >= 0.97 * len(names), (join, between)
            assert sum(map(secret_scan.looks_random, names)) <= 0.4 * len(names), (join, between)


def test_window_entropy_equals_a_full_count():
    rng = random.Random(5)
    for _ in range(100):
        run = "".join(rng.choice("abcdef012") for _ in range(rng.randrange(5, 60)))
        full = [
            -sum(n / 5 * math.log2(n / 5) for n in Counter(run[i : i + 5]).values()) for i in range(len(run) - 4)
        ]
        assert math.isclose(secret_scan.window_entropy(run, 5), max(full), abs_tol=1e-9)


def test_private_data(odd, empty):
    found = private_data.find_private_data(odd)
    spans = {row.doc_id: row.s for row in found.select("doc_id", private_data.written(F.col("known")).alias("s")).collect()}
    text = ODD[6][1]
    assert spans[7] == f"email:5:25,card:{text.index('4111')}:{text.index('4111') + 19},phone:29:46"
    assert spans[2] == spans[3] == ""
    assert private_data.find_private_data(empty).count() == 0
    clean = private_data.redacted(odd)
    assert clean.columns == odd.columns and clean.count() == len(ODD)
    texts = {row.doc_id: row.text for row in clean.collect()}
    assert texts[7].startswith("mail [EMAIL] or [PHONE], card [CARD]\n") and texts[2] is None


def plain_search(text: str) -> dict[str, list[tuple[int, int]]]:
    """Each form searched for from left to right; a match that fails its condition is dropped."""
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits := re.sub("[^0-9]", "", x)) <= 19
                 and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(re.sub("[^0-9]", "", x)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(form, text) if passes(m.group())] for kind, (form, passes) in forms.items()}


def test_known_forms_equal_a_plain_search(spark):
    rng = random.Random(8)
    # Made-up fragments that meet, overlap and break off.
    parts = ["4111 1111 1111 1111", "4111-1111", "+1 (743) 555-3824", "10.0.0.1", ".7", "300.1.1.1", "a.b@c.de", "@x", "@", "é", " ", "\n", "-", "9", "x", "+", "(", "00", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(1500)]
    texts.append(" ".join(rng.choice(["10.2.0.1", "1234567", "4111111111111111"]) for _ in range(100_000)))  # a long table of numbers
    found = private_data.find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8))
    for row in found.select("doc_id", "known.kind", "known.start", "known.end").collect():
        expected = [(kind, *span) for kind, spans in plain_search(texts[row.doc_id]).items() for span in spans]
        assert list(zip(row.kind, row.start, row.end)) == expected, texts[row.doc_id][:200]


def test_candidates_keep_apart_from_known_spans(spark):
    rng = random.Random(9)
    rows = []
    for i in range(300):
        edges = sorted(rng.sample(range(60), 12))
        known = [(start := rng.randrange(58), start + rng.randrange(1, 9)) for _ in range(rng.randrange(5))]
        rows.append((i, [("c", a, b) for a, b in zip(edges[::2], edges[1::2])], [("k", a, b) for a, b in known]))
    kind = "array<struct<kind: string, start: int, end: int>>"
    frame = spark.createDataFrame(rows, f"id long, found {kind}, known {kind}")
    for row in frame.select("*", private_data.apart(F.col("found"), F.col("known")).alias("kept")).collect():
        assert row.kept == [x for x in row.found if not any(y.start < x.end and x.start < y.end for y in row.known)]


def test_contexts_reveal_unseen_identifiers(spark):
    rows = [(i, f"{prose(i, 8)} reach-me: a{i}@b.example or {prose(90 + i, 5)}") for i in range(9)]
    rows += [(20, "someone wrote reach-me: K-998877 today"), (21, "the year of 12345678 was long")]
    found = private_data.find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).where("size(learned) > 0").collect()
    assert [(row.doc_id, row.learned[0].text) for row in found] == [(20, "K-998877")]


def test_rows_without_an_id_are_redacted(spark):
    # Made-up addresses and identifiers.
    rows = [(None, f"{prose(i, 8)} reach-me: a{i}@b.example or {prose(90 + i, 5)}") for i in range(9)]
    rows += [(None, "someone wrote reach-me: K-998877 today")]
    texts = [row.text for row in private_data.redacted(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(texts) == 10 and not any("@" in text or "K-998877" in text for text in texts)


def test_source_mix_meets_its_targets(spark, empty):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 200)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix(docs, block_rows=200).toPandas()
    again = source_mix.mix(docs.repartition(5), block_rows=200).toPandas()
    assert mixed.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()
    assert len(mixed) == 3000 and mixed.copies.max() <= 3
    mixed["taken"] = mixed["copies"] * mixed["size"]
    by_source = mixed.groupby(["source_size", "target"]).taken.sum()
    assert all(abs(taken - target) <= 200 for (_, target), taken in by_source.items())
    assert math.isclose(sum(target for _, target in by_source.index), mixed["size"].sum())
    assert source_mix.mix(empty).count() == 0


def test_mixed_documents_keep_their_columns(odd):
    mixed = source_mix.mixed_documents(odd)
    assert mixed.columns == odd.columns and mixed.count() > 0


def test_near_duplicates_match_all_pairs(spark, odd, empty):
    rng = random.Random(4)
    texts = []
    for i in range(40):
        words = prose(1000 + i, 80).split()
        for _ in range(rng.choice([1, 1, 2, 30])):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    found = {row.doc_id: row for row in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    rows = near_duplicates.near_duplicates(odd).collect()
    assert {row.doc_id: row.component_id for row in rows} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 1, 7: 7, 8: 8, 9: 9}
    assert near_duplicates.without_near_duplicates(odd).columns == odd.columns
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(3, prose(1, 60)), (2, prose(1, 60)), (2, prose(1, 60)), (None, prose(1, 60)), (None, prose(2, 60)), (None, prose(2, 60)), (4, prose(3, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates.without_near_duplicates(docs).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(2, prose(1, 60)), (None, prose(2, 60)), (4, prose(3, 60))], key=str)


def test_large_groups_without_their_original_are_linked_as_by_all_pairs(spark):
    rng = random.Random(8)
    original = [f"word{i}" for i in range(300)]
    sets, texts = [], []
    for i in range(400):
        words = list(original)
        for place in rng.sample(range(300), 5):
            words[place] = f"edit{i}x{place}"
        texts.append(" ".join(words))
        sets.append({tuple(words[k : k + 5]) for k in range(296)})
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    settings = near_duplicates.Settings(block_rows=50)
    found = {row.doc_id: row.component_id for row in near_duplicates.near_duplicates(docs, settings).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_text_scores(spark, odd, empty):
    held_out = F.col("doc_id") % 3 == 0
    rows = lattice_scores.score_texts(odd, held_out, limit=3).collect()
    counts: Counter = Counter()
    for doc_id, text, *_ in ODD:
        if doc_id % 3:
            counts.update([*(text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = {doc_id: text for doc_id, text, *_ in ODD}
    assert len(rows) == len(ODD)
    for row in rows:
        tokens = [*(texts[row.doc_id] or "").encode().lower().split(), None]
        base = sum(math.log10((counts[token] + 1) / (total + distinct + 1)) for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(counts[x] > 0 for x in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and -math.inf < row.score < 0
    assert lattice_scores.score_texts(empty, held_out).count() == 0


def test_word_probability_sums_over_all_segmentations():
    vocabulary = read_vocabulary()
    rng = np.random.default_rng(1)
    lattice = lattice_scores.Lattice(vocabulary, rng.integers(0, 1000, len(vocabulary.texts)).astype(float), 5)

    def ways(text: str) -> float:
        if not text:
            return 1.0
        known = [(n, lattice.prefixes.get(text[:n], -math.inf)) for n in range(1, len(text) + 1)]
        if known[0][1] == -math.inf:
            known[0] = (1, sum(lattice.bytes[byte] for byte in text[0].encode()))
        return sum(math.exp(score) * ways(text[n:]) for n, score in known if score > -math.inf)

    for word in ("there", "a", "señor", "日x", "internat"):
        assert math.isclose(lattice.word(word), math.log(ways(" " + word)), rel_tol=1e-9)


def test_piece_ids_decode_to_the_text(odd, empty):
    encoded = piece_encoding.encode(odd, chunk_chars=1000)
    assert encoded.columns == [*odd.columns, "ids"]
    rows = encoded.select("text", "ids", piece_encoding.decoder()("ids").alias("decoded")).collect()
    assert len(rows) == len(ODD) and all(row.decoded == (row.text or "") for row in rows)
    whole = {row.text: row.ids for row in piece_encoding.encode(odd).collect()}
    assert all(whole[row.text] == row.ids for row in rows)
    assert piece_encoding.encode(empty).count() == 0


def test_long_texts_are_scanned_in_runs_of_runs(spark, monkeypatch):
    monkeypatch.setattr(piece_encoding, "RUN", 2)
    texts = [(prose(11, 900),), ("".join(random.Random(3).choice("etaoinshr") for _ in range(3000)),), ("é" + prose(12, 300),)]
    docs = spark.createDataFrame(texts, "text string").withColumn("ids", F.lit("given"))
    whole, parts = ({row.text: row.ids for row in piece_encoding.encode(docs, chunk_chars=size).collect()} for size in (1 << 20, 300))
    assert whole == parts and len(whole) == 3


def test_best_paths_beat_all_other_segmentations():
    encoder = piece_encoding.Encoder(read_vocabulary())
    prefixes, unknown = encoder.vocabulary.prefixes, encoder.vocabulary.unknown_score

    def best(text: str) -> float:
        if not text:
            return 0.0
        scores = [(n, prefixes.get(text[:n], -math.inf)) for n in range(1, len(text) + 1)]
        if scores[0][1] == -math.inf:
            scores[0] = (1, unknown)
        return max(score + best(text[n:]) for n, score in scores if score > -math.inf)

    for text in (" there", " nation", "señor", "日本x", " a b"):
        assert math.isclose(encoder.best_paths(text, 0, len(text), [0.0])[0][0], best(text))


def test_words_take_their_best_path():
    encoder, rng = piece_encoding.Encoder(read_vocabulary()), random.Random(4)
    for _ in range(2000):
        word = rng.choice(["", " ", "   "]) + "".join(rng.choice(["a", "e", "the", "tion", "s", "Ö", "é", "日", "\U0001f9ff", "\x00", "7"]) for _ in range(rng.randrange(1, 9)))
        best, step = encoder.best_paths(word, 0, len(word), [0.0])
        assert encoder.segment(word) == (encoder.traced(word, 0, step), best[0])


def test_chunks_combine_to_the_best_score():
    encoder = piece_encoding.Encoder(read_vocabulary())
    width, rng = encoder.vocabulary.max_chars, random.Random(6)
    for _ in range(60):
        text = " " + "".join(rng.choice(["a", "the", "tion", " ", "\n", "é", "▁", " representations"]) for _ in range(60))
        size = rng.choice([20, 33])
        parts = [(text[i : i + size + width - 1], min(size, len(text) - i)) for i in range(0, len(text), size)]
        matrices = [encoder.transfer(*part)[0] for part in parts]
        left = piece_encoding.combined(piece_encoding.combined(matrices[0], matrices[1]), matrices[2])
        right = piece_encoding.combined(matrices[0], piece_encoding.combined(matrices[1], matrices[2]))
        assert np.array_equal(left, right)
        for matrix in matrices[3:]:
            left = piece_encoding.combined(left, matrix)
        assert left[0, 0] == encoder.best_paths(text, 0, len(text), [0.0])[0][0]


def test_quality_scores_separate_held_out_texts(spark, empty):
    rows = [(i, prose(i, 60) if i % 2 else " ".join(f"{word}###" for word in prose(i, 60).split()), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    settings = text_quality.Settings(epochs=10)
    model = text_quality.fit(docs, docs.where("doc_id < 300").select("doc_id", "label"), settings)
    scored = docs.where("doc_id >= 300").select("label", text_quality.quality_score(docs, model)("text").alias("s")).collect()
    assert sum((row.s.score >= 0.7) == row.label for row in scored) >= 98
    nothing = text_quality.fit(empty, docs.limit(0).select("doc_id", "label"), settings)
    assert [row.s.score for row in docs.limit(1).select(text_quality.quality_score(docs, nothing)("text").alias("s")).collect()] == [0.5]


def test_shares_of_ids_for_held_out_rows_follow_crc32(spark):
    row = spark.range(50).select("id", (F.crc32(F.col("id").cast("string")) % 7).alias("r")).collect()
    assert all(r.r == zlib.crc32(str(r.id).encode()) % 7 for r in row)

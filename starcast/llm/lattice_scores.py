"""Score texts with a subword language model that counts every segmentation.

The pieces of an existing vocabulary are weighted by how often its own segmentation of the
training documents uses them. A word's probability is the sum over all ways to split it into
pieces, found by a forward recursion in log space; a document's is the product over its
words and its end. Beside it stands a plain word model with add-one smoothing.

Both need one number per distinct word, so they are computed once per word of the corpus and
brought back to the documents. Words that are common enough that only a bounded number can be
are broadcast; the many rare ones are joined.

Defined cases: A-Z count as lower case; a null text is an empty one and consists of its end
only; rows that repeat a ``doc_id`` are scored separately; without training documents every
piece weighs the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import exp, inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.pieces import Vocabulary, read_vocabulary
from starcast.plans.common import materialize, sub
from starcast.session import job_folder

COMMON_WORDS = 100_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often training documents use it; words of others come with 0."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            unseen: set[bytes] = set()
            for text, held_out in zip(*batch.columns):
                words = (text.as_py() or "").encode().lower().split()
                unseen.update(words) if held_out.as_py() else counts.update(words)
            unseen.difference_update(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([*counts, *unseen], pa.binary()), pa.array([*counts.values(), *repeat(0, len(unseen))], pa.int64())],
                ["word", "n"],
            )

    return docs.select("text", "held_out").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def piece_counts(words: DataFrame, vocabulary_file: str | None) -> np.ndarray:
    """How often the vocabulary's segmentation of the training words uses each piece.

    What reaches the driver is one number per piece.
    """
    from sentencepiece import SentencePieceProcessor

    from starcast.llm.pieces import model_file

    with open(model_file(vocabulary_file), "rb") as file:
        proto = file.read()
    n_pieces = SentencePieceProcessor(model_proto=proto).get_piece_size()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = SentencePieceProcessor(model_proto=proto), np.zeros(n_pieces)
        for batch in batches:
            found = model.encode([word.decode() for word in batch["word"].to_pylist()], num_threads=1)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.int64, sizes.sum())
            total += np.bincount(flat, np.repeat(batch["n"].to_numpy(), sizes), n_pieces)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    counts = words.where("n > 0").mapInArrow(counted, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))
    out = np.zeros(n_pieces)
    for piece, n in counts.collect():
        out[piece] = n
    return out


class Lattice:
    """Log probabilities of words under all their segmentations."""

    def __init__(self, vocabulary: Vocabulary, counts: np.ndarray, n_docs: int):
        weights = np.log(counts + 1.0) - log(counts.sum() + n_docs + len(counts) + 1.0)
        self.end = log(n_docs + 1.0) - log(counts.sum() + n_docs + len(counts) + 1.0)
        self.bytes = [float(weights[i]) for i in vocabulary.byte_ids]
        self.prefixes = {x: float(weights[vocabulary.ids[x]]) if x in vocabulary.ids else -inf for x in vocabulary.prefixes}

    def word(self, word: str) -> float:
        """Log of the summed probability of every path through the pieces of a word."""
        text, prefixes = " " + word, self.prefixes
        arriving: list[list[float]] = [[] for _ in range(len(text) + 1)]
        total = 0.0
        for at, char in enumerate(text):
            if at:
                found = arriving[at]
                top = max(found)
                total = top + log(sum([exp(x - top) for x in found])) if len(found) > 1 else top
            score = prefixes.get(char, -inf)
            if score == -inf:
                score = sum(self.bytes[byte] for byte in char.encode())
            arriving[at + 1].append(total + score)
            for stop in range(at + 2, len(text) + 1):
                score = prefixes.get(text[at:stop])
                if score is None:
                    break
                if score > -inf:
                    arriving[stop].append(total + score)
        top = max(arriving[-1])
        return top + log(sum([exp(x - top) for x in arriving[-1]]))


def common_words(words: DataFrame, limit: int) -> list:
    """The words above a frequency that at most ``limit`` words reach."""
    level = F.floor(F.log2("n") * 4)
    levels = words.where("n > 0").groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for row in levels:
        total += row["count"]
        if total > limit:
            break
        least = row["level"]
    return [] if least is None else words.where((F.col("n") > 0) & (level >= least)).collect()


def score_texts(
    docs: DataFrame, held_out: Column, vocabulary_file: str | None = None, limit: int = COMMON_WORDS
) -> DataFrame:
    """Both models' log10 probability of each whole text, learned from the rows not ``held_out``.

    Gives ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` and ``score``.
    """
    folder = job_folder(docs.sparkSession, "lattice_scores")
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = materialize(count_words(texts), sub(folder, "counts"))
    n_docs = texts.where("not held_out").count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    total, distinct = total + n_docs, distinct + (n_docs > 0)
    lattice = Lattice(read_vocabulary(vocabulary_file), piece_counts(counts, vocabulary_file), n_docs)

    @F.arrow_udf("double")
    def marginal(words: pa.Array) -> pa.Array:
        return pa.array([lattice.word(word.decode()) / log(10) for word in words.to_pylist()], pa.float64())

    base = F.log10((F.col("n") + 1) / F.lit(float(total + distinct + 1)))
    words = materialize(
        counts.select("word", "n", base.alias("base_score"), marginal("word").alias("score")), sub(folder, "words")
    )
    common = common_words(words, limit)
    places = {bytes(row["word"]): i for i, row in enumerate(common)}
    values = np.array([[row["base_score"], row["score"]] for row in common]).reshape(-1, 2)
    shared = docs.sparkSession.sparkContext.broadcast((places, values))
    end = np.array([np.log10((n_docs + 1) / (total + distinct + 1)), lattice.end / log(10)])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, values = shared.value
        for batch in batches:
            sizes, known, sums, rare = [], [], [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().lower().split()
                at = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
                found = at[at >= 0]
                sizes.append(len(words) + 1)
                known.append(len(found) + (n_docs > 0))
                sums.append(values[found].sum(axis=0) + end)
                rare.append([words[i] for i in np.flatnonzero(at < 0).tolist()])
            sums = np.array(sums).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(sizes, pa.int64()), pa.array(known, pa.int64()),
                 pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(rare, pa.list_(pa.binary()))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<binary>"
    partial = materialize(
        texts.mapInArrow(summed, schema).withColumn("row", F.monotonically_increasing_id()), sub(folder, "partial")
    )
    columns = ["n_known", "base_score", "score"]
    rare = (
        partial.select("row", F.explode("rare").alias("word")).join(words, "word")
        .select("row", (F.col("n") > 0).cast("long").alias("n_known"), "base_score", "score")
    )
    rest = rare.groupBy("row").agg(*[F.sum(name).alias(f"rare_{name}") for name in columns])
    added = [(F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))).alias(name) for name in columns]
    return partial.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", added[0], F.lit(total).cast("long").alias("train_tokens"), *added[1:]
    )

"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector. Its learned vector is the sum of the random
vectors of its neighbours over the whole corpus, so words used alike come out alike. Words
are counted by hash in a fixed number of rows, which bounds the model whatever the corpus. A
document is the average of its words' vectors, together with the average over their shapes
(how capitals, letters, digits and marks follow each other, and words that repeat the one
before). A two-layer network turns that into a score, and one temperature, fitted on labelled
documents that the network hasn't seen, makes scores read as probabilities.

Defined cases: a null or empty text has only zeros as features and still gets a score;
without labels of both kinds every score is the share of good ones, or 0.5; null labels are
left out; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.texts import per_text, word_hashes

LETTERS = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))
TEXTS_AT_ONCE = 1 << 11
REPEATED = 0  # the row for words that repeat the one before


@dataclass(frozen=True)
class Settings:
    """``sample_rows`` bounds the labelled documents that the network is fitted on."""

    rows: int = 1 << 14
    size: int = 32
    nonzeros: int = 4
    reach: int = 2
    sample_rows: int = 20_000
    hidden: int = 32
    epochs: int = 40
    seed: int = 11


def word_rows(text: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a text, the row of the word and the row of its shape."""
    raw = text.encode()
    words = word_hashes(raw, lower=True)
    marks = np.frombuffer(raw.translate(LETTERS), np.uint8)
    changes = np.append(True, marks[1:] != marks[:-1]) if len(marks) else marks
    shapes = word_hashes(marks[changes].tobytes())
    limit = np.uint64(rows - 1)
    shapes = (shapes % limit).astype(np.int64) + 1
    shapes[1:][words[1:] == words[:-1]] = REPEATED
    return (words % limit).astype(np.int64) + 1, shapes


def random_vectors(settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of each row's random vector."""
    rng = np.random.default_rng(settings.seed)
    places = rng.random((settings.rows, settings.size)).argsort(axis=1)[:, : settings.nonzeros]
    return places, rng.choice([-1.0, 1.0], places.shape)


def word_vectors(docs: DataFrame, settings: Settings) -> np.ndarray:
    """Learned vectors from the neighbours of every word in ``docs``: a matrix of fixed size."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = random_vectors(settings)
        total = np.zeros(settings.rows * settings.size)
        for texts in (batch.column(0)[i : i + TEXTS_AT_ONCE] for batch in batches for i in range(0, batch.num_rows, TEXTS_AT_ONCE)):
            found = [row for text in texts if (row := word_rows(text.as_py() or "", settings.rows))[0].size]
            gap = np.full(settings.reach, -1)  # keeps texts apart
            for rows in [np.concatenate([part for row in found for part in (row[k], gap)]) for k in (0, 1)] if found else []:
                for by in range(1, settings.reach + 1):
                    for word, other in ((rows[by:], rows[:-by]), (rows[:-by], rows[by:])):
                        both = (word >= 0) & (other >= 0)
                        word, other = word[both] * settings.size, other[both]
                        for k in range(settings.nonzeros):
                            total += np.bincount(word + places[other, k], signs[other, k], len(total))
        total = total.reshape(settings.rows, -1)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), *(pa.array(column.astype(np.int64)) for column in total[used].T)], ["word", *names]
        )

    names = [f"v{i}" for i in range(settings.size)]
    schema = "word long, " + ", ".join(f"{name} long" for name in names)
    sums = docs.select("text").mapInArrow(summed, schema).groupBy("word").agg(*[F.sum(name).alias(name) for name in names])
    places, signs = random_vectors(settings)
    own = np.zeros((settings.rows, settings.size))
    np.put_along_axis(own, places, signs, axis=1)
    learned = np.zeros_like(own)
    found = sums.toPandas()
    learned[found["word"]] = found[names]
    norms = np.linalg.norm(learned, axis=1, keepdims=True)
    return (learned / np.maximum(norms, 1.0) + own / settings.nonzeros**0.5).astype(np.float32)


def pooled(text: str, vectors: np.ndarray) -> np.ndarray:
    """A document's features: the average vector of its words and that of their shapes."""
    rows = word_rows(text, len(vectors))
    if not len(rows[0]):
        return np.zeros(2 * vectors.shape[1], np.float32)
    return np.concatenate([vectors.take(own, axis=0).mean(axis=0) for own in rows])


@dataclass
class Network:
    """A hidden layer and one output; ``temperature`` divides the output."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return np.tanh((features - self.mean) / self.scale @ self.w1 + self.b1) @ self.w2 + self.b2

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit_network(features: np.ndarray, labels: np.ndarray, settings: Settings) -> Network:
    """Fit on four fifths of the rows with Adam, then the temperature on the rest."""
    rng = np.random.default_rng(settings.seed)
    n_inputs = features.shape[1]
    net = Network(
        features.mean(axis=0) if len(features) else np.zeros(n_inputs), features.std(axis=0) + 1e-3 if len(features) else np.ones(n_inputs),
        rng.normal(0, n_inputs**-0.5, (n_inputs, settings.hidden)), np.zeros(settings.hidden), np.zeros(settings.hidden), np.zeros(1),
    )
    if len(np.unique(labels)) < 2:
        share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        net.b2 += np.log(share / (1 - share))
        return net
    order = rng.permutation(len(labels))
    rest, learn = order[: len(order) // 5], order[len(order) // 5 :]
    weights = [net.w1, net.b1, net.w2, net.b2]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(settings.epochs):
        for batch in np.array_split(rng.permutation(learn), max(1, len(learn) // 128)):
            x = (features[batch] - net.mean) / net.scale
            hidden = np.tanh(x @ net.w1 + net.b1)
            error = (1.0 / (1.0 + np.exp(-np.clip(hidden @ net.w2 + net.b2, -30, 30))) - labels[batch]) / len(batch)
            back = np.outer(error, net.w2) * (1.0 - hidden**2)
            step += 1
            for w, m, v, gradient in zip(weights, first, second, (x.T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
                gradient = gradient + 1e-4 * w
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        logits, kept = net.logits(features[rest]), labels[rest]
        losses = {t: np.logaddexp(0, np.where(kept == 1, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 61)}
        net.temperature = float(min(losses, key=losses.get))
    return net


def fit(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> tuple[np.ndarray, Network]:
    """Word vectors of all ``docs``, and a network fitted on those that ``labels`` (``doc_id``, ``label``) mark.

    Of the labelled rows, ``sample_rows`` chosen by hash are used, so the driver holds a
    table of bounded size.
    """
    vectors = word_vectors(docs, settings)
    sample = labels.where("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(settings.sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    features = per_text(lambda: lambda text: (pooled(text, shared.value),), {"features": "array<float>"})
    found = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", features("text").alias("f"))
        .select("doc_id", "label", "f.features").toPandas().sort_values(["doc_id", "label"])
    )
    matrix = np.array(found["features"].tolist(), float).reshape(-1, 2 * settings.size)
    return vectors, fit_network(matrix, found["label"].to_numpy(float), settings)


def quality_score(docs: DataFrame, model: tuple[np.ndarray, Network]) -> Callable[[str | Column], Column]:
    """A column function that gives a struct with the ``score`` of a text, from 0 to 1."""
    network, shared = model[1], docs.sparkSession.sparkContext.broadcast(model[0])

    def prepare() -> Callable[[str], tuple]:
        vectors = shared.value
        return lambda text: (float(network.scores(pooled(text, vectors)[None])[0]),)

    return per_text(prepare, {"score": "double"})

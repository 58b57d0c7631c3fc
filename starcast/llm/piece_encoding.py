"""Encode texts as subword ids by their best segmentation, and decode them again.

The best segmentation has the largest sum of piece scores. Pieces don't cross words, so an
ordinary document is encoded word by word. A giant one is split into chunks at fixed
positions, which several tasks handle at once:

1. each chunk yields a transfer matrix: the best score from every place where its first
   piece may start to every place where its last piece may end, past the chunk's end;
2. matrices combine by the max-plus product, which is associative: runs of chunks first, then
   runs of runs, each in a task of its own, up to the whole text. On the way back down, a run's
   outer states give those at every boundary inside it;
3. each chunk is traced back on its own between its two states. Only its ends depend on them,
   so the ids in between are kept from the first step.

The scores are those of the vocabulary file, whatever way they were made. For a file made by
merging pairs the ids are thus those of the best-scoring segmentation and may differ from
the merge order's; the decoded text is the same.

Defined cases: a null or empty text has no ids and decodes to an empty text; one space is put
before a text and taken off when decoding, as usual; repeated rows get equal ids; a column
with the name of the result gives way to it.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.pieces import Vocabulary, read_vocabulary
from starcast.plans.common import materialize, sub
from starcast.session import job_folder

CHUNK_CHARS = 1 << 15
CACHED_WORDS = 1 << 17
RUN = 64  # chunks, or runs of chunks, that one task combines
IMPOSSIBLE = float("-inf")


class Remembered(dict):
    """Results of ``compute``, kept for the first ``CACHED_WORDS`` short texts."""

    def __init__(self, compute: Callable[[str], tuple[bytes, float] | bytes]):
        self.compute = compute

    def __missing__(self, text: str) -> tuple[bytes, float] | bytes:
        found = self.compute(text)
        if len(self) < CACHED_WORDS and len(text) < 64:
            self[text] = found
        return found


class Encoder:
    """Best paths through the piece lattice, with the words of a task remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.segments = vocabulary.segments()
        self.scored, self.ids = Remembered(self.segment), Remembered(lambda text: self.segment(text)[0])
        self.characters = frozenset(piece for piece in vocabulary.ids if len(piece) == 1)
        # Backwards, so that pieces are found in the order in which best paths grow, longest first.
        self.pieces = ahocorasick.Automaton()
        for piece, number in vocabulary.ids.items():
            self.pieces.add_word(piece[::-1], (len(piece), vocabulary.prefixes[piece], number))
        self.pieces.make_automaton()

    def best_paths(self, text: str, first: int, size: int, ends: list[float]) -> tuple[list[float], list[int]]:
        """Best score from each position between ``first`` and ``size`` to an end, and its first step.

        A path ends ``k`` characters past ``size`` at the price of ``ends[k]``; the lists
        count from ``first``.
        """
        prefixes, unknown = self.vocabulary.prefixes, self.vocabulary.unknown_score
        best, step = [IMPOSSIBLE] * (size - first) + ends, [1] * (size - first)
        last = first + len(best) - 1
        for at in range(size - first - 1, -1, -1):
            start = first + at
            top = prefixes.get(text[start], IMPOSSIBLE)
            top = best[at + 1] + (unknown if top == IMPOSSIBLE else top)
            for stop in range(start + 2, last + 1):
                score = prefixes.get(text[start:stop])
                if score is None:
                    break
                score += best[stop - first]
                if score > top or score == top > IMPOSSIBLE:
                    top, step[at] = score, stop - start
            best[at] = top
        return best, step

    def traced(self, text: str, first: int, step: list[int]) -> bytes:
        """The ids of the best path from ``first`` to its end, as 32-bit integers."""
        ids, out, at = self.vocabulary.ids, [], 0
        while at < len(step):
            piece = text[first + at : first + at + step[at]]
            if piece in ids:
                out.append(ids[piece])
            else:
                out += [self.vocabulary.byte_ids[byte] for byte in piece.encode()]
            at += step[at]
        return np.array(out, np.int32).tobytes()

    def segment(self, text: str) -> tuple[bytes, float]:
        """Ids and score of a text without inner segment borders.

        Where every character is a piece, only the pieces that occur need a look.
        """
        if not self.characters.issuperset(text):
            best, step = self.best_paths(text, 0, len(text), [0.0])
            return self.traced(text, 0, step), best[0]
        last = len(text) - 1
        best, step, first = [IMPOSSIBLE] * len(text) + [0.0], [0] * len(text), [0] * len(text)
        for place, (size, score, number) in self.pieces.iter(text[::-1]):
            start = last - place
            score += best[start + size]
            if score > best[start]:
                best[start], step[start], first[start] = score, size, number
        ids, at = array("i"), 0
        while at <= last:
            ids.append(first[at])
            at += step[at]
        return ids.tobytes(), best[0]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit integers."""
        return b"".join(map(self.ids.__getitem__, self.segments.findall(" " + text))) if text else b""

    def borders(self, text: str, size: int) -> tuple[int, int] | None:
        """The first and last segment borders that every path through a chunk passes."""
        inner = [at for m in self.segments.finditer(text) if self.vocabulary.max_chars <= (at := m.start()) <= size]
        return (inner[0], inner[-1]) if inner else None

    def ends(self, text: str, size: int, over: int) -> list[float]:
        """Prices that allow only paths ending ``over`` characters past a chunk."""
        return [0.0 if k == over else IMPOSSIBLE for k in range(min(self.vocabulary.max_chars, len(text) - size + 1))]

    def transfer(self, text: str, size: int) -> tuple[np.ndarray, bytes]:
        """Best score from each start offset (row) to each overhang (column) of a chunk.

        Also the ids between the first and the last segment border, which all paths share.
        ``text`` holds the chunk's ``size`` characters and those after it that its last
        piece may reach.
        """
        width = self.vocabulary.max_chars
        matrix = np.full((width, width), IMPOSSIBLE)
        passed = self.borders(text, size)
        start, ids = passed[1] if passed else 0, b""
        for over in range(len(self.ends(text, size, 0))):
            best, _ = self.best_paths(text, start, size, self.ends(text, size, over))
            column = best[:1] * width if passed else best[: min(width, size + 1)]
            matrix[: len(column), over] = column
        if passed:
            head, _ = self.best_paths(text, 0, passed[0], [0.0])
            middle = [self.scored[x] for x in self.segments.findall(text[passed[0] : passed[1]])]
            matrix += np.array(head[:width])[:, None] + sum(score for _, score in middle)
            ids = b"".join([found for found, _ in middle])
        return matrix, ids

    def between(self, text: str, size: int, middle: bytes, entry: int, over: int) -> bytes:
        """Ids of a chunk's best path from a start offset to an overhang, around those in its ``middle``."""
        passed = self.borders(text, size)
        if not passed:
            return self.traced(text, entry, self.best_paths(text, entry, size, self.ends(text, size, over))[1])
        head = self.traced(text, entry, self.best_paths(text, entry, passed[0], [0.0])[1])
        tail = self.traced(text, passed[1], self.best_paths(text, passed[1], size, self.ends(text, size, over))[1])
        return head + middle + tail


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices; associative."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray], entry: int = 0, over: int = 0) -> list[int]:
    """How far past each boundary of some consecutive chunks the best path's piece reaches.

    The first and the last are given: 0 and 0 for a whole text.
    """
    reached = list(accumulate(matrices, combined))
    states = [over]
    for before, matrix in zip(reached[-2::-1], matrices[:0:-1]):
        states.append(int(np.argmax(before[entry] + matrix[:, states[-1]])))
    return [entry, *reversed(states)]


def matrices_of(chunks: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(x).reshape(round((len(x) / 8) ** 0.5), -1) for x in chunks["matrix"]]


def joined_run(chunks: pd.DataFrame) -> pd.DataFrame:
    """One matrix for a run of chunks, which counts as a chunk from then on."""
    chunks = chunks.sort_values("chunk")
    whole = reduce(combined, matrices_of(chunks))
    return pd.DataFrame({"digest": chunks["digest"][:1], "chunk": chunks["run"][:1], "matrix": [whole.tobytes()]})


def inner_states(chunks: pd.DataFrame) -> pd.DataFrame:
    """The entry and the exit of each chunk of a run, from those of the run."""
    chunks = chunks.sort_values("chunk")
    states = boundary_states(matrices_of(chunks), int(chunks["run_entry"].iloc[0]), int(chunks["run_over"].iloc[0]))
    return pd.DataFrame({"digest": chunks["digest"], "chunk": chunks["chunk"], "entry": states[:-1], "over": states[1:]})


def scanned(matrices: DataFrame, folder: str) -> DataFrame:
    """``entry`` and ``over`` of every chunk (digest, chunk, matrix), by a scan over runs of runs."""
    levels, run = [matrices.select("digest", "chunk", "matrix")], F.floor(F.col("chunk") / RUN).cast("int")
    last = matrices.agg(F.max("chunk")).first()[0] or 0
    while last >= RUN:
        joined = levels[-1].withColumn("run", run).groupBy("digest", "run").applyInPandas(joined_run, "digest string, chunk int, matrix binary")
        levels, last = [*levels, materialize(joined, sub(folder, f"level_{len(levels)}"))], last // RUN
    whole = F.lit(0)
    states = levels[-1].select("digest", whole.alias("run"), whole.alias("run_entry"), whole.alias("run_over")).distinct()
    for level in reversed(levels):
        inner = level.withColumn("run", run).join(states, ["digest", "run"]).groupBy("digest", "run")
        found = inner.applyInPandas(inner_states, "digest string, chunk int, entry int, over int")
        states = found.select("digest", F.col("chunk").alias("run"), F.col("entry").alias("run_entry"), F.col("over").alias("run_over"))
    return found


def as_lists(found: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))


def encode_giants(texts: DataFrame, vocabulary: Vocabulary, folder: str, chunk_chars: int) -> DataFrame:
    """``digest`` and ``ids`` of distinct long texts (``digest``, ``text``), handled in chunks."""

    @F.arrow_udf("struct<matrix: binary, middle: binary>")
    def transfer(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for text, size in batches:
            found = [encoder.transfer(*x) for x in zip(text.to_pylist(), size.to_pylist())]
            parts = [pa.array([matrix.tobytes() for matrix, _ in found], pa.binary()), pa.array([ids for _, ids in found], pa.binary())]
            yield pa.StructArray.from_arrays(parts, names=["matrix", "middle"])

    @F.arrow_udf("array<int>")
    def between(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for columns in batches:
            yield as_lists([encoder.between(*x) for x in zip(*(column.to_pylist() for column in columns))])

    marked = texts.select("digest", F.concat(F.lit(" "), "text").alias("text"))
    start = F.col("chunk") * chunk_chars
    parts = (
        marked.withColumn("chunk", F.explode(F.sequence(F.lit(0), ((F.length("text") - 1) / chunk_chars).cast("int")))).select(
            "digest", "chunk", F.least(F.lit(chunk_chars), F.length("text") - start).alias("size"),
            F.substring("text", start + 1, F.lit(chunk_chars + vocabulary.max_chars - 1)).alias("part"),
        )
    )
    chunks = materialize(parts.select("*", transfer("part", "size").alias("found")).select(*parts.columns, "found.*"), sub(folder, "chunks"))
    traced = chunks.join(scanned(chunks, folder), ["digest", "chunk"]).select(
        "digest", F.struct("chunk", between("part", "size", "middle", "entry", "over").alias("ids")).alias("part")
    )
    return traced.groupBy("digest").agg(F.flatten(F.sort_array(F.collect_list("part"))["ids"]).alias("ids"))


def encode(docs: DataFrame, vocabulary: Vocabulary | None = None, chunk_chars: int = CHUNK_CHARS, into: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole ``text`` in column ``into``."""
    vocabulary, docs = vocabulary or read_vocabulary(), docs.drop(into)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            yield as_lists([encoder.encode(text.as_py() or "") for text in batch])

    is_giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    ordinary = docs.where(~is_giant).select("*", encoded("text").alias(into))
    folder = job_folder(docs.sparkSession, "piece_encoding")
    giants = docs.where(is_giant).withColumn("__digest", F.sha2("text", 256))
    distinct = giants.select(F.col("__digest").alias("digest"), "text").dropDuplicates(["digest"])
    ids = encode_giants(distinct, vocabulary, folder, chunk_chars).select(F.col("digest").alias("__digest"), F.col("ids").alias("__ids"))
    return ordinary.union(giants.join(ids, "__digest").select(*docs.columns, F.col("__ids").alias(into)))


def decoder(vocabulary: Vocabulary | None = None) -> Callable:
    """A column function that gives the text of a list of ids."""
    texts = (vocabulary or read_vocabulary()).texts

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        ends, flat = ids.offsets.to_pylist(), ids.values.to_numpy()
        return pa.array([b"".join(map(texts.__getitem__, flat[a:b].tolist()))[1:].decode() for a, b in zip(ends, ends[1:])], pa.string())

    return decoded

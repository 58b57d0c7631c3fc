"""Find words that stand together far more often than their own frequencies explain.

Every word of a text starts a suffix: itself and the words after it, up to the longest phrase
and within its piece of text. Suffixes that begin alike are counted together:

1. each task counts equal suffixes of its own texts, so a frequent phrase travels once;
2. suffixes are routed by their leading word, so all that begin with it meet, packed as numbers
   into a list of words. Words that lead a large share of a sample are split by the words after
   them; the sample decides the way of the rows, never a count;
3. a three-way quicksort sorts pointers to the suffixes one word at a time. The rows equal to
   the pivot are the occurrences of a phrase; they are sorted further by the next word. A part
   too small to hold a frequent phrase is abandoned.

The score of a phrase compares its square with the product of its parts' counts, at the cut
where that is lowest. All numbers are exact.

Defined cases: words are compared with A-Z in lower case; a null text is empty; a null language
counts as ``und``; phrases never cross punctuation or line ends; repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.skew import hot_from_counts
from starcast.plans.common import materialize, sub
from starcast.session import job_folder

BREAK = b"\xff"  # never part of UTF-8 text
TO_WORDS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
TOKENS_AT_ONCE = 1 << 21
ROUTE_BYTES = 1 << 22  # text whose suffixes are sorted in one task
SAMPLED = 0.01  # documents that show which words lead many
SHORT_PART = 1 << 12  # rows that are put in order at once
PACKED = "route long, lang string, split boolean, words array<string>, w1 array<int>, w2 array<int>, w3 array<int>, n array<long>"
COUNTED = "lang string, phrase string, words int, n long"


@dataclass(frozen=True)
class Settings:
    """Phrases need ``min_count`` occurrences. One inside a longer phrase that has at least
    ``inside_percent`` of its occurrences is dropped."""

    min_count: int = 10
    inside_percent: int = 50
    top: int = 2000


class Numbers(dict):
    """A number for each word, in order of appearance; 0 is the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def split_words(texts: list[bytes]) -> list[bytes]:
    """The words of some texts in order, with a break after each piece."""
    return BREAK.join([*texts, b""]).translate(TO_WORDS).replace(BREAK, b" " + BREAK + b" ").split()


def counted_words(lang: str, texts: list[bytes]) -> pa.RecordBatch:
    counts = Counter(split_words(texts))
    del counts[BREAK]
    words = pa.array(list(counts), pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(words), pa.string()), words, pa.array(list(counts.values()), pa.int64())], ["lang", "w1", "n"]
    )


def routed_suffixes(routes: int, hot: set[tuple[str, str]]) -> Callable[[str, list[bytes]], pa.RecordBatch]:
    """The different suffixes of some texts, up to three words long, with their counts: a row per route."""

    def counted(lang: str, texts: list[bytes]) -> pa.RecordBatch:
        numbers, words = Numbers({BREAK: 0}), split_words(texts)
        codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        codes = np.append(codes, [0, 0])
        first, second, third = codes[:-2], codes[1:-1], codes[2:]
        third = np.where(second == 0, 0, third)
        width = len(numbers)  # at most one more than TOKENS_AT_ONCE, so three fit into 64 bits
        keys, n = np.unique(((first * width + second) * width + third)[first > 0], return_counts=True)
        pairs, last = np.divmod(keys, width)
        parts = np.stack([*np.divmod(pairs, width), last])
        marks = np.fromiter(map(crc32, numbers), np.int64, width)
        splits = np.fromiter(((lang, word.decode()) in hot for word in numbers if word != BREAK), bool, width - 1) if hot else np.zeros(width - 1, bool)
        split = np.append(False, splits)[parts[0]]
        route = marks[parts[0]] + crc32(lang.encode())
        route[split] += 31 * marks[parts[1, split]] + 1009 * marks[parts[2, split]]
        route %= routes
        order = np.lexsort([split, route])
        edges = np.flatnonzero(np.diff(route[order] * 2 + split[order], prepend=-1, append=-1))
        texts_of = pa.array([b"", *list(numbers)[1:]], pa.binary()).cast(pa.string())
        rows = []
        for start, end in zip(edges, edges[1:]):
            own = order[start:end]
            used, places = np.unique(parts[:, own], return_inverse=True)
            rows.append((route[own[0]], lang, split[own[0]], texts_of.take(pa.array(used)), *places.reshape(3, -1).astype(np.int32), n[own]))
        kinds = [pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string()), *[pa.list_(pa.int32())] * 3, pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(column), kind) for column, kind in zip(list(zip(*rows)) or [()] * len(kinds), kinds)],
            ["route", "lang", "split", "words", "w1", "w2", "w3", "n"],
        )

    return counted


def in_blocks(count: Callable[[str, list[bytes]], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``count`` to the texts of a task, some millions of words at a time."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                text = text.as_py().encode()
                held.setdefault(lang.as_py(), []).append(text)
                size += len(text)
                if size > 2 * TOKENS_AT_ONCE:  # a word takes two bytes at least
                    yield from (count(*item) for item in held.items())
                    held, size = {}, 0
        yield from (count(*item) for item in held.items())

    return counted


def frequent_prefixes(keys: list[np.ndarray], n: np.ndarray, least: list[int]) -> Iterator[tuple[int, int, int]]:
    """Depth, a row and the count of every prefix with at least ``least[depth]`` occurrences.

    A three-way quicksort of row pointers: rows below, equal to and above a pivot's word are
    sorted on, the equal ones by the next word. Short parts are sorted by all their words at
    once. Word -1 ends a suffix.
    """
    parts = [(0, np.arange(len(n)))]
    while parts:
        depth, rows = parts.pop()
        if len(rows) <= SHORT_PART:
            rows = rows[np.lexsort([key[rows] for key in keys[:depth - 1 if depth else None:-1]])]
            new = np.zeros(len(rows), bool)
            new[0] = True
            for at in range(depth, len(keys)):
                words = keys[at][rows]
                new[1:] |= words[1:] != words[:-1]
                starts = np.flatnonzero(new)
                counts = np.add.reduceat(n[rows], starts)
                for i in np.flatnonzero((counts >= least[at]) & (words[starts] >= 0)).tolist():
                    yield at, int(rows[starts[i]]), int(counts[i])
            continue
        words = keys[depth][rows]
        pivot = words[len(words) // 2]
        equal = words == pivot
        found = rows[equal]
        count = int(n[found].sum())
        if pivot >= 0 and count >= least[depth]:
            yield depth, int(found[0]), count
            if depth + 1 < len(keys):
                parts.append((depth + 1, found))
        if len(found) < len(rows):
            for side in (rows[words < pivot], rows[words > pivot]):
                if len(side) and n[side].sum() >= least[depth]:
                    parts.append((depth, side))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


def count_phrases(min_count: int) -> Callable[[pa.Table], pa.Table]:
    """Unpack the suffixes of a route and count how they begin."""

    def counted(rows: pa.Table) -> pa.Table:
        words = rows["words"].combine_chunks().flatten().dictionary_encode()
        langs = rows["lang"].combine_chunks().dictionary_encode()
        sizes, n_words = (pc.list_value_length(rows[name]).to_numpy() for name in ("n", "words"))
        base = np.repeat(np.cumsum(n_words) - n_words, sizes)
        codes = np.append(words.indices.to_numpy(), 0)
        keys = [np.repeat(langs.indices.to_numpy(), sizes)]
        keys += [codes[base + flat(rows[name])] for name in ("w1", "w2", "w3")]
        end = words.dictionary.index(pa.scalar("")).as_py()
        keys[1:] = [np.where(key == end, -1, key) for key in keys[1:]]
        n, split = flat(rows["n"]), np.repeat(rows["split"].to_numpy(), sizes)
        out = []
        # What leads many is split over routes, so only its whole phrases of three words are complete here.
        for part, least in ((np.flatnonzero(~split), [1] + [min_count] * 3), (np.flatnonzero(split), [1, 1, 1, min_count])):
            if len(part):
                for depth, row, count in frequent_prefixes([key[part] for key in keys], n[part], least):
                    phrase = [words.dictionary[int(keys[i][part[row]])].as_py() for i in range(1, depth + 1)]
                    out.append((langs.dictionary[int(keys[0][part[row]])].as_py(), " ".join(phrase), depth, count))
        kinds = {"lang": pa.string(), "phrase": pa.string(), "words": pa.int32(), "n": pa.int64()}
        return pa.table([pa.array(column, kind) for column, kind in zip(list(zip(*out)) or [()] * 4, kinds.values())], names=list(kinds))

    return counted


def phrase_counts(docs: DataFrame, folder: str, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (lang, phrase, words, n) of one to three words, and all words per language (lang, total)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sampled = texts.sample(SAMPLED, seed=0).mapInArrow(in_blocks(counted_words), "lang string, w1 string, n long")
    words = materialize(sampled.groupBy("lang", "w1").agg(F.sum("n").alias("n")), sub(folder, "sampled_words"))
    hot = {(row.lang, row.w1) for row in hot_from_counts(words, ["lang", "w1"], "n").collect()}  # 500 at most
    routes = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ROUTE_BYTES
    packed = texts.mapInArrow(in_blocks(routed_suffixes(routes, hot)), PACKED)
    sorted_here = packed.groupBy("route").applyInArrow(count_phrases(settings.min_count), COUNTED)
    counts = materialize(sorted_here.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")), sub(folder, "phrases"))
    frequent = counts.where((F.col("words") > 0) & (F.col("n") >= settings.min_count))
    return frequent, counts.where("words = 0").select("lang", F.col("n").alias("total"))


def some_words(phrase: str, n: Column) -> Column:
    """The first ``n`` words of a phrase, or the last ones for a negative ``n``."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), n.cast("int"))


def score() -> Column:
    """A million times the square of ``a`` over the product of ``l`` and ``r``, rounded down."""
    return F.expr("(cast(a as decimal(19,0)) * cast(a as decimal(19,0)) * 1000000BD) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")


def mine_phrases(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's best phrases.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of the language.
    """
    folder = job_folder(docs.sparkSession, "collocations")
    counts, totals = phrase_counts(docs, folder, settings)
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cut = found.select("*", cuts).select(
        "*", some_words("phrase", F.col("k")).alias("left"), some_words("phrase", F.col("k") - F.col("words")).alias("right")
    )

    def part(name: str, count: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", score())
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    longer = found.where("words = 3").select("lang", F.col("a").alias("of_longer"), F.explode(F.array(
        some_words("phrase", F.lit(2)), some_words("phrase", F.lit(-2))
    )).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("of_longer").alias("of_longer"))
    free = lowest.join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("of_longer") < settings.inside_percent * F.col("a"), F.lit(True))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = free.withColumn("rank", rank).where(F.col("rank") <= settings.top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")

"""Per-document Python functions over text columns, and the word rules they share.

Words are maximal runs of characters other than space and U+0009..U+000D, which is
exactly how ``bytes.split()`` divides UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}
WHITE_SPACE = b" \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 21  # bytes of a text that are hashed at once


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def per_text(prepare: Callable[[], Callable[[str], tuple]], fields: dict[str, str]) -> Callable[[str | Column], Column]:
    """A column function that gives a struct of ``fields`` for each text.

    ``prepare`` runs once per task and returns the function applied to every whole
    text, so caches live as long as the task. A null text counts as an empty one.
    """
    types = [ARROW_TYPES[kind] for kind in fields.values()]

    @F.arrow_udf("struct<" + ", ".join(f"{name}: {kind}" for name, kind in fields.items()) + ">")
    def analysed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        analyse = prepare()
        for batch in batches:
            rows = [analyse(text.as_py() or "") for text in batch]
            columns = list(zip(*rows)) or [()] * len(types)
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], names=list(fields)
            )

    return analysed.asNondeterministic()  # else a filter on the result runs it again


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * MIX + hashes[i : i + n]
    return mixed(total)


BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)
LOWER_BYTES = BYTES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
IS_WHITE = np.isin(np.arange(256), list(WHITE_SPACE))
POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    if len(POWERS["up"]) < n:
        for name, base in (("up", int(MIX)), ("down", pow(int(MIX), -1, 1 << 64))):
            steps = np.full(max(n, 1 << 16), base, np.uint64)
            steps[0] = 1
            POWERS[name] = np.multiply.accumulate(steps)
    return POWERS["up"], POWERS["down"]


def block_hashes(block: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Hashes of the words of one block of bytes.

    A word's hash is a polynomial of its bytes, read off a running sum over the block.
    """
    white = np.ones(len(block) + 2, bool)
    IS_WHITE.take(block, out=white[1:-1])
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts = edges[::2]
    up, down = powers(len(block) + 1)
    sums = np.empty(len(block) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(table[block] * up[: len(block)], out=sums[1:])
    return mixed((sums[edges[1::2]] - sums[starts]) * down[starts])


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """A 64-bit hash for each word of a text, the same everywhere; ``lower`` reads A-Z as a-z."""
    table, found, start = LOWER_BYTES if lower else BYTES, [], 0
    if 0 < len(text) <= BLOCK:
        return block_hashes(np.frombuffer(text, np.uint8), table)
    while start < len(text):
        end = start + BLOCK
        if end < len(text):  # end the block between two words
            end = max(text.rfind(space, start, end) for space in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if end <= start:
                later = [at for space in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f") if (at := text.find(space, start + 1)) > 0]
                end = min(later, default=len(text))
        found.append(block_hashes(np.frombuffer(text, np.uint8, min(end, len(text)) - start, start), table))
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)

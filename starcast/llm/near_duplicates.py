"""Group documents whose sets of five-word shingles are nearly the same.

Each document's shingles are ordered by a number of random permutations, and both the
smallest and the largest shingle under each are kept: two samples for one hash evaluation.
Equal samples in all places of a band put documents in a bucket. Groups are the connected
components of the links among documents that share a bucket.

Documents with equal sets are treated as one until the end. Linking takes two steps:

1. every document meets the others of its largest bucket, and of a few more where buckets are
   so large that they are split into blocks. That joins nearly all of a group;
2. where a bucket still holds several groups, its members outside the largest one meet all
   others, block by block, so no pair that shares a bucket is left out.

In both, members that no other one resembles by its samples drop out first. The texts of the
rest are compared where they meet, and pairs of one group no longer are. A block of documents
thus gives fewer links than it has members, however alike they are.

Defined cases: words are compared with A-Z in lower case; a text of fewer than five words is
one shingle; a null text or one without words has none and is linked with nothing, as are
rows without ``doc_id``; rows that repeat a ``doc_id`` share its verdict.
:func:`without_near_duplicates` tells rows apart by themselves, so of rows that repeat a
``doc_id`` or have none it keeps one of each group as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.components import connected_components
from starcast.llm.texts import MIX, mixed, per_text, window_hashes, word_hashes
from starcast.plans.common import materialize, sub
from starcast.session import job_folder

BLOCK = 1024  # shingles that are permuted at once
WEIGHT_SHINGLES = 2000  # shingles that weigh as much as one more member of a block
PACKED = 1 << 14  # weight of the blocks that a task takes at once
FIRST_BUCKETS = 3  # buckets of a document in the first step where they are split into blocks


@dataclass(frozen=True)
class Settings:
    """A link needs ``min_percent`` of the union shared; 32 bands of 2 permutations miss
    about 1 in 200,000 pairs at 75 percent and fewer above. Sets of three or four shingles
    miss about 1 in 20,000 there."""

    words: int = 5
    min_percent: int = 75
    permutations: int = 64
    permutations_per_band: int = 2
    block_rows: int = 1000  # members of a bucket that meet as many others at once


def shingles(text: str, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    words = word_hashes(text.encode(), lower=True)
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def min_max(found: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The smallest and the largest value under each permutation, as one row per permutation."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(len(multipliers), np.uint64)
    for start in range(0, len(found), BLOCK):
        permuted = multipliers[:, None] * found[start : start + BLOCK]
        np.minimum(least, permuted.min(axis=1), out=least)
        np.maximum(most, permuted.max(axis=1), out=most)
    return np.stack([least, most], axis=1)


def sketch(settings: Settings) -> Callable[[], Callable[[str], tuple]]:
    def prepare() -> Callable[[str], tuple]:
        multipliers = mixed(np.arange(1, settings.permutations + 1, dtype=np.uint64) * MIX) | np.uint64(1)
        per_band = 2 * settings.permutations_per_band

        def sketched(text: str) -> tuple:
            found = shingles(text, settings.words)
            if not len(found):
                return 0, None, None, None
            samples = min_max(found, multipliers).reshape(-1, per_band)
            marks = mixed(samples.ravel()).astype(np.uint8).tobytes()
            keys = np.arange(1, len(samples) + 1, dtype=np.uint64)
            for place in range(per_band):
                keys = mixed(keys * MIX + samples[:, place])
            return len(found), blake2b(found.tobytes(), digest_size=16).digest(), keys.view(np.int64), marks

        return sketched

    return prepare


def least_equal_marks(settings: Settings) -> float:
    """Equal marks that a pair worth comparing has at least.

    Each pair of marks is equal with a chance of the share that the sets have in common. Six
    standard deviations below the mean of the least similar links, fewer than one link in ten
    million is lost, which is far below what the bands miss.
    """
    share, n = settings.min_percent / 100, 2 * settings.permutations
    return share * n - 6 * (share * (1 - share) * n) ** 0.5


class Meetings:
    """The members of some meetings, each a row; a document may be in several."""

    def __init__(self, rows: pa.Table, settings: Settings):
        self.meeting, self.size, self.group, self.left, self.right = (
            rows[name].to_numpy() for name in ("meeting", "n_shingles", "component", "left", "right")
        )
        self.group = self.group.copy()
        self.marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(len(self.size), -1)
        self.settings, self.enough = settings, least_equal_marks(settings)

    def each(self) -> Iterator[np.ndarray]:
        order = np.argsort(self.meeting, kind="stable")
        yield from np.split(order, np.flatnonzero(np.diff(self.meeting[order])) + 1)

    def resembling(self, members: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each member on the left with those on the right that may be linked to it, the likeliest first."""
        others = members[self.right[members]]
        for place in members[self.left[members]].tolist():
            near = others[(self.group[others] != self.group[place]) & ((others > place) | ~self.left[others])]
            least, most = np.minimum(self.size[near], self.size[place]), np.maximum(self.size[near], self.size[place])
            near = near[100 * least >= self.settings.min_percent * most]
            if len(near):
                equal = np.count_nonzero(self.marks[near] == self.marks[place], axis=1)
                order = np.argsort(-equal, kind="stable")
                yield place, near[order[: np.count_nonzero(equal >= self.enough)]]


def promising(settings: Settings) -> Callable[[pa.Table], pa.Table]:
    """The members of meetings that resemble another one in a different group.

    Two documents count only in the first of the bands that they share.
    """

    def filtered(rows: pa.Table) -> pa.Table:
        meetings, found = Meetings(rows, settings), np.zeros(rows.num_rows, bool)
        band = rows["band"].to_numpy()
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        for members in meetings.each():
            for place, near in meetings.resembling(members):
                near = near[np.argmax(keys[near] == keys[place], axis=1) == band[place]]
                found[near] = True
                found[place] |= len(near) > 0
        return rows.filter(pa.array(found)).select(["meeting", "node", "component", "left", "right", "n_shingles", "marks"])

    return filtered


def confirmed(settings: Settings) -> Callable[[pa.Table], pa.Table]:
    """Links (``a``, ``b``) that join the groups of each meeting, confirmed on the full shingle sets."""

    def linked(rows: pa.Table) -> pa.Table:
        meetings, texts, node = Meetings(rows, settings), rows["text"], rows["node"].to_numpy()
        sets: dict[int, np.ndarray] = {}
        links = []

        def set_of(place: int) -> np.ndarray:
            if node[place] not in sets:
                sets[node[place]] = shingles(texts[place].as_py(), settings.words)
            return sets[node[place]]

        for members in meetings.each():
            group = meetings.group
            for place, near in meetings.resembling(members):
                while len(near):
                    other, near = int(near[0]), near[1:]
                    both = np.sort(np.concatenate([set_of(place), set_of(other)]), kind="stable")
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    if 100 * shared >= settings.min_percent * (len(both) - shared):
                        links.append((node[place], node[other]))
                        group[members[group[members] == group[other]]] = group[place]
                        near = near[group[near] != group[place]]
            sets = {} if sum(map(len, sets.values())) > PACKED * WEIGHT_SHINGLES // 16 else sets
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return linked


def links_of(meetings: DataFrame, nodes: DataFrame, texts: DataFrame, folder: str, settings: Settings) -> DataFrame:
    """Links between the groups that meet. ``meetings`` has a row per member: key, band, node,
    component, the blocks ``i`` and ``j`` that meet, and on which side of them the member is."""

    def packs(rows: DataFrame) -> Column:
        weight = rows.agg(F.sum(1 + F.col("n_shingles") / WEIGHT_SHINGLES)).first()[0] or 0
        return F.pmod("meeting", F.lit(1 + int(weight) // PACKED)).alias("pack")

    rows = meetings.join(nodes, "node").withColumn("meeting", F.xxhash64("key", "i", "j")).drop("key", "i", "j")
    kept = "meeting long, node long, component long, left boolean, right boolean, n_shingles long, marks binary"
    likely = materialize(rows.groupBy(packs(rows)).applyInArrow(promising(settings), kept), sub(folder, "likely"))
    with_text = likely.join(texts.hint("merge"), likely["node"] == texts["doc_id"]).drop("doc_id")
    return materialize(with_text.groupBy(packs(likely)).applyInArrow(confirmed(settings), "a long, b long"), sub(folder, "links"))


def first_meetings(shared: DataFrame, settings: Settings) -> DataFrame:
    """Each document with others of its largest bucket, or of several if those are split."""
    largest = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("weight"), "key"))
    blocks = F.ceil(F.col("weight") / settings.block_rows)
    block = F.pmod(F.xxhash64("node", "key"), blocks).cast("int")
    return shared.withColumn("place", largest).where((F.col("place") == 1) | ((F.col("place") <= FIRST_BUCKETS) & (blocks > 1))).select(
        "key", "band", "node", F.col("node").alias("component"), block.alias("i"), block.alias("j"), F.lit(True).alias("left"), F.lit(True).alias("right")
    )


def meetings_between_groups(shared: DataFrame, groups: DataFrame, folder: str, settings: Settings) -> DataFrame:
    """Every pair of documents that share a bucket and are in different groups meets.

    A bucket's largest group needs no comparison within itself, so the work grows with the
    members outside of it. Blocks are dealt by hash, so a bucket of any size spreads over tasks.
    """
    members = materialize(
        shared.select("key", "band", "node", "own").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")),
        sub(folder, "members"),
    )
    main = (
        members.groupBy("key", "component").agg(F.sum("own").alias("n")).groupBy("key")
        .agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
        .select(
            "key", F.col("main.component").alias("main"),
            F.ceil((F.col("n") - F.col("main.n")) / settings.block_rows).cast("int").alias("rest_blocks"),
            F.ceil(F.col("main.n") / settings.block_rows).cast("int").alias("main_blocks"),
        )
    )
    # Blocks of the rest come first. Each meets itself, the later ones and those of the largest group.
    in_main = F.col("component") == F.col("main")
    place = F.when(in_main, F.col("rest_blocks") + F.pmod(F.xxhash64("node"), "main_blocks")).otherwise(F.pmod(F.xxhash64("node"), "rest_blocks"))
    every = F.sequence(F.lit(0), F.col("rest_blocks") + F.col("main_blocks") - 1)
    rest = F.sequence(F.lit(0), F.col("rest_blocks") - 1)
    own = F.col("block")
    meetings = F.when(in_main, F.transform(rest, lambda i: F.struct(i.alias("i"), own.alias("j")))).otherwise(
        F.transform(every, lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    )
    return (
        members.join(main, "key").withColumn("block", place.cast("int"))
        .select("key", "band", "node", "component", "block", F.explode(meetings).alias("m"))
        .select("key", "band", "node", "component", "m.i", "m.j", (own == F.col("m.i")).alias("left"), (own == F.col("m.j")).alias("right"))
    )


def near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the group, and ``kept`` marks that document.
    """
    folder = job_folder(docs.sparkSession, "near_duplicates")
    texts = docs.select("doc_id", "text")
    sketches = materialize(
        texts.select("doc_id", per_text(sketch(settings), {"n_shingles": "long", "set": "binary", "keys": "array<long>", "marks": "binary"})("text").alias("s"))
        .select("doc_id", "s.*"),
        sub(folder, "sketches"),
    )
    sets = materialize(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("node")), sub(folder, "sets")
    )
    nodes = materialize(
        sketches.join(sets.select(F.col("node").alias("doc_id")), "doc_id").select(F.col("doc_id").alias("node"), "n_shingles", "keys", "marks"),
        sub(folder, "nodes"),
    )
    members = nodes.select(F.posexplode("keys").alias("band", "key"), "node", (1 + F.col("n_shingles") / WEIGHT_SHINGLES).alias("own"))
    buckets = members.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("own").alias("weight")).where("n > 1").drop("n")
    shared = materialize(members.join(buckets, "key"), sub(folder, "shared"))
    first = links_of(first_meetings(shared, settings), nodes, texts, sub(folder, "first"), settings)
    groups = materialize(connected_components(first, sub(folder, "components")), sub(folder, "groups"))
    rest = sub(folder, "rest")
    component = groups.select("node", "component")
    between = (
        links_of(meetings_between_groups(shared, groups, rest, settings), nodes, texts, rest, settings)
        .join(component.select(F.col("node").alias("a"), F.col("component").alias("of_a")), "a", "left")
        .join(component.select(F.col("node").alias("b"), F.col("component").alias("of_b")), "b", "left")
        .select(F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    )
    merged = connected_components(between, sub(rest, "components")).select(F.col("node").alias("group"), F.col("component").alias("whole"))
    named = materialize(
        sets.join(groups, "node", "left").select("set", F.coalesce("component", "node").alias("group"))
        .join(merged, "group", "left").select("set", F.coalesce("whole", "group").alias("component")),
        sub(folder, "named"),
    )
    return sketches.join(named, "set", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``."""
    folder = job_folder(docs.sparkSession, "without_near_duplicates")
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), sub(folder, "rows"))  # written, so the numbers stay
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), settings).select(
        F.col("doc_id").alias("__row"), F.col("component_id").alias("group")
    )
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    first = rows.select("__row", "doc_id").join(groups, "__row").groupBy("group").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.__row").alias("__row")), "__row", "left_semi").select(docs.columns)

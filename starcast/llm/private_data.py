"""Find personal data by its form, and learn from its surroundings to find more.

Email addresses, IP addresses, card numbers and phone numbers are found by their form. These
seed a bootstrap: the words around them are patterns, other strings rich in digits are
candidates, and both hang together in a graph. A pattern is as trustworthy as the share of
known identifiers among what it stands near; a candidate is as trustworthy as its best
pattern. After a few rounds, candidates above a limit count as identifiers too.

Everything is a SQL expression or a join, with no Python on the executors. No form can match
across a line end or start in the middle of what it would match, so each search is linear.

Defined cases: a null or empty text has no spans; positions count code points, the end is
exclusive; spans of different kinds may overlap; rows with the same ``doc_id`` and text get
equal spans, and a null ``doc_id`` counts as one of its own. In :func:`redacted` overlapping spans are replaced together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.plans.common import materialize, sub
from starcast.session import job_folder

# Each form starts where the text allows its longest match, or right after the match before.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9])[A-Za-z]{0,4}+-?[0-9](?:[/.:-]?[A-Za-z0-9])*+"
REJECTED = r"^[0-9]{13,19}$"  # of a card number's length, but without its check digit
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone")
SPAN = "struct<kind: string, start: int, end: int, text: string, before: string, after: string>"


@dataclass(frozen=True)
class Settings:
    """A pattern counts from ``min_instances`` different strings on; ``min_digits`` make a candidate."""

    rounds: int = 3
    min_instances: int = 5
    min_confidence: float = 0.8
    min_digits: int = 5
    context_chars: int = 40


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.transform(
        F.split(F.reverse(number), ""),
        lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise(digit.cast("int") * 2 - F.when(digit >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, x: total + x) % 10 == 0


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def totals_before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of ``values``, what ``combine`` makes of 0 and those before it.

    Every step copies the list it adds to. Lists of about the square root's length keep that
    short: totals run within each of them and then over their ends.
    """

    def run(steps: Column) -> Column:
        return F.aggregate(steps, F.array(F.lit(0)), lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x)))

    def in_parts(all_values: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(all_values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(all_values), size)
        parts = F.transform(starts, lambda start: run(F.slice(all_values, start, size)))
        return bound(parts, lambda own: F.flatten(F.zip_with(
            own, F.slice(run(F.transform(own, lambda part: F.element_at(part, -1))), 1, F.size(own)),
            lambda part, before: F.transform(F.slice(part, 1, F.size(part) - 1), lambda x: combine(before, x)),
        )))

    return bound(values, lambda x: F.when(F.size(x) > 0, in_parts(x)).otherwise(F.array().cast("array<int>")))


def spans(text: Column, kind: str, form: str, context_chars: int) -> Column:
    """Every match of a form in order, with its position and the text beside it.

    Splitting the text at the matches gives what lies between them, and lengths add up to
    positions.
    """
    between, found = F.split(text, form, -1), F.regexp_extract_all(text, F.lit(form), F.lit(0))
    steps = F.zip_with(found, between, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    afters = F.slice(between, 2, F.greatest(F.size(between) - 1, F.lit(0)))
    steps = F.zip_with(steps, afters, lambda step, after: F.struct(step["match"].alias("match"), step["gap"].alias("gap"), after.alias("after")))
    steps = F.filter(steps, lambda step: step["match"].isNotNull())

    def placed(step: Column, before: Column) -> Column:
        start = before + F.length(step["gap"])
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(step["match"])).alias("end"), step["match"].alias("text"),
            F.substring(step["gap"], -context_chars, context_chars).alias("before"),
            F.substring(step["after"], 1, context_chars).alias("after"),
        )

    def at_places(found: Column) -> Column:
        lengths = F.transform(found, lambda step: F.length(step["gap"]) + F.length(step["match"]))
        return F.zip_with(found, totals_before(lengths, lambda x, y: x + y), placed)

    return bound(steps, at_places)


def where_present(text: Column, mark: str, found: Column) -> Column:
    """``found`` where a text has what the form needs, and no spans elsewhere."""
    return F.when(text.rlike(mark), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_forms(text: Column, context_chars: int) -> Column:
    """Spans of the four forms, by kind and then by position."""

    def search(kind: str, form: str, mark: str) -> Column:
        return where_present(text, mark, spans(text, kind, form, context_chars))

    parts = [BYTE] * 4
    return F.concat(
        search("email", EMAIL, "@"),
        F.filter(search("ip", IP, r"[0-9]\.[0-9]"), lambda x: x["text"].rlike(r"^" + r"\.".join(parts) + "$")),
        F.filter(search("card", CARD, r"[0-9](?:[\x20-]?[0-9]){12}"), lambda x: passes_luhn(digits(x["text"]))),
        F.filter(search("phone", PHONE, r"\+[0-9]"), lambda x: F.length(digits(x["text"])).between(9, 15)),
    )


def apart(found: Column, known: Column) -> Column:
    """Those of ``found``, which don't overlap each other, that overlap no ``known`` span.

    In order of their starts, a span meets a known one before it if the furthest end so far
    lies beyond its start, and one after it if the very next span is known and starts early.
    """

    def checked(events: Column) -> Column:
        furthest = totals_before(F.transform(events, lambda x: F.when(x["known"], x["end"]).otherwise(0)), lambda x, y: F.greatest(x, y))
        following = F.slice(events, 2, F.size(events))
        met_before = F.zip_with(events, furthest, lambda x, end: F.struct(x.alias("x"), (end > x["start"]).alias("met")))
        met = F.zip_with(met_before, following, lambda x, after: F.struct(
            x["x"].alias("x"), (x["met"] | F.coalesce(after["known"] & (after["start"] < x["x"]["end"]), F.lit(False))).alias("met")
        ))
        return F.transform(F.filter(met, lambda x: ~x["x"]["known"] & ~x["met"]), lambda x: x["x"]["span"])

    def events(of: Column, are_known: bool) -> Column:
        # Known spans come first among those with one start.
        return F.transform(of, lambda x: F.struct(x["start"].alias("start"), F.lit(not are_known).alias("later"), x["end"].alias("end"), F.lit(are_known).alias("known"), x.alias("span")))

    return F.when(F.size(known) == 0, found).otherwise(bound(F.array_sort(F.concat(events(found, False), events(known, True))), checked))


def candidates(text: Column, known: Column, settings: Settings) -> Column:
    """Other strings rich in digits, outside the known spans."""
    mark = r"[0-9](?:[/.:-]?[A-Za-z0-9]){%d}" % (settings.min_digits - 1)
    rich = F.filter(
        where_present(text, mark, spans(text, "context", CANDIDATE, settings.context_chars)),
        lambda x: (F.length(digits(x["text"])) >= settings.min_digits) & ~x["text"].rlike(REJECTED),
    )
    return bound(rich, lambda found: apart(found, known))


def context_words(found: DataFrame) -> DataFrame:
    """``text``, ``seed``, ``pattern`` and ``beside`` for each word near a span.

    The pattern tells the side of the word. Words near a string but not beside it are
    evidence against their patterns: common words are mostly that, telling ones are not.
    """
    before, after = (F.filter(F.split(F.lower(side), r"\s+"), lambda word: word != "") for side in ("before", "after"))
    words = F.concat(
        F.transform(before, lambda word, i: F.struct(F.concat(F.lit("< "), word).alias("pattern"), (i == F.size(before) - 1).alias("beside"))),
        F.transform(after, lambda word, i: F.struct(F.concat(word, F.lit(" >")).alias("pattern"), (i == 0).alias("beside"))),
    )
    return found.select("text", (F.col("kind") != "context").alias("seed"), F.explode(words).alias("word")).select("text", "seed", "word.*")


def trusted_candidates(found: DataFrame, folder: str, settings: Settings) -> DataFrame:
    """The candidates (``text``) that their patterns make identifiers.

    ``found`` has a row per known or candidate span. Edges of the graph are counted once per
    pattern and string, so a frequent pair weighs no more than a rare one.
    """
    edges = materialize(context_words(found).distinct(), sub(folder, "edges"))
    trust = edges.select("text", F.col("seed").cast("double").alias("trust")).distinct()
    for step in range(settings.rounds):
        patterns = materialize(
            edges.join(trust.select("text", "trust"), "text").groupBy("pattern")
            .agg(F.avg(F.when(F.col("beside"), F.col("trust")).otherwise(0.0)).alias("confidence"), F.count(F.lit(1)).alias("n"))
            .where((F.col("n") >= settings.min_instances) & (F.col("confidence") > 0)),
            sub(folder, f"patterns_{step}"),
        )
        best = F.coalesce(F.max("confidence"), F.lit(0.0))
        trust = materialize(
            edges.where("beside").join(patterns, "pattern", "left").groupBy("text", "seed")
            .agg(best.alias("best")).select("text", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("best")).alias("trust")),
            sub(folder, f"trust_{step}"),
        )
    return trust.where(~F.col("seed") & (F.col("trust") >= settings.min_confidence)).select("text").distinct()


def find_private_data(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text), and the spans ``known`` and ``learned`` of each row."""
    folder = job_folder(docs.sparkSession, "private_data")
    text = F.coalesce("text", F.lit(""))
    known = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key")).withColumn(
        "known", known_forms(F.col("text"), settings.context_chars)
    )
    rows = materialize(
        known.select("doc_id", "text_key", "known", candidates(F.col("text"), F.col("known"), settings).alias("other")), sub(folder, "rows")
    )
    found = rows.select(F.explode(F.concat("known", "other")).alias("span")).select("span.*")
    trusted = trusted_candidates(found, folder, settings)
    learned = (
        rows.select("doc_id", "text_key", F.explode("other").alias("span")).distinct()
        .join(trusted, F.col("span.text") == trusted["text"])
        .groupBy(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).agg(F.array_sort(F.collect_list("span")).alias("learned"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key"))
    return rows.join(learned, same, "left").select(
        "doc_id", "text_key", "known", F.coalesce("learned", F.array().cast(f"array<{SPAN}>")).alias("learned")
    )


def written(found: Column) -> Column:
    """Spans as comma-separated ``kind:start:end``."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def replaced(text: Column, found: Column) -> Column:
    """``text`` with every span, or run of overlapping ones, replaced by its kind in brackets."""
    ordered = F.array_sort(F.transform(found, lambda x: F.struct(x["start"], x["end"], x["kind"])))

    def add(state: Column, x: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        apart = F.array_append(state["parts"], F.concat(gap, F.lit("["), F.upper(x["kind"]), F.lit("]")))
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"),
            F.when(x["start"] >= state["at"], apart).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = F.length(text)
    return F.aggregate(
        ordered, start, add, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, rest))
    )


def redacted(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; ``n_chars`` follows the text."""
    found = find_private_data(docs, settings).where("size(known) + size(learned) > 0").dropDuplicates(["doc_id", "text_key"])
    spans_of = found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.concat("known", "learned").alias("__spans"))
    joined = docs.join(spans_of, docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("__key")), "left")
    out = joined.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(replaced(F.col("text"), F.col("__spans"))))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)

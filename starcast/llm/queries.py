"""The operators applied to the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import collocations, lattice_scores, line_rules, manifest, near_duplicates, piece_encoding, private_data, secret_scan, sharding, source_mix, text_quality, vector_search, warc_archive
from starcast.llm.texts import read_table
from starcast.plans.common import materialize, sub
from starcast.session import job_folder


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to the standard weights takes."""
    mix = source_mix.mix(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether line-first cleaning keeps it."""
    judged = line_rules.judge_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*").drop("clean_text")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in every document."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", secret_scan.find_secrets("text").alias("found")).select("doc_id", "found.*")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then describe each record as read back from the archives."""
    target = job_folder(spark, "page_archives")
    pages = warc_archive.with_revisits(read_table(spark, folder, "pages"))
    manifest = materialize(warc_archive.write_archives(pages, sub(target, "archives")), sub(target, "manifest"))
    return warc_archive.read_archives(manifest)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from about six in seven of them."""
    docs = read_table(spark, folder, "documents")
    return lattice_scores.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The subword ids of every document, and whether they decode to its text."""
    encoded = piece_encoding.encode(read_table(spark, folder, "documents").select("doc_id", "text"))
    same = piece_encoding.decoder()("ids") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("decodes"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document; a quarter of the labels is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = text_quality.quality_score(docs, text_quality.fit(docs, labels))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return vector_search.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = private_data.find_private_data(read_table(spark, folder, "documents"))
    counts = [
        F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS
    ]
    base = private_data.written(F.col("known"))
    every = private_data.written(F.concat("known", "learned"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), every.alias("spans"))


def membership_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Hash and proof of every document; a fifth is checked with its text in lower case, to show that changes are caught."""
    docs = read_table(spark, folder, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return manifest.prove(docs, F.when(changed, manifest.leaf_hash(text=lower)).otherwise(manifest.leaf_hash()))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two or three words in each language."""
    return collocations.mine_phrases(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shuffled shards of equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = sharding.deal(docs, ["doc_id", "text_crc32"], 24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Prepare the documents of a folder for training a language model.

Five stages follow each other; each works on all that the one before has kept:

1. clean documents line by line and drop those that aren't worth keeping;
2. keep one document of each group of near-duplicates;
3. replace personal data by its kind;
4. mix the sources to the standard weights, which drops some documents and repeats others;
5. encode the texts as subword ids.

``run`` writes each stage's result to the shared folder and reads it again, so a lost
executor never sets back more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.llm import line_rules, near_duplicates, piece_encoding, private_data, source_mix
from starcast.llm.texts import read_table
from starcast.plans.common import materialize, sub
from starcast.session import job_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that failed."""
    return line_rules.clean_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without their near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return private_data.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the subword ids of their texts in ``ids``."""
    return piece_encoding.encode(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("subword ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    folder = job_folder(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), sub(folder, f"stage_{i}"))
    return docs

"""Prepares a document collection for language-model training.

Toxic documents and near duplicates go, repeated passages are cut out, the
sources are mixed to their target weights, and the result is tokenized. Every
stage is written as Parquet under the shared checkpoint folder and read again
by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhall.llm import bpe, jobs, mixing, near_duplicates, repeated_passages, toxicity
from tallyhall.llm.common import materialise, table


def _with_text_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, as long as the text now is."""
    return (docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else docs).select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic."""
    model = jobs.toxicity_model(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < jobs.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every near-duplicate group."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; those that have nothing else go."""
    cut = repeated_passages.without_repeats(docs)
    return _with_text_length(cut.where("removed_words = 0 or trim(text) != ''"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the amounts that the sources' target weights ask for."""
    return _with_text_length(mixing.mixed_documents(docs), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id, source, n_tokens, ids`` (packed 32-bit integers)."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = docs.select("doc_id", "source", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return ids.select("doc_id", "source", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs

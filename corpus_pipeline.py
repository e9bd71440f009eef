"""Prepare a corpus of documents for training, stage by stage.

Each stage takes the documents its predecessor kept and returns documents
with the same columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import bpe, languages, lines, mixing, similar
from linkrank.llm.columns import unused_name
from linkrank.llm.linking import small
from linkrank.session import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled ones teach; ``lang`` becomes the prediction."""
    return languages.with_language(docs, languages.fit(docs)).where(F.col("lang") != languages.UNKNOWN)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each line; documents left without a word go."""
    left = lines.without_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    groups = similar.similar_documents(docs)
    # The copies are fewer than the documents that stay, so these needn't be shuffled.
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(small(copies), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    key, times = unused_name(docs, "mixed_id"), unused_name(docs, "times")
    copies = mixing.mix(docs).where("copies > 0").select(F.col("doc_id").alias(key), F.col("copies").cast("int").alias(times)).dropDuplicates([key])
    joined = docs.join(copies, F.col("doc_id") == F.col(key))
    return joined.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, as packed 32-bit numbers."""
    return bpe.encode(docs, bpe.default_vocabulary()).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unique_lines),
    ("near-copy removal", one_of_each_group),
    ("source mixing", mixed_sources),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""The corpus pipeline: from raw documents to token ids of a weighted, deduplicated mix.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import bpe, language, line_dedup, mixing, near_duplicates
from claimlens.llm.common import documents
from claimlens.session import shared_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the labelled languages."""
    return language.keep_known(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop long lines that five or more documents share, except in the last of them."""
    return line_dedup.drop_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or sample documents so that sources supply their target shares."""
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text; ``intact`` says whether the ids decode to the very same bytes."""
    encoded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"),
                          bpe.encode(spark, F.col("text")).alias("token_ids"))
    return (encoded.withColumn("intact", bpe.decode(spark, F.col("token_ids")) == F.encode("text", "UTF-8"))
            .select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "intact"))


STAGES = [
    ("language", known_language),
    ("line dedup", shared_lines),
    ("near-duplicates", near_copies),
    ("mixing", weighted_mix),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    folder = f"{shared_root(spark)}/claimlens/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

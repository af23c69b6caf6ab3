"""Corpus operators applied to the tables of a data folder, reported per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (bpe, collocations, filter_audit, language, line_dedup, mixing, near_duplicates, quality,
                           suffix_dedup, token_counts)
from claimlens.llm.common import cut, documents
from claimlens.sources.tables import read_table


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with the 50k byte-level vocabulary and decode it again."""
    ids = documents(spark, data_dir).select("doc_id", bpe.encode(spark, F.col("text")).alias("ids"))
    return (ids.withColumn("decoded", bpe.decode(spark, F.col("ids")))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir).withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = language.train(docs.where("not held_out").select("text", "lang"))
    return (docs.select("doc_id", "held_out", language.predict(spark, model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document contributes when sources are mixed 5 : 2 : 1."""
    sized = cut(mixing.sizes(documents(spark, data_dir)))
    return (mixing.with_copies(sized, mixing.sampling_plan(sized))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    "source", "copies"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, base test and weakly supervised verdict."""
    judged = quality.judge(documents(spark, data_dir).select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "p_good")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to at least 85 percent."""
    found = near_duplicates.near_duplicates(documents(spark, data_dir), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the lines that five or more share."""
    kept = line_dedup.drop_lines(documents(spark, data_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without 200-byte passages that occur elsewhere too."""
    return (suffix_dedup.remove_repeats(documents(spark, data_dir))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove at each step of all 120 orders, per language."""
    return filter_audit.audit(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language."""
    return collocations.collocations(documents(spark, data_dir))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return (documents(spark, data_dir)
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                    token_counts.count_tokens(spark, F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 512))

"""Readers for the landed tables of a data folder.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part files).
Tables are read with their declared schema so column pruning and filter pushdown reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_claim_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_feed")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claim_revisions")


def read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


def read_triage_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "triage_scores")

"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import ensure_checkpoint_dir, stored
from claimlens.sources.tables import read_table

__all__ = ["BLANKS", "LOWER", "UPPER", "WORD_BREAK", "cut", "documents", "lower_ascii", "stored"]

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"          # the characters that separate words
WORD_BREAK = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, whatever the locale."""
    return F.translate(text, UPPER, LOWER)


def cut(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint on storage that all executors share."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()

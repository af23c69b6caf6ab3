"""Versions of records with their validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.intake import latest_per_key
from claimlens.session import ensure_checkpoint_dir

MANY_ROWS = 10_000                  # rows of a key that one task may hold


def neighbour(df: DataFrame, key: str, at: str, value: Column, name: str, before: bool) -> DataFrame:
    """Add ``name``: ``value`` of the row before (or after) in the order of ``at``, null if there is none.

    Rows of a key are looked through month by month, and each month's outermost row is handed
    to the next month that has any, so no task holds all rows of a key that has very many.
    """
    keyed = df.withColumns({"_month": F.trunc(at, "month"), "_value": F.struct(value.alias("v"))})
    step, edge = (F.lag, F.max_by) if before else (F.lead, F.min_by)
    months = keyed.groupBy(key, "_month").agg(edge("_value", at).alias("_edge"))
    outer = months.select(key, "_month", step("_edge").over(Window.partitionBy(key).orderBy("_month")).alias("_outer"))
    inner = keyed.withColumn("_inner", step("_value").over(Window.partitionBy(key, "_month").orderBy(at)))
    return (inner.join(outer, [key, "_month"]).withColumn(name, F.coalesce("_inner", "_outer")["v"])
            .drop("_month", "_value", "_inner", "_outer"))


def differences(values: Sequence[str]) -> Column:
    """Names of the columns that differ from the row in ``_before``, sorted; empty if there is none."""
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in sorted(values)]))
    return F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(differing)


def versions(df: DataFrame, key: str, at: str, tiebreak: Sequence[str], many_rows: int = MANY_ROWS) -> DataFrame:
    """One row per key and version: version (from 1), valid_from, valid_to, changed, and the values.

    Of rows equal in ``key`` and ``at`` the one greatest in ``tiebreak`` counts.  A row that
    equals the one before it in all other columns (null equals null) starts no new version.
    valid_to is null for the last version; ``changed`` names the columns that differ from the
    version before, sorted, and is empty for the first.

    The rows of a key meet in one task, so whole records are shuffled once.  Only keys with more
    than ``many_rows`` rows are spread over several tasks, by month.
    """
    ensure_checkpoint_dir(df.sparkSession)
    busy = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > many_rows).select(F.col(key).alias("_busy")).checkpoint()
    if busy.isEmpty():
        return versions_by_key(df, key, at, tiebreak)
    same = F.col(key).eqNullSafe(F.col("_busy"))
    return (versions_by_key(df.join(F.broadcast(busy), same, "left_anti"), key, at, tiebreak)
            .unionByName(versions_by_month(df.join(F.broadcast(busy), same, "left_semi"), key, at, tiebreak)))


def versions_by_key(df: DataFrame, key: str, at: str, tiebreak: Sequence[str]) -> DataFrame:
    """The versions of keys with few rows each."""
    values = [c for c in df.columns if c not in (key, at, *tiebreak)]
    in_order = Window.partitionBy(key).orderBy(at)
    rows = latest_per_key(df.repartition(key), [key, at], tiebreak)
    starts = (rows.withColumn("_before", F.lag(F.struct(*values)).over(in_order)).withColumn("changed", differences(values))
              .where(F.col("_before").isNull() | (F.size("changed") > 0)))
    return starts.select(key, F.row_number().over(in_order).cast("int").alias("version"), F.col(at).alias("valid_from"),
                         F.lead(at).over(in_order).alias("valid_to"), "changed", *values)


def versions_by_month(df: DataFrame, key: str, at: str, tiebreak: Sequence[str]) -> DataFrame:
    """The versions of keys with very many rows, which no task holds all at once."""
    values = [c for c in df.columns if c not in (key, at, *tiebreak)]
    rows = latest_per_key(df, [key, at], tiebreak).drop(*tiebreak)
    compared = neighbour(rows, key, at, F.struct(*values), "_before", before=True)
    starts = (compared.withColumn("changed", differences(values)).where(F.col("_before").isNull() | (F.size("changed") > 0))
              .drop("_before").checkpoint())
    dated = neighbour(starts, key, at, F.col(at), "valid_to", before=False).withColumn("_month", F.trunc(at, "month"))
    counts = starts.groupBy(key, F.trunc(at, "month").alias("_month")).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_month", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    number = F.row_number().over(Window.partitionBy(key, "_month").orderBy(at))
    return (dated.withColumn("_number", number).join(offsets, [key, "_month"])
            .select(key, (F.col("_offset") + F.col("_number")).cast("int").alias("version"), F.col(at).alias("valid_from"),
                    "valid_to", "changed", *values))

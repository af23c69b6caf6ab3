"""Running totals in a sort order within groups, without a window over whole groups.

A window partitioned only by group would sort every row of a group in one task; a group
holding a third of the table would then run on one core.  Instead each group's values
are cut into equal-frequency buckets by approximate quantiles.  Bucket totals are small
(groups x buckets rows) and give each bucket its offset; the running sum inside a
bucket then runs in a window partitioned by (group, bucket).  The result is exact: the
quantiles only decide where buckets split, not what is summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def with_buckets(df: DataFrame, group: Sequence[str], order_col: str,
                 buckets: int = DEFAULT_BUCKETS, accuracy: int = 10000) -> DataFrame:
    """Add ``_bucket``: 0-based, non-decreasing in ``order_col`` within each group, equal
    values always in the same bucket, about equally many rows per bucket."""
    group = list(group)
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*group).agg(
        F.percentile_approx(F.col(order_col).cast("double"), fractions, accuracy).alias("_bounds"))
    bucket = F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(order_col))), F.lit(0))
    return df.join(bounds, group).withColumn("_bucket", bucket).drop("_bounds")


def running_totals(df: DataFrame, group: Sequence[str], order_col: str, cols: Sequence[str],
                   descending: bool = True, buckets: int = DEFAULT_BUCKETS,
                   lead_cols: Sequence[str] = (), tiebreak: str | None = None) -> DataFrame:
    """Add ``cum_<c>`` for every c in ``cols``: the sum of ``c`` over rows of the group at
    or before this row in the order of ``order_col`` (descending by default).

    ``df`` must have one row per (group, order value), or per (group, order value,
    ``tiebreak``) when a tie-break column is given.  For every c in ``lead_cols`` the
    value of c in the next row of the order is added as ``next_<c>`` (null for the last).
    """
    group = list(group)
    keyed = with_buckets(df, group, order_col, buckets)
    gb = [*group, "_bucket"]
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    row_order = [F.col(order_col).desc() if descending else F.col(order_col).asc()]
    if tiebreak:
        row_order.append(F.col(tiebreak).desc() if descending else F.col(tiebreak).asc())

    # Per-bucket totals, and the first row of each bucket for lead values across edges.
    first = F.max_by if descending else F.min_by
    first_key = F.struct(order_col, tiebreak) if tiebreak else F.col(order_col)
    bucket_aggs = [F.sum(c).alias(f"_tot_{c}") for c in cols]
    bucket_aggs += [first(F.col(c), first_key).alias(f"_first_{c}") for c in lead_cols]
    per_bucket = keyed.groupBy(*gb).agg(*bucket_aggs)
    w_buckets = Window.partitionBy(*group).orderBy(bucket_order)
    before = w_buckets.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *gb,
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in cols],
        *[F.lead(f"_first_{c}").over(w_buckets).alias(f"_nextb_{c}") for c in lead_cols])

    w_rows = Window.partitionBy(*gb).orderBy(*row_order)
    upto = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = keyed.join(offsets, gb)
    out = out.withColumns({f"cum_{c}": F.col(f"_off_{c}") + F.sum(c).over(upto) for c in cols})
    out = out.withColumns({f"next_{c}": F.coalesce(F.lead(c).over(w_rows), F.col(f"_nextb_{c}"))
                           for c in lead_cols})
    return out.drop("_bucket", *[f"_off_{c}" for c in cols], *[f"_nextb_{c}" for c in lead_cols])


def row_position(df: DataFrame, group: Sequence[str], order_col: str, descending: bool = True,
                 buckets: int = DEFAULT_BUCKETS, name: str = "position",
                 tiebreak: str | None = None) -> DataFrame:
    """1-based position of each row within its group in the order of ``order_col`` (then
    ``tiebreak``), computed with bucketed offsets."""
    counted = df.withColumn("_one", F.lit(1))
    out = running_totals(counted, group, order_col, ["_one"], descending, buckets,
                         tiebreak=tiebreak)
    return out.withColumn(name, F.col("cum__one").cast("long")).drop("_one", "cum__one")


"""From landed claim records to cleaned claims: one current, parsed, imputed and
labelled row per policy.

The current row per policy is chosen with an aggregate, ``max(struct(order..., rest...))``
grouped by policy.  The aggregate combines rows map-side before the shuffle, so a
policy delivered millions of times costs one partial row per task, unlike a window
that would sort every copy of a hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.amounts import parse_amount
from claimlens.functions.features import flag

# A claim counts as approved only on this exact status text.
APPROVED = "Approved Death Claim"
REPUDIATED = "Repudiate Death"

# Order that picks the current record of a policy: latest landing, then the greater
# file name, then the greater line number.
CURRENT_ORDER = ("landed_at", "feed_file", "line_no")

CLEANED_COLUMNS = [
    "policy_no", "pi_name", "pi_gender", "sum_assured", "zone", "payment_mode", "early_non",
    "pi_occupation", "medical_nonmed", "pi_state", "reason_for_claim", "pi_age",
    "pi_annual_income", "policy_status", "income_missing", "claim_status", "decided_at",
]


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (compared left to right).

    Rows equal in ``key`` and ``order`` must be identical copies; they collapse to one.
    Columns keep their input order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest]))
    return (df.groupBy(*keys).agg(packed.alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c)
                               for c in df.columns if c not in keys]))


def current_rows(feed: DataFrame) -> DataFrame:
    """The current claim_feed record of every policy; exact re-deliveries collapse."""
    return latest_per_key(feed, "policy_no", CURRENT_ORDER)


def binary_label(col: Column | str = "policy_status", positive: str = APPROVED) -> Column:
    """1 only on an exact match with ``positive``; other text, variants and null give 0."""
    col = F.col(col) if isinstance(col, str) else col
    return flag(col.eqNullSafe(F.lit(positive)))


def fill_constant(df: DataFrame, cols: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Replace nulls in ``cols`` by ``value``; non-null values stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def medians_of(df: DataFrame, cols: Sequence[str], exact: bool = True,
               accuracy: int = 100000) -> Column:
    """Whole-table medians of ``cols`` as one struct-valued scalar subquery.

    Exact mode uses Spark's ``median`` (even counts average the two middle values); its
    partial aggregates hold one counter per distinct value, which suits rounded money
    amounts.  Approximate mode uses ``percentile_approx`` with bounded memory, for
    columns with very many distinct values.
    """
    def agg(c):
        return F.median(c) if exact else F.percentile_approx(c, 0.5, accuracy)
    return df.select(F.struct(*[agg(c).cast("double").alias(c) for c in cols])).scalar()


def impute_median(df: DataFrame, cols: Sequence[str], exact: bool = True,
                  median_names: dict[str, str] | None = None,
                  accuracy: int = 100000) -> DataFrame:
    """Fill nulls of ``cols`` with each column's whole-table median.

    When ``median_names`` maps a column to a name, the median is also kept as a column.
    A column without any non-null value keeps its nulls.
    """
    out = df.withColumn("_medians", medians_of(df, cols, exact, accuracy))
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_medians.{c}")) for c in cols})
    if median_names:
        out = out.withColumns({name: F.col(f"_medians.{c}") for c, name in median_names.items()})
    return out.drop("_medians")


def parse_claim(current: DataFrame) -> DataFrame:
    """Parse amounts, flag missing income, fill the reason and label the outcome.

    Works on any subset of the record columns: derived columns appear when their source
    column is present, so jobs that need few columns read only those.
    """
    present = set(current.columns)
    derived = {
        "sum_assured": parse_amount("sum_assured"),
        "reason_for_claim": F.coalesce(F.col("reason_for_claim"), F.lit("Unknown")),
        "pi_annual_income": parse_amount("pi_annual_income"),
        "income_missing": parse_amount("pi_annual_income").isNull().cast("int"),
        "claim_status": binary_label("policy_status"),
    }
    sources = {"income_missing": "pi_annual_income", "claim_status": "policy_status"}
    cols = []
    for name in CLEANED_COLUMNS:
        if sources.get(name, name) not in present:
            continue
        cols.append(derived[name].alias(name) if name in derived else F.col(name))
    return current.select(*cols)


def clean_claims(current: DataFrame, exact_median: bool = True) -> DataFrame:
    """Cleaned claims from current records (see :func:`current_rows`).

    Amounts are parsed, income_missing is set before imputation, both amounts are
    imputed with the median over all current rows, a null reason becomes 'Unknown' and
    claim_status is the binary label.  Every other column passes through unchanged.
    """
    parsed = parse_claim(current)
    amounts = [c for c in ("sum_assured", "pi_annual_income") if c in parsed.columns]
    return impute_median(parsed, amounts, exact=exact_median) if amounts else parsed


def clean_with_medians(current: DataFrame, sum_assured_median: float | None,
                       income_median: float | None) -> DataFrame:
    """Cleaned claims from current records with given fill values for the amounts (used
    when the medians are kept up to date elsewhere, as in the streaming intake)."""
    parsed = parse_claim(current)
    return parsed.withColumns({
        "sum_assured": F.coalesce(F.col("sum_assured"), F.lit(sum_assured_median).cast("double")),
        "pi_annual_income": F.coalesce(F.col("pi_annual_income"), F.lit(income_median).cast("double")),
    })


def cleaned_claims_from_feed(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned claims straight from claim_feed records.

    With ``columns`` only those record columns (plus the policy and the ordering keys)
    are carried, so the scan reads only them; since the ordering keys identify a record,
    the choice of current record does not change.
    """
    if columns is not None:
        keep = dict.fromkeys(["policy_no", *CURRENT_ORDER, *columns])
        feed = feed.select(*[c for c in keep if c in feed.columns])
    return clean_claims(current_rows(feed))

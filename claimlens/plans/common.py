"""Shared steps of the named jobs: reading a data folder into cleaned claims and
writing result tables."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import __version__
from claimlens.operators.intake import CURRENT_ORDER, cleaned_claims_from_feed, current_rows
from claimlens.operators.screen import with_bins
from claimlens.session import output_root
from claimlens.sources.tables import read_claim_feed


def current_claims(spark: SparkSession, data_dir: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """The current claim_feed record per policy (only ``columns`` when given)."""
    feed = read_claim_feed(spark, data_dir)
    if columns is not None:
        keep = dict.fromkeys(["policy_no", *CURRENT_ORDER, *columns])
        feed = feed.select(*keep)
    return current_rows(feed)


def cleaned_claims(spark: SparkSession, data_dir: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned claims (one row per policy) computed from the folder's claim_feed; with
    ``columns``, only those record columns are read and cleaned."""
    return cleaned_claims_from_feed(read_claim_feed(spark, data_dir), columns)


def binned_claims(spark: SparkSession, data_dir: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Cleaned claims with age, income and cover groups."""
    return with_bins(cleaned_claims(spark, data_dir, columns))


def table_location(spark: SparkSession, data_dir: str, name: str,
                   out_dir: str | None = None) -> str:
    return f"{(out_dir or output_root(spark, data_dir)).rstrip('/')}/{name}"


def write_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``location``, replacing any earlier version, and
    return the written table.  Reading back cuts the lineage of the job."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return df.sparkSession.read.parquet(location)


def published(spark: SparkSession, folder: str, build: Callable[[str], None]) -> str:
    """Path of a complete result in ``folder``; ``build(path)`` makes one if there is none.

    A result has a path of its own and counts once ``build`` has returned and a marker is
    written.  So readers never see half a result, and one that is interrupted is made anew.
    """
    def complete() -> str | None:
        try:
            names = [r.name for r in spark.read.schema("name string").parquet(f"{folder}/*/complete").collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            names = []
        return f"{folder}/{min(names)}" if names else None

    found = complete()
    if found is None:
        name = uuid.uuid4().hex
        build(f"{folder}/{name}")
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.parquet(f"{folder}/{name}/complete")
        found = complete()
    return found


def fingerprint(df: DataFrame) -> str:
    """A short text that differs for tables with different rows, whatever their order."""
    r = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return hashlib.sha1(f"{__version__} {df.columns} {r.n} {r.h}".encode()).hexdigest()[:16]


# Reference SQL (DuckDB dialect) for the cleaned and binned claims, used to check the
# jobs against an independent engine.  Query texts elsewhere continue this WITH list.
CLEANED_CLAIMS_SQL = r"""WITH current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_no
                                 ORDER BY landed_at DESC, feed_file DESC, line_no DESC) AS rn
    FROM claim_feed) WHERE rn = 1
),
amount_text AS (
  SELECT *,
         regexp_replace(replace(sum_assured, ',', ''), '^\s+|\s+$', '', 'g') AS sa_txt,
         regexp_replace(replace(pi_annual_income, ',', ''), '^\s+|\s+$', '', 'g') AS inc_txt
  FROM current_rows
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(sa_txt, '-?[0-9]+(\.[0-9]+)?')
                   AND TRY_CAST(sa_txt AS DOUBLE) <> 0 THEN TRY_CAST(sa_txt AS DOUBLE) END AS sa_num,
         CASE WHEN regexp_full_match(inc_txt, '-?[0-9]+(\.[0-9]+)?')
                   AND TRY_CAST(inc_txt AS DOUBLE) <> 0 THEN TRY_CAST(inc_txt AS DOUBLE) END AS inc_num
  FROM amount_text
),
medians AS (
  SELECT median(sa_num)::DOUBLE AS sa_median, median(inc_num)::DOUBLE AS inc_median FROM parsed
),
cleaned_claims AS (
  SELECT policy_no, pi_name, pi_gender,
         coalesce(sa_num, sa_median) AS sum_assured,
         zone, payment_mode, early_non, pi_occupation, medical_nonmed, pi_state,
         coalesce(reason_for_claim, 'Unknown') AS reason_for_claim,
         pi_age,
         coalesce(inc_num, inc_median) AS pi_annual_income,
         policy_status,
         CASE WHEN inc_num IS NULL THEN 1 ELSE 0 END AS income_missing,
         CASE WHEN policy_status = 'Approved Death Claim' THEN 1 ELSE 0 END AS claim_status,
         decided_at
  FROM parsed, medians
),
binned_claims AS (
  SELECT *,
         CASE WHEN pi_age > 0 AND pi_age <= 40 THEN '≤40' WHEN pi_age > 40 AND pi_age <= 50 THEN '41-50'
              WHEN pi_age > 50 AND pi_age <= 60 THEN '51-60' WHEN pi_age > 60 AND pi_age <= 70 THEN '61-70'
              WHEN pi_age > 70 AND pi_age <= 100 THEN '70+' END AS age_group,
         CASE WHEN pi_age > 0 AND pi_age <= 40 THEN 1 WHEN pi_age > 40 AND pi_age <= 50 THEN 2
              WHEN pi_age > 50 AND pi_age <= 60 THEN 3 WHEN pi_age > 60 AND pi_age <= 70 THEN 4
              WHEN pi_age > 70 AND pi_age <= 100 THEN 5 END AS age_order,
         CASE WHEN pi_annual_income > 0 AND pi_annual_income <= 100000 THEN '≤1L'
              WHEN pi_annual_income > 100000 AND pi_annual_income <= 200000 THEN '1-2L'
              WHEN pi_annual_income > 200000 AND pi_annual_income <= 300000 THEN '2-3L'
              WHEN pi_annual_income > 300000 AND pi_annual_income <= 500000 THEN '3-5L'
              WHEN pi_annual_income > 500000 THEN '5L+' END AS income_group,
         CASE WHEN pi_annual_income > 0 AND pi_annual_income <= 100000 THEN 1
              WHEN pi_annual_income > 100000 AND pi_annual_income <= 200000 THEN 2
              WHEN pi_annual_income > 200000 AND pi_annual_income <= 300000 THEN 3
              WHEN pi_annual_income > 300000 AND pi_annual_income <= 500000 THEN 4
              WHEN pi_annual_income > 500000 THEN 5 END AS income_order,
         CASE WHEN sum_assured > 0 AND sum_assured <= 100000 THEN '≤1L'
              WHEN sum_assured > 100000 AND sum_assured <= 300000 THEN '1-3L'
              WHEN sum_assured > 300000 AND sum_assured <= 500000 THEN '3-5L'
              WHEN sum_assured > 500000 AND sum_assured <= 1000000 THEN '5-10L'
              WHEN sum_assured > 1000000 THEN '10L+' END AS sa_group,
         CASE WHEN sum_assured > 0 AND sum_assured <= 100000 THEN 1
              WHEN sum_assured > 100000 AND sum_assured <= 300000 THEN 2
              WHEN sum_assured > 300000 AND sum_assured <= 500000 THEN 3
              WHEN sum_assured > 500000 AND sum_assured <= 1000000 THEN 4
              WHEN sum_assured > 1000000 THEN 5 END AS sa_order
  FROM cleaned_claims
)"""


def chi2_p_value_sql(chi2: str, dof: str) -> str:
    """Reference (DuckDB) chi-square upper-tail probability, term by term with lgamma."""
    a, x = f"({dof} / 2.0)", f"({chi2} / 2.0)"
    series = (f"list_sum(list_transform(range(0, CAST(ceil({x} + 12 * sqrt({x}) + 60) AS BIGINT) + 1), "
              f"lambda k: exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))))")
    return (f"CASE WHEN {dof} <= 0 OR {chi2} <= 0 THEN 1.0 "
            f"WHEN {x} > {a} AND {a} * ln({x} / {a}) + {a} - {x} < -40 THEN 0.0 "
            f"ELSE greatest(0.0, least(1.0, 1.0 - {series})) END")


def unpivot_sql(source: str, factors: list[str], by: list[str] | None = None,
                outcome: str = "policy_status") -> str:
    """Reference SQL rows (by..., factor, level, outcome) with both values present."""
    keys = "".join(f"{b}, " for b in (by or []))
    parts = [f"SELECT {keys}'{f}' AS factor, CAST({f} AS VARCHAR) AS level, {outcome} AS outcome "
             f"FROM {source} WHERE {f} IS NOT NULL AND {outcome} IS NOT NULL" for f in factors]
    return "\n  UNION ALL ".join(parts)


def chi_square_sql(long_cte: str, by: list[str] | None = None) -> str:
    """Reference SQL CTEs from a long (by..., factor, level, outcome) CTE to a
    ``chi_stats`` CTE with chi2, dof, p_value, n_levels, n_outcomes and n."""
    g = ", ".join([*(by or []), "factor"])
    return f""",
counts AS (SELECT {g}, level, outcome, count(*) AS n FROM {long_cte} GROUP BY ALL),
levels AS (SELECT DISTINCT {g}, level FROM counts),
outcomes AS (SELECT DISTINCT {g}, outcome FROM counts),
cells AS (
  SELECT {g}, level, outcome, coalesce(c.n, 0) AS n
  FROM levels JOIN outcomes USING ({g}) LEFT JOIN counts c USING ({g}, level, outcome)
),
row_tot AS (SELECT {g}, level, sum(n) AS row_total FROM cells GROUP BY ALL),
col_tot AS (SELECT {g}, outcome, sum(n) AS col_total FROM cells GROUP BY ALL),
shape AS (
  SELECT {g}, count(DISTINCT level) AS n_levels, count(DISTINCT outcome) AS n_outcomes,
         sum(n) AS total FROM cells GROUP BY ALL
),
terms AS (
  SELECT {g}, (n_levels - 1) * (n_outcomes - 1) AS dof, n_levels, n_outcomes, total, n,
         CAST(row_total AS DOUBLE) * col_total / total AS e
  FROM cells JOIN row_tot USING ({g}, level) JOIN col_tot USING ({g}, outcome) JOIN shape USING ({g})
),
chi_raw AS (
  SELECT {g}, any_value(dof) AS dof, any_value(n_levels) AS n_levels,
         any_value(n_outcomes) AS n_outcomes, any_value(total) AS n,
         CASE WHEN any_value(dof) = 0 THEN 0.0 ELSE
           sum(pow(CASE WHEN dof = 1 THEN greatest(abs(n - e) - 0.5, 0) ELSE abs(n - e) END, 2) / e)
         END AS chi2
  FROM terms GROUP BY ALL
),
chi_stats AS (
  SELECT {g}, CAST(chi2 AS DOUBLE) AS chi2, CAST(dof AS INTEGER) AS dof,
         {chi2_p_value_sql('chi2', 'dof')} AS p_value,
         CAST(n_levels AS INTEGER) AS n_levels, CAST(n_outcomes AS INTEGER) AS n_outcomes,
         CAST(n AS BIGINT) AS n
  FROM chi_raw
)"""


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def reason_category_sql(col: str) -> str:
    """Reference SQL for the cause-of-death keyword rules."""
    from claimlens.functions.rules import REASON_RULES
    text = f"lower({col})"
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({text}, {_quote(w)})" for w in words) + f" THEN {_quote(label)}"
        for label, words in REASON_RULES)
    return f"CASE {whens} WHEN {text} = 'unknown' THEN 'Unknown' ELSE 'Other' END"


def map_sql(col: str, mapping: dict, default: str = "Other") -> str:
    """Reference SQL for an exact-match lookup with a default."""
    whens = " ".join(f"WHEN {col} = {_quote(k)} THEN {_quote(v)}" for k, v in mapping.items())
    return f"CASE {whens} ELSE {_quote(default)} END"

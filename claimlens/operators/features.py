"""Model features of the claims: derived columns, encodings and the numeric feature table.

Encodings are fitted as small dictionary tables (value -> code or count) with one
aggregate and applied with equi-joins, so large dictionaries still work; those that are
small are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import features as fx
from claimlens.functions.bins import AGE_BINS
from claimlens.functions.rules import classify_keywords, lookup_occupation, lookup_region
from claimlens.operators.cumulative import row_position
from claimlens.session import ensure_checkpoint_dir

# Text columns coded as integers for the models, in feature order.
ENCODED = ["pi_gender", "zone", "payment_mode", "early_non", "medical_nonmed", "early_medical",
           "gender_age", "zone_early", "reason_category", "occupation_group", "region"]

# Columns that also enter as the number of claims sharing their value.
COUNTED = ["payment_mode", "zone"]

# Columns of the modelling table that are never features: identifiers, reporting bins,
# the outcome and the raw text the features are derived from.
EXCLUDED = ["policy_no", "pi_name", "age_group", "income_group", "sa_group", "policy_status",
            "claim_status", "pi_state", "pi_occupation", "reason_for_claim", "decided_at"]

# The 26 model features in model order.
FEATURES = ["pi_gender", "sum_assured", "zone", "payment_mode", "early_non", "medical_nonmed",
            "pi_age", "pi_annual_income", "income_missing", "age_squared", "is_senior",
            "is_very_old", "income_per_age", "income_to_sa_ratio", "is_high_income",
            "is_low_income", "sa_to_income_ratio", "early_medical", "gender_age", "zone_early",
            "has_reason", "reason_category", "occupation_group", "region", "payment_mode_freq",
            "zone_freq"]

NULL_TEXT = "nan"
SMALL_DICTIONARY = 100_000          # values of a dictionary that every task may hold


# Record columns that each derived feature is computed from.
SOURCES = {
    "age_squared": ["pi_age"], "is_senior": ["pi_age"], "is_very_old": ["pi_age"],
    "income_per_age": ["pi_annual_income", "pi_age"],
    "income_to_sa_ratio": ["pi_annual_income", "sum_assured"],
    "is_high_income": ["pi_annual_income"], "is_low_income": ["pi_annual_income"],
    "sa_to_income_ratio": ["pi_annual_income", "sum_assured"],
    "early_medical": ["early_non", "medical_nonmed"], "gender_age": ["pi_gender", "pi_age"],
    "zone_early": ["zone", "early_non"], "has_reason": ["reason_for_claim"],
    "reason_category": ["reason_for_claim"], "occupation_group": ["pi_occupation"], "region": ["pi_state"],
}

# All record columns behind the features and the label.
FEATURE_SOURCES = ["pi_gender", "sum_assured", "zone", "payment_mode", "early_non", "medical_nonmed", "pi_age",
                   "pi_annual_income", "pi_occupation", "pi_state", "reason_for_claim", "policy_status"]


def derived_columns(cleaned: DataFrame) -> DataFrame:
    """Add the derived feature columns (text ones still unencoded) to cleaned claims, in model
    order; those whose source columns are absent are left out."""
    age_group = AGE_BINS.label("pi_age")
    flags = fx.threshold_flags("pi_age", "pi_annual_income")
    derived = {
        "age_squared": fx.power_feature("pi_age", 2),
        "is_senior": flags["is_senior"],
        "is_very_old": flags["is_very_old"],
        "income_per_age": fx.smoothed_ratio("pi_annual_income", "pi_age"),
        "income_to_sa_ratio": fx.smoothed_ratio("pi_annual_income", "sum_assured"),
        "is_high_income": flags["is_high_income"],
        "is_low_income": flags["is_low_income"],
        "sa_to_income_ratio": fx.smoothed_ratio("sum_assured", "pi_annual_income"),
        "early_medical": fx.cross_category("early_non", "medical_nonmed"),
        "gender_age": fx.cross_category(F.col("pi_gender"), F.coalesce(age_group, F.lit(NULL_TEXT))),
        "zone_early": fx.cross_category("zone", "early_non"),
        "has_reason": fx.presence_flag("reason_for_claim", "Unknown"),
        "reason_category": classify_keywords("reason_for_claim"),
        "occupation_group": lookup_occupation("pi_occupation"),
        "region": lookup_region("pi_state"),
    }
    return cleaned.withColumns({name: col for name, col in derived.items() if set(SOURCES[name]) <= set(cleaned.columns)})


def join_dictionary(fact: DataFrame, dictionary: DataFrame, on: F.Column, n_values: int) -> DataFrame:
    """Left join of a dictionary with ``n_values`` rows.

    A small one is sent to all tasks, so the rows are not shuffled by values that most of them
    share; with a large one, adaptive execution splits hot keys.
    """
    return fact.join(F.broadcast(dictionary) if n_values <= SMALL_DICTIONARY else dictionary, on, "left")


def byte_prefix_key(col: str) -> F.Column:
    """Numeric key that orders strings like their first 7 UTF-8 bytes (so like Spark's
    string order, up to ties broken by the full value)."""
    head = F.hex(F.substring(F.encode(F.col(col), "UTF-8"), 1, 7))
    return F.conv(F.rpad(head, 14, "0"), 16, 10).cast("long")


def fit_encodings(df: DataFrame, coded: Sequence[str], counted: Sequence[str],
                  null_text: str = NULL_TEXT) -> DataFrame:
    """One dictionary (column, value, code, count) for label codes and frequencies.

    For ``coded`` columns nulls become ``null_text`` and values are coded 0.. in Unicode
    code point order (Spark compares UTF-8 bytes, which orders by code point).  For
    ``counted`` columns ``count`` is the number of rows with the value (nulls excluded).
    Built from one aggregate over the unpivoted columns.  Codes are positions computed
    with bucketed running counts over a byte-prefix key, so a column with very many
    distinct values is numbered by many tasks rather than one.
    """
    pairs = ([F.struct(F.lit(c).alias("column"), F.lit("code").alias("kind"),
                       F.coalesce(F.col(c).cast("string"), F.lit(null_text)).alias("value"))
              for c in coded]
             + [F.struct(F.lit(c).alias("column"), F.lit("count").alias("kind"),
                         F.col(c).cast("string").alias("value")) for c in counted])
    values = (df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
                .groupBy("column", "kind", "value").agg(F.count(F.lit(1)).alias("count")))
    codes = row_position(values.where(F.col("kind") == "code").withColumn("_key", byte_prefix_key("value")),
                         ["column", "kind"], "_key", descending=False, name="_pos", tiebreak="value")
    codes = codes.select("column", "kind", "value", "count", (F.col("_pos") - 1).cast("int").alias("code"))
    counts = (values.where(F.col("kind") == "count")
              .select("column", "kind", "value", "count", F.lit(None).cast("int").alias("code")))
    return codes.unionByName(counts)


def apply_encodings(df: DataFrame, encodings: DataFrame, coded: Sequence[str],
                    counted: Sequence[str], null_text: str = NULL_TEXT) -> DataFrame:
    """Add ``<col>_code`` for coded columns and ``<col>_freq`` for counted ones.

    ``encodings`` should be stored: it is counted first, then joined once for every column.
    """
    sizes = {(r.column, r.kind): r.n for r in encodings.groupBy("column", "kind").agg(F.count("*").alias("n")).collect()}
    out = df
    for c in coded:
        d = (encodings.where((F.col("column") == c) & (F.col("kind") == "code"))
             .select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}_code")))
        key = F.coalesce(F.col(c).cast("string"), F.lit(null_text))
        out = join_dictionary(out, d, key == F.col(f"_v_{c}"), sizes.get((c, "code"), 0)).drop(f"_v_{c}")
    for c in counted:
        d = (encodings.where((F.col("column") == c) & (F.col("kind") == "count"))
             .select(F.col("value").alias(f"_v_{c}"), F.col("count").alias(f"{c}_freq")))
        out = join_dictionary(out, d, F.col(c).cast("string") == F.col(f"_v_{c}"), sizes.get((c, "count"), 0)).drop(f"_v_{c}")
    return out


def encode(df: DataFrame, coded: Sequence[str] = (), counted: Sequence[str] = ()) -> DataFrame:
    """Fit and apply label codes and frequency counts.  The input is materialised once
    (reliable checkpoint) so fitting and applying do not recompute it."""
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    encodings = fit_encodings(df, coded, counted).checkpoint()
    return apply_encodings(df, encodings, coded, counted)


def frequency_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_freq``: how many rows share the row's value (null stays null)."""
    return encode(df, counted=cols)


def label_encode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_code``: the value's position among the column's sorted distinct values."""
    return encode(df, coded=cols)


def unencoded_features(cleaned: DataFrame) -> DataFrame:
    """The columns that the features are made of, before encoding, and the outcome."""
    own = [f for f in FEATURES if f not in SOURCES and not f.endswith("_freq")]
    return derived_columns(cleaned).select("policy_no", "claim_status", *own, *SOURCES)


def numeric_features(unencoded: DataFrame, encodings: DataFrame) -> DataFrame:
    """The 26 numeric features (doubles, in model order), ``label`` and ``complete``: whether
    no feature is null, as one is if its value has no code or count in ``encodings``."""
    wide = apply_encodings(unencoded, encodings, ENCODED, COUNTED)
    feats = [F.col(f"{f}_code" if f in ENCODED else f).cast("double").alias(f) for f in FEATURES]
    table = wide.select("policy_no", *feats, F.col("claim_status").cast("int").alias("label"))
    return table.withColumn("complete", reduce(and_, [F.col(f).isNotNull() for f in FEATURES]))


def feature_table(cleaned: DataFrame) -> DataFrame:
    """Numeric features of all claims, with encodings fitted on them."""
    ensure_checkpoint_dir(cleaned.sparkSession)
    unencoded = unencoded_features(cleaned).checkpoint()
    return numeric_features(unencoded, fit_encodings(unencoded, ENCODED, COUNTED).checkpoint())


def select_features(modelling: DataFrame, excluded: Sequence[str] = EXCLUDED) -> DataFrame:
    """Feature columns of a modelling table chosen by exclusion, in table order, with
    ``encoded`` true for text columns (those that need label codes).  Frequency columns
    follow the derived ones, as the encoder appends them."""
    spark = modelling.sparkSession
    fields = [(f.name, f.dataType.typeName() == "string") for f in modelling.schema.fields]
    fields += [(f"{c}_freq", False) for c in ("payment_mode", "zone")
               if f"{c}_freq" not in modelling.columns]
    rows = [(name, enc) for name, enc in fields if name not in excluded]
    listing = spark.createDataFrame([(i + 1, name, enc) for i, (name, enc) in enumerate(rows)],
                                    "position int, feature string, encoded boolean")
    return listing

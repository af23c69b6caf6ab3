"""Mixing sources to target weights with Pareto order sampling.

A source that must supply r times its own size takes floor(r) certain copies of every
document.  The remaining words come from an ordered sample: documents are ranked by the
odds of a uniform random number divided by the odds of their inclusion, and enter in that
order until the words are met as nearly as whole documents allow.  By default longer texts
have greater odds, as they hold more context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.common import BLANKS, WORD_BREAK, stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words between blanks; null and blank texts: 0."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, WORD_BREAK))).cast("long")


def random_number(seed: int = 7) -> Column:
    """A uniform number in (0, 1) from the row's id and text, so reruns agree."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def length_odds(text: Column) -> Column:
    """Inclusion odds that grow with the square root of a text's length."""
    return F.sqrt(1.0 + F.coalesce(F.octet_length(text), F.lit(0)))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Words each source should supply: (source, source_size, target).

    Sources in code-point order (null last) take the weights in turn and share the total
    size by them.  A target stops at ``most`` times its source's size; what it leaves is
    shared by weight among the others until none is above.  With sources ordered by how
    early they reach their cap, the first one that stays below it when the rest is shared
    from it onwards gives the words per unit of weight in that end state.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so windows over all of them are small.
    name = F.col("source").asc_nulls_last()
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(name))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    by_cap = Window.partitionBy(F.lit(0)).orderBy(F.col("cap") / F.col("weight"), name)
    everything = Window.partitionBy(F.lit(0))
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(everything) - capped
    level = left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    share = F.col("level") * F.col("weight")
    return (per_source.withColumn("weight", weight)
            .withColumn("cap", (F.col("source_size") * most).cast("double"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(share < F.col("cap"), F.col("level"))).over(everything))
            .select("source", "source_size", F.least("cap", F.coalesce(share, "cap")).alias("target")))


def _place(odds_of: Column) -> Column:
    """Rank of a document as a number in (0, 1) that grows with its ranking odds."""
    return odds_of / (1 + odds_of)


def _ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
    share = F.col("rest") / F.col("source_size")
    odds = F.col("random") / (1 - F.col("random")) * (1 - share) / (share * F.col("importance"))
    return (rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("place", F.when((F.col("rest") > 0) & (share < 1), _place(odds))))


def sampling_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                  most: int = MOST_REPEATS) -> DataFrame:
    """One row per source: its target, certain copies, and where its ordered sample ends.

    ``sized`` has source, size, random (in (0, 1)) and importance (multiplies inclusion
    odds).  No source is sorted as a whole: words are summed per narrow slice of the rank,
    and only the slice in which the source's words run out is put in order.
    """
    size = F.col("source_size")
    certain = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("long")
    targets = stored(source_targets(sized, weights, most).withColumn("certain", certain)
                     .withColumn("rest", F.col("target") - F.col("certain") * size), "source-targets")
    ranked = (_ranked(sized, targets).where("place is not null")
              .withColumn("slice", F.floor(F.col("place") * SLICES)))
    so_far = Window.partitionBy("_source").orderBy("slice")
    ends = (ranked.groupBy("_source", "rest", "slice").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
            .where("before < rest")
            .groupBy("_source").agg(F.max(F.struct("slice", "before")).alias("end"))
            .select(F.col("_source").alias("_of"), "end.*").withColumnRenamed("slice", "last"))
    ends = stored(ends, "sample-ends")
    in_order = Window.partitionBy("_source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    edge = (ranked.join(ends, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("slice") == F.col("last")))
            .withColumn("middle", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
            .groupBy("_source", "last")
            .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("place"))
            .select(F.col("_source").alias("_of"),
                    F.coalesce("place", F.col("last") / SLICES - F.lit(2.0 ** -40)).alias("sampled_to")))
    return stored(targets.join(edge, targets.source.eqNullSafe(edge["_of"]), "left").drop("_of"), "sampling-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies (0 to the most repeats) to rows that carry
    source, random and importance.  The plan has one row per source, so no row moves."""
    extra = F.coalesce(F.col("place") <= F.col("sampled_to"), F.lit(False)).cast("long")
    return _ranked(rows, plan).withColumn("copies", F.col("certain") + extra).drop(
        "_source", "certain", "rest", "sampled_to", "place", "random", "importance")


def sizes(docs: DataFrame, importance: Column | None = None) -> DataFrame:
    """doc_id, source, size in words, random number and importance of every document.

    ``importance`` is a positive number that multiplies the odds of inclusion, by default
    ``length_odds`` of the text.
    """
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       random_number().alias("random"),
                       (length_odds(F.col("text")) if importance is None else importance).alias("importance"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS,
        importance: Column | None = None) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, other columns kept.

    Null and blank texts have size 0 and follow their source's sample; null is a source
    like any other; an empty table gives an empty mix.  Equal rows share a random number
    and enter together.  Columns of the input may have any names.
    """
    importance = length_odds(F.col("text")) if importance is None else importance
    plan = sampling_plan(sizes(docs, importance), weights, most)
    row = docs.select(F.col("source"), random_number().alias("random"), importance.alias("importance"),
                      F.struct("*").alias("row"))
    return (with_copies(row, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))

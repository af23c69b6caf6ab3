"""Removing passages that occur more than once anywhere in the corpus.

A passage is any run of ``length`` bytes.  Each is assigned to an anchor, the smallest hash of
the short runs inside it, so equal passages always meet under the same anchor.  Anchors that
occur once need no further look.  For the others, the stretches of text around them form
string collections, whose Burrows-Wheeler transforms are merged shard by shard; intervals of
the merged order with a common prefix of ``length`` bytes are the repeated passages.

An anchor inside a widespread line has as many different stretches as the line has
surroundings.  Such stretches are dealt out again by anchors of twice as many bytes, which
reach further into the surroundings; at ``length`` bytes, an anchor is the passage itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.bwt import repeated_starts
from claimlens.llm.common import cut, stored
from claimlens.session import ship_package

LENGTH = 200
GRAM = 64                       # bytes hashed for an anchor
BYTES_PER_GROUP = 4_000_000     # stretches handled by one call
BYTES_PER_ANCHOR = 1_000_000    # different stretches that may stay together around one anchor
SHARD, BATCH = 64_000, 128_000       # bytes per transform and per merge; small arrays stay in cache
MIX = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    hashes, width = (data.astype(np.uint64) + np.uint64(1)) * MIX, 1
    hashes ^= hashes >> np.uint64(29)
    while width < gram:
        step = min(width, gram - width)                  # the last two halves may overlap
        hashes = hashes[:-step] * np.uint64(0xBF58476D1CE4E5B9 + 2 * width) + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        width += step
    return hashes


def anchors(data: bytes, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Runs of passage starts with the same anchor: (anchor, times, digest, first, last).

    ``times`` counts the anchor's places within the run, ``digest`` hashes the run's text.
    If anchors are whole passages, a run repeats one passage, and ``digest`` hashes that.
    """
    import xxhash

    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = _gram_hashes(np.frombuffer(data, np.uint8), gram)
    span = length - gram + 1
    least, width = hashes, 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if width < span:
        least = np.minimum(least[:len(hashes) - span + 1], least[span - width:])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)] - 1
    anchor, view = least[first], memoryview(data)
    times = [np.count_nonzero(hashes[a:b + span] == x) for a, b, x in zip(first.tolist(), last.tolist(), anchor)]
    ends = (last if gram < length else first) + length
    digest = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(first.tolist(), ends.tolist())]
    return anchor.view(np.int64), np.array(times), np.array(digest, np.uint64).view(np.int64), first, last


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return [{"first": a, "last": b - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _shared_runs(stretches: pa.Table, length: int) -> pa.Table:
    """Repeated passage starts of each different stretch; those of an anchor stay together."""
    rows = sorted(stretches.select(["anchor", "digest", "stretch", "rows"]).to_pylist(), key=lambda r: r["anchor"])
    batches: list[list[dict]] = []
    size = BATCH
    for i, row in enumerate(rows):
        if size >= BATCH and (not i or row["anchor"] != rows[i - 1]["anchor"]):
            batches.append([])
            size = 0
        batches[-1].append(row)
        size += len(row["stretch"])
    found = []
    for batch in batches:
        place = np.cumsum([len(row["stretch"]) for row in batch]) // SHARD
        shards = [[batch[i] for i in np.flatnonzero(place == n)] for n in np.unique(place)]
        flags = repeated_starts([[r["stretch"] for r in shard] for shard in shards], length)
        for shard, some in zip(shards, flags):
            found += [(r["anchor"], r["digest"], _runs(f | (r["rows"] > 1))) for r, f in zip(shard, some)]
    anchor, digest, runs = zip(*found) if found else ((), (), ())
    kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    return pa.table({"anchor": pa.array(anchor, pa.int64()), "digest": pa.array(digest, pa.int64()), "runs": pa.array(runs, kind)})


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a passage that also starts anywhere else.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the remaining bytes.
    Texts are UTF-8 bytes and judged as given, not after other removals; passages
    do not cross documents, and overlapping ones count.  Null and short texts stay.
    Every row is a document, so both of two equal rows lose their long texts.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data")).withColumn(
        "row", F.xxhash64("doc_id", "data"))

    def find_anchors(text: str, gram: int) -> Column:
        @F.arrow_udf("array<struct<anchor:bigint,times:bigint,digest:bigint,first:bigint,last:bigint>>")
        def find(texts: pa.Array) -> pa.Array:
            each = [anchors(t.as_py(), length, gram) for t in texts]
            ends = np.cumsum([0] + [len(e[0]) for e in each]).astype(np.int32)
            columns = [pa.array(np.concatenate([np.empty(0, np.int64), *part]).astype(np.int64)) for part in zip(*each)]
            names = ["anchor", "times", "digest", "first", "last"]
            return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names))

        return F.explode(find(text)).alias("a")

    @F.arrow_udf("struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    def remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result = []
        for text, some in zip(texts, spans):
            text, kept, at, n = text.as_py(), [], 0, 0
            for span in sorted(some.as_py() or [], key=lambda s: s["first"]):
                if span["first"] > at or not n:
                    kept.append(text[at:span["first"]])
                    n += 1
                at = max(at, span["last"] + length)
            kept = b"".join([*kept, text[at:]])
            result.append({"kept": kept, "n_removed": len(text) - len(kept), "n_spans": n})
        return pa.array(result, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    def with_stretches(runs: DataFrame) -> DataFrame:
        stretch = lambda a: F.struct(a["anchor"].alias("anchor"), a["digest"].alias("digest"), a["first"].alias("from"), F.substring(
            F.col("data"), (a["first"] + 1).cast("int"), (a["last"] - a["first"] + length).cast("int")).alias("stretch"))
        return (keyed.join(runs.groupBy("row").agg(F.collect_set(F.struct("anchor", "digest", "first", "last")).alias("at")), "row")
                .select("row", F.explode(F.transform("at", stretch)).alias("s")).select("row", "s.*"))

    n_bytes = F.col("last") - F.col("first") + length
    gram = min(GRAM, length)
    found = stored(keyed.select("row", find_anchors("data", gram)).select("row", "a.*"), "passage-anchors")
    whole, unclear, size = [], [], 0
    while True:
        # Where all stretches around an anchor are equal, there is nothing to merge: all of it repeats.
        alone = (F.col("n") == 1) & F.lit(gram < length)
        several = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("times").alias("times"), F.sum(n_bytes).alias("bytes"),
                                               F.min("digest").alias("low"), F.max("digest").alias("high"))
                   .where("times > 1").select("anchor", "bytes", (alone | (F.col("low") != F.col("high"))).alias("mixed")))
        shared = cut(found.drop("times").join(several, "anchor"))
        whole.append(shared.where("not mixed").select("row", "first", "last"))
        mixed = shared.where("mixed")
        total, most = mixed.agg(F.sum(n_bytes), F.max("bytes")).first()
        size += total or 0
        if gram == length or (most or 0) <= BYTES_PER_ANCHOR:
            unclear.append(mixed.drop("bytes"))
            break
        crowded = stored(mixed.where(F.col("bytes") > BYTES_PER_ANCHOR).groupBy("anchor", "digest").agg(F.max(n_bytes).alias("bytes"))
                         .groupBy("anchor").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > BYTES_PER_ANCHOR)
                         .select("anchor"), "crowded-anchors")
        unclear.append(mixed.join(crowded, "anchor", "left_anti").drop("bytes"))
        if crowded.isEmpty():
            break
        gram = min(2 * gram, length)
        found = stored(with_stretches(mixed.join(crowded, "anchor", "left_semi"))
                       .select("row", "from", find_anchors("stretch", gram))
                       .select("row", "a.anchor", "a.times", "a.digest", (F.col("from") + F.col("a.first")).alias("first"),
                               (F.col("from") + F.col("a.last")).alias("last")), "passage-anchors")
    unclear = reduce(DataFrame.unionByName, unclear)
    around = (with_stretches(unclear).groupBy("anchor", "digest")
              .agg(F.any_value("stretch").alias("stretch"), F.count("*").alias("rows")))
    merged = (around.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(size // BYTES_PER_GROUP + 1)))
              .groupBy("part").applyInArrow(lambda t: _shared_runs(t, length),
                                            "anchor bigint, digest bigint, runs array<struct<first:bigint,last:bigint>>"))
    inside = unclear.join(merged, ["anchor", "digest"]).select("row", F.col("first").alias("from"), F.explode("runs").alias("r"))
    spans = (reduce(DataFrame.union, whole)
             .union(inside.select("row", F.col("from") + F.col("r.first"), F.col("from") + F.col("r.last")))
             .groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    return (keyed.join(spans, "row", "left").withColumn("left", remove("data", "spans"))
            .select("doc_id", F.length("data").cast("long").alias("n_bytes"), "left.n_removed", "left.n_spans", "left.kept"))

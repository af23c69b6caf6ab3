"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

One permutation fills the signature: each shingle's hash names a bin and competes for its
minimum there.  Empty bins borrow from a bin chosen by a hash of their number (optimal
densification), so likely matches stay likely for short texts.  Bands of the signature are
buckets.  Within a bucket, documents are compared with one hub at a time, a star instead of
all pairs.  Where that leaves pairs open, an exact join on rare shingles finds their links.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import cut, stored
from claimlens.llm.components import components
from claimlens.session import ship_package

SHINGLE = 5
BANDS, ROWS = 40, 7                 # at similarity 0.85, all bands differ once in 5 million pairs
BINS = BANDS * ROWS
WORDS_KEPT = 100_000                # hashes of words that each Python worker remembers
HOLDERS_PER_TASK = 1000             # documents with a shingle that one key of the exact join holds
ODD = np.uint64(0x9E3779B97F4A7C15)
_word_hashes: dict[bytes, int] = {}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hash_word(word: bytes) -> int:
    import xxhash

    value = xxhash.xxh3_64_intdigest(word)
    if len(_word_hashes) >= WORDS_KEPT:
        _word_hashes.clear()
    _word_hashes[word] = value
    return value


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()        # bytes: ASCII case and blanks only
    known = _word_hashes.get
    hashes = np.array([known(w) or _hash_word(w) for w in words], np.uint64)
    width = min(SHINGLE, len(hashes))
    if not width:
        return hashes
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        runs = _mix(runs * ODD + hashes[k:k + len(runs)])
    return np.unique(runs)


@lru_cache(maxsize=64)
def _recent(text: str) -> np.ndarray:
    return shingles(text)                                # a hub's pairs arrive together


DONORS = (_mix(np.arange(64 * BINS, dtype=np.uint64)) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)


def bands(found: np.ndarray) -> np.ndarray:
    """One bucket key per band of the signature of a non-empty shingle set."""
    where = ((found >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    bins = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    starts = np.flatnonzero(np.r_[True, where[1:] != where[:-1]])       # sorted hashes are sorted by bin
    bins[where[starts]] = _mix(found[starts])
    full = np.zeros(BINS, bool)
    full[where[starts]] = True
    empty, shift = np.flatnonzero(~full), 0
    while len(empty):                                    # each empty bin tries its donors in turn
        donors = (DONORS[:, empty] + shift) % BINS
        hit = full[donors]
        filled = hit.any(0)
        first = hit.argmax(0)[filled]
        bins[empty[filled]] = bins[donors[first, np.flatnonzero(filled)]]
        empty, shift = empty[~filled], shift + 1
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in bins.reshape(BANDS, ROWS).T:
        keys = _mix(keys * ODD + row)
    return keys.view(np.int64)


def with_signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set, and bucket keys."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("struct<n_shingles:bigint,set_a:bigint,set_b:bigint,buckets:array<bigint>>")
    def signatures(texts: pa.Array) -> pa.Array:
        import xxhash

        sizes, digests, keys = [], [], []
        for t in texts:
            found = shingles(t.as_py())
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            keys.append(bands(found) if len(found) else np.empty(0, np.int64))
        digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
        buckets = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *keys])))
        return pa.StructArray.from_arrays(
            [pa.array(np.array(sizes, np.int64)), pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy()), buckets],
            ["n_shingles", "set_a", "set_b", "buckets"])

    return docs.select("doc_id", signatures("text").alias("s")).select("doc_id", "s.*")


def _alike(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (hub, doc) whose full shingle sets are similar enough, as edges a, b.

    ``pairs`` is a stored table.  Hubs are few next to their pairs, so their texts are stored
    apart: rounds that test few pairs then move few texts.
    """
    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right):
            a, b = _recent(a.as_py()), _recent(b.as_py())
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    texts = lambda name: docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"{name}_text"))
    hubs = stored(texts("hub").join(pairs.select("hub"), "hub", "left_semi"), "hub-texts")
    return (pairs.join(texts("doc"), "doc").join(hubs, "hub")
            .where(alike("hub_text", "doc_text")).select(F.col("hub").alias("a"), F.col("doc").alias("b")))


def _exact_pairs(texts: DataFrame, open_docs: DataFrame, percent: int) -> DataFrame:
    """All pairs (hub, doc) of different components that can be similar enough.

    ``open_docs`` has doc and of, its component.  Shingles are put in one order, rare ones
    first.  Two similar sets then share one near their starts: for the smaller set within
    the part that is left when all it must share with a set of its own size is taken
    away, for the larger one within what ``percent`` leaves.  So a text common to many
    documents brings none of them together.  Holders of a widespread shingle are dealt out.
    """
    @F.arrow_udf("array<bigint>")
    def found(column: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py()).view(np.int64) for t in column], pa.list_(pa.int64()))

    sets = open_docs.join(texts, open_docs.doc == texts.doc_id).select("doc", "of", found("text").alias("set"))
    each = stored(sets.select("doc", "of", F.size("set").cast("long").alias("size"), F.explode("set").alias("shingle")), "open-shingles")
    common = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    size, place = F.col("size"), F.col("place")
    least = lambda part, whole: F.ceil(part * size / F.lit(float(whole)) - F.lit(1e-6))
    # Shingles of one document only come first in the order; they are counted, not listed.
    start = (each.join(common, "shingle").groupBy("doc", "of", "size")
             .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
             .withColumn("alone", size - F.size("shared"))
             .withColumn("ahead", F.greatest(F.lit(0), size - least(percent, 100) + 1 - F.col("alone")).cast("int"))
             .select("doc", "of", "size", "alone", F.posexplode(F.slice("shared", F.lit(1), F.col("ahead"))).alias("at", "s"))
             .select("doc", "of", "size", (F.col("alone") + F.col("at")).alias("place"), "s.shingle",
                     F.floor(F.col("s.n") / HOLDERS_PER_TASK).alias("salts")))
    start = cut(start)
    smaller = (start.where(place <= size - least(2 * percent, 100 + percent))
               .withColumn("salt", F.pmod(F.xxhash64("doc"), F.col("salts") + 1)))
    larger = start.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts"))))
    a, b = smaller.alias("a"), larger.alias("b")
    can_share = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.salt") == F.col("b.salt"))
                   & (F.col("a.of") != F.col("b.of")) & (F.struct("a.size", "a.doc") < F.struct("b.size", "b.doc"))
                   & ((100 + percent) * can_share >= percent * (F.col("a.size") + F.col("b.size"))))
            .select(F.least("a.doc", "b.doc").alias("hub"), F.greatest("a.doc", "b.doc").alias("doc")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked if their shingle sets have a Jaccard similarity of at least
    ``percent``; component_id is the smallest doc_id reachable over links.  Null, empty and
    blank texts have no shingles and stay alone.  Rows that repeat a doc_id are one
    document; a null doc_id takes part only as a copy.

    Documents with equal sets are one class and only its smallest doc_id goes on.  Each
    round compares the members of every bucket with one hub, leaving out those already
    connected to it and pairs seen before, and rounds go on as long as they find links.  The first hubs are the
    documents that meet most others in their buckets, as the original of many edited copies
    does; later ones are drawn at random.  Members of buckets that then still hold several
    components and more than one pair go through an exact join.
    """
    signed = cut(with_signatures(docs))
    key = ["set_a", "set_b"]
    classes = (signed.where("n_shingles > 0").groupBy(key)
               .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), F.any_value("buckets").alias("buckets")))
    in_buckets = classes.select(F.col("first").alias("doc"), F.explode("buckets").alias("bucket"))
    # Tables joined back to the rows they were counted from are stored first, here and below:
    # only then can Spark split a bucket or a group of copies that holds much of the corpus.
    crowded = stored(in_buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "crowded-buckets")
    # One row per document with its crowded buckets, so that each round looks up components once
    # per document and not once per bucket.
    shared = cut(in_buckets.join(crowded, "bucket").groupBy("doc")
                 .agg(F.sum("n").alias("met"), F.collect_list("bucket").alias("buckets")))
    texts = stored(docs.select("doc_id", "text").join(shared.select(F.col("doc").alias("doc_id")), "doc_id")
                   .dropDuplicates(["doc_id"]), "near-duplicate-texts")

    tested = None
    known = shared.sparkSession.createDataFrame([], "node bigint, component bigint")
    drawn = 0
    while True:
        drawn += 1
        member = shared.join(known, shared.doc == known.node, "left").select(
            F.explode("buckets").alias("bucket"), "doc", "met", F.coalesce("component", "doc").alias("of"))
        turn = -F.col("met") if drawn == 1 else F.xxhash64("doc", F.lit(drawn))
        hubs = stored(member.groupBy("bucket").agg(
            F.min(F.struct(turn, F.col("doc").alias("hub"), F.col("of").alias("hub_of"))).alias("h"),
            F.min("of").alias("low"), F.max("of").alias("high")).where("low <> high").select("bucket", "h.hub", "h.hub_of"), "hubs")
        pairs = member.join(hubs, "bucket").where("of <> hub_of").select(
            F.least("hub", "doc").alias("hub"), F.greatest("hub", "doc").alias("doc")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["hub", "doc"], "left_anti")
        pairs = stored(pairs, "pairs")
        tested = pairs if tested is None else tested.union(pairs)
        found = cut(_alike(texts, pairs, percent))
        if found.isEmpty():
            break
        known = components(found.union(known))          # one link to its component stands for a document's earlier ones

    unsettled = member.groupBy("bucket").agg(F.min("of").alias("low"), F.max("of").alias("high"), F.count("*").alias("n")).where(
        "low <> high and n > 2").select("bucket")
    open_docs = cut(member.join(unsettled, "bucket").select("doc", "of").distinct())
    if not open_docs.isEmpty():
        pairs = _exact_pairs(texts, open_docs, percent).join(tested, ["hub", "doc"], "left_anti")
        found = cut(_alike(texts, stored(pairs, "pairs"), percent))
        if not found.isEmpty():
            known = components(found.union(known))

    copies = stored(classes.where("n > 1").select(*key, "first"), "copies")
    return (signed.join(copies, key, "left").withColumn("first", F.coalesce("first", "doc_id"))
            .join(known, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def keep_first(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest doc_id.

    Rows that repeat a doc_id are one document; rows without a doc_id stay.
    """
    found = near_duplicates(docs, percent)
    gone = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)

"""Dropping lines that many documents share.

Distinct frequent lines are indexed in shards.  A shard is a minimal perfect hash with
compact arrays of fingerprints, document counts and the document that keeps the line.
Documents are dealt into blocks, and each block asks the shards once for each different line it
holds, so a line found in a third of all documents costs one question per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import BLANKS, cut, lower_ascii
from claimlens.llm.hash_index import PerfectHash
from claimlens.session import ship_package

LINES_PER_SHARD = 250_000
BYTES_PER_BLOCK = 4_000_000
NO_ID = -(1 << 63)      # stands for a null doc_id in the arrays


def line_keys(text: Column, min_chars: int) -> Column:
    """Per line, struct(key, print) of two hashes of the line without outer blanks and with
    A-Z lower-cased; null for lines shorter than ``min_chars``.  Null text: one empty line."""
    lines = F.split(lower_ascii(F.coalesce(text, F.lit(""))), "\n", -1)
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(trimmed, lambda line: F.when(F.length(line) >= min_chars, F.struct(
        F.xxhash64(line).alias("key"), F.hash(line).alias("print"))))


def _shard(key: Column, shards: int) -> Column:
    return F.pmod(key, F.lit(shards)).cast("long")


def build_index(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> tuple[DataFrame, int]:
    """Index of the lines found in at least ``min_docs`` documents, and its number of shards.

    A row is a shard: levels and bits of the perfect hash, and the arrays prints (int32),
    counts (int64) and keepers (int64, the largest doc_id with the line) as bytes.
    """
    ship_package(docs.sparkSession)
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.filter(
        line_keys(F.col("text"), min_chars), lambda k: k.isNotNull()))).alias("k"))
    frequent = cut(lines.groupBy("k.key", "k.print").agg(F.count("*").alias("n"), F.coalesce(F.max("doc_id"), F.lit(NO_ID)).alias("keeper"))
                   .where(F.col("n") >= min_docs)
                   # should 64-bit keys collide, the commonest line is indexed and the print tells others apart
                   .groupBy("key").agg(F.max(F.struct("n", "print", "keeper")).alias("l")).select("key", "l.*"))
    shards = frequent.count() // LINES_PER_SHARD + 1

    def build(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy().view(np.uint64)
        index = PerfectHash.build(keys)
        order = np.argsort(index.numbers(keys))
        levels, bits = index.to_bytes()
        packed = {name: [group[column].to_numpy()[order].astype(kind).tobytes()] for name, column, kind in (
            ("prints", "print", np.int32), ("counts", "n", np.int64), ("keepers", "keeper", np.int64))}
        return pa.table({"shard": group["shard"][:1], "levels": pa.array([levels], pa.list_(pa.int64())), "bits": [bits],
                         **packed})

    index = frequent.withColumn("shard", _shard(F.col("key"), shards)).groupBy("shard").applyInArrow(
        build, "shard bigint, levels array<bigint>, bits binary, prints binary, counts binary, keepers binary")
    return index, shards


def look_up(asked: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Find (block, key, print) in the index: (block, key, print, keeper) of known lines."""
    def probe(questions: pa.Table, shard: pa.Table) -> pa.Table:
        if not shard.num_rows or not questions.num_rows:
            return questions.slice(0, 0).select(["block", "key", "print"]).append_column("keeper", pa.array([], pa.int64()))
        row = shard.to_pylist()[0]
        numbers = PerfectHash.from_bytes(row["levels"], row["bits"]).numbers(questions["key"].to_numpy().view(np.uint64))
        same = (numbers >= 0) & (np.frombuffer(row["prints"], np.int32)[numbers] == questions["print"].to_numpy())
        keepers = np.frombuffer(row["keepers"], np.int64)[numbers[same]]
        return (questions.select(["block", "key", "print"]).filter(pa.array(same))
                .append_column("keeper", pa.array(keepers)))

    return (asked.withColumn("shard", _shard(F.col("key"), shards)).groupBy("shard").cogroup(index.groupBy("shard"))
            .applyInArrow(probe, "block bigint, key bigint, print int, keeper bigint"))


def _others(docs: DataFrame) -> Column:
    """All columns but the text, carried along as one."""
    return F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))


def drop_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share, except in the last of them.

    Returns all columns with the remaining lines as text, plus ``n_lines`` (before) and
    ``n_dropped``.  Lines are compared without outer blanks and ASCII case; those shorter
    than ``min_chars`` code points stay.  Lines count as equal if 96 bits of hash agree.
    Null and empty texts are one empty line and come back as they are.  Every row counts as a
    document; rows that share the largest doc_id all keep the line, and a null doc_id
    is smaller than any other.
    """
    index, shards = build_index(docs, min_chars, min_docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(size // BYTES_PER_BLOCK + 1)).cast("long").alias("block"),
                        "doc_id", "text", line_keys(F.col("text"), min_chars).alias("keys"), _others(docs).alias("row"))
    asked = (dealt.select("block", F.explode(F.array_distinct(F.filter("keys", lambda k: k.isNotNull()))).alias("k"))
             .select("block", "k.key", "k.print").distinct())
    known = look_up(asked, index, shards)

    def clean(rows: pa.Table, lines: pa.Table) -> pa.Table:
        keeper = dict(zip(zip(lines["key"].to_pylist(), lines["print"].to_pylist()), lines["keeper"].to_pylist()))
        texts, n_lines, n_dropped = [], [], []
        for doc_id, text, keys in zip(rows["doc_id"].to_pylist(), rows["text"], rows["keys"].to_pylist()):
            doc_id = NO_ID if doc_id is None else doc_id
            stays = [k is None or keeper.get((k["key"], k["print"]), doc_id) == doc_id for k in keys]
            text = text.as_py()
            if not all(stays):
                text = "\n".join(line for line, stay in zip(text.split("\n"), stays) if stay)
            texts.append(text)
            n_lines.append(len(stays))
            n_dropped.append(len(stays) - sum(stays))
        return pa.table({"row": rows["row"], "kept": pa.array(texts, pa.string()), "n_lines": n_lines, "n_dropped": n_dropped})

    row_type = dealt.schema["row"].dataType.simpleString()
    cleaned = (dealt.groupBy("block").cogroup(known.groupBy("block"))
               .applyInArrow(clean, f"row {row_type}, kept string, n_lines bigint, n_dropped bigint"))
    return cleaned.select(*(F.col("kept").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns),
                          "n_lines", "n_dropped")

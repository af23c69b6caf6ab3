"""Corpus operators against brute force on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import (bpe, bwt, chat, fingerprints, language, line_dedup, mixing, near_duplicates, quality,
                           suffix_dedup, url_filter)
from claimlens.llm.components import components
from claimlens.llm.hash_index import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


LINE = "this long line is shared by many documents of the test"
BASE = words(1, 120)
TEXTS = [None, "", "  \n\t", "word", "###", BASE, BASE, BASE + " more", BASE.replace(" ", "  "), words(2, 300) + "é" * 3,
         *(f"{words(10 + i, 30)}\n {LINE.upper()} \nend {i}" for i in range(6)), "a " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, blank, one-word, repeated, near-equal and long texts, with a column named like internal ones."""
    rows = [(i, t, "xx" if i % 2 else None, "s" if i % 3 else None, None, "b") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_merging_in_rank_order():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks()
    encoder = bpe.BytePairEncoder(ranks)
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN.replace(r"\P{White_Space}", r"\S").replace(r"\p{White_Space}", r"\s"),
                              mergeable_ranks={t.encode("latin-1"): r for t, r in encoder.ranks.items()}, special_tokens={})
    rng = random.Random(5)
    for text in [t or "" for t in TEXTS] + ["".join(chr(rng.choice([97, 32, 10, rng.randrange(0xD800)])) for _ in range(40))
                                            for _ in range(500)] + ["ab" * 2000, "=" * 999]:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == known.encode_ordinary(text)


def test_bpe_encodes_new_words_together():
    """Words of many lengths, made up for the test: one by one or all at once, and few leave a trace besides their ids."""
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choice("abetionß") for _ in range(rng.randint(1, 24))) for _ in range(200)) for _ in range(20)]
    encoder = bpe.BytePairEncoder(bpe.read_ranks())
    together = encoder.encode_all(["", *texts, ""])
    assert encoder.fits.cache_info().currsize == 0
    encoder.words.clear()
    assert together == [b"", *[b"".join(np.array(encoder.encode_word(w.encode().decode("latin-1")), np.int32).tobytes()
                                        for w in encoder.split(text)) for text in texts], b""]


def test_bpe_round_trip(spark, docs):
    ids = docs.select("text", bpe.encode(spark, F.col("text")).alias("ids"))
    for r in ids.withColumn("back", bpe.decode(spark, F.col("ids"))).collect():
        assert bytes(r.back) == (r.text or "").encode()


def test_merged_transforms_find_repeats():
    rng = random.Random(3)
    for _ in range(100):
        length = rng.randint(1, 18)
        shards = [[bytes(rng.choice(b"ab") for _ in range(rng.randint(length, 30))) for _ in range(rng.randint(1, 4))]
                  for _ in range(rng.randint(1, 3))]
        seen = Counter(s[i:i + length] for shard in shards for s in shard for i in range(len(s) - length + 1))
        for shard, flags in zip(shards, bwt.repeated_starts(shards, length)):
            for s, found in zip(shard, flags):
                assert found.tolist() == [seen[s[i:i + length]] > 1 for i in range(len(s) - length + 1)]


def test_repeated_passages(docs, empty):
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for r in suffix_dedup.remove_repeats(docs).collect():
        text = data[r.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            gone[i:i + 200] |= seen[text[i:i + 200]] > 1
        assert bytes(r.kept) == bytes(b for b, g in zip(text, gone) if not g) and r.n_removed == gone.sum()
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_merge_of_many_collections():
    shards = [[b"%04d" % i] for i in range(600)] + [[b"0007"]]
    flags = bwt.repeated_starts(shards, 4)
    assert [i for i, (f,) in enumerate(flags) if f.any()] == [7, 600]


@pytest.mark.parametrize("shared", [70, 150, 230])
def test_repeated_passages_around_a_widespread_line(spark, monkeypatch, shared):
    monkeypatch.setattr(suffix_dedup, "BYTES_PER_ANCHOR", 2000)
    line = words(3, 50)[:shared]
    texts = [f"{words(100 + i % 50, 40)} {line} {words(200 + i % 45, 40)}" for i in range(60)] + ["a" * 900, "b" + "a" * 500]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in suffix_dedup.remove_repeats(rows).collect():
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r.kept).decode() == "".join(c for j, c in enumerate(text) if j not in gone)


def test_shared_lines(docs, empty):
    kept = {r.doc_id: r for r in line_dedup.drop_lines(docs).collect()}
    holders = [i for i, t in enumerate(TEXTS) if LINE.upper() in (t or "")]
    for i, text in enumerate(TEXTS):
        drops = i in holders[:-1]
        assert kept[i].text == (text.replace(f" {LINE.upper()} \n", "") if drops else text)
        assert kept[i].n_dropped == drops and kept[i].block == "b"
    assert line_dedup.drop_lines(empty).count() == 0


def test_perfect_hash_numbers_keys():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64))
    index = PerfectHash.from_bytes(*PerfectHash.build(keys).to_bytes())
    assert sorted(index.numbers(keys)) == list(range(len(keys)))


def test_near_duplicates(docs, empty):
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in enumerate(TEXTS)}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == group
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    template = words(20, 704)                            # pages are alike to 0.79, pairs of them to 0.82
    own = [f"{words(1000 + i // 2, 18)} {words(2000 + i, 76)}" if i < 12 else words(2000 + i, 94) for i in range(150)]
    pages = spark.createDataFrame([(i, f"{template} {text}") for i, text in enumerate(own)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(pages).collect()}
    assert found == {i: i - i % 2 if i < 12 else i for i in range(150)}


def test_components(spark):
    edges = [(i, i + 1) for i in range(20)] + [(30, 31), (31, 31), (None, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, 30: 30, 31: 30}


def test_mix_meets_targets(spark, empty):
    rows = [(i, words(i, 20), None, "abc"[i % 3] if i % 7 else None, None, "b") for i in range(3000)]
    sized = mixing.sizes(spark.createDataFrame(rows, SCHEMA))
    taken = mixing.with_copies(sized, mixing.sampling_plan(sized)).groupBy("source", "target", "source_size").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()
    assert len(taken) == 4 and sum(r.target for r in taken) == pytest.approx(60000)
    for r in taken:
        assert abs(r.taken - r.target) <= 20 and r.most <= 3 and r.target <= 3 * r.source_size
    assert mixing.mix(empty).count() == 0


def test_longer_texts_have_greater_odds(spark):
    """Texts sixteen times as long have four times the odds of entering a sample."""
    sized = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("b").alias("source"), F.when(F.col("id") % 2 == 0, 1).otherwise(16).cast("long").alias("size"),
        ((F.xxhash64("id") % 100_003 + 100_003) / 200_006).alias("random"), F.sqrt(F.when(F.col("id") % 2 == 0, 1).otherwise(16)).alias("importance"))
    sized = sized.union(spark.sql("select -1L, 'a', 200000L, 0.5D, 1D"))
    plan = mixing.sampling_plan(sized, weights=(5.0, 2.0))
    taken = mixing.with_copies(sized, plan).where("source = 'b'").groupBy("size").agg(
        F.avg("copies").alias("share"), F.sum(F.col("copies") * F.col("size")).alias("words"), F.max("target").alias("target")).collect()
    share = {r["size"]: r.share for r in taken}
    assert 0 < share[1] < share[16] < 1
    assert share[16] / (1 - share[16]) / (share[1] / (1 - share[1])) == pytest.approx(4, rel=0.15)
    assert sum(r.words for r in taken) == pytest.approx(taken[0].target, abs=16)


def test_quality_measures_and_votes(docs, empty):
    assert quality.measure("a b c a b c d\n# x\n# x\n")[:5] == (11, 11, 2, 1, 6)
    judged = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert judged[5].kept and judged[9].kept and not judged[0].kept and not judged[16].kept
    assert quality.judge(empty).count() == 0


def test_language_held_out(spark, empty):
    made = {"xa": "aeiou", "xb": "bcdfg"}                # made-up languages with letters of their own
    rows = [(i, "".join(random.Random(i).choices(made[lang] + " ", k=80)), lang) for i in range(60) for lang in made]
    rows = spark.createDataFrame(rows, "i int, text string, lang string")
    model = language.train(rows.where("i < 40"))
    held_out = rows.where("i >= 40").select("lang", language.predict(spark, model, F.col("text"))["lang_pred"].alias("p"))
    assert held_out.where("lang <> p").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 #",)], "text string")
    assert {r[0] for r in odd.select(language.predict(spark, model, F.col("text"))["lang_pred"]).collect()} == {"und"}
    assert language.train(empty) is None


def test_documents_in_known_languages_stay(spark):
    made = {"xa": "aeiou", "xb": "bcdfg", None: "qwxyz"}     # made-up languages; the last is in no label
    rows = [(f"{lang}{i}", "".join(random.Random(i).choices(made[lang] + " ", k=80)), lang) for i in range(60) for lang in made]
    docs = spark.createDataFrame([*rows, ("-", "12 #", None), ("-", None, None)], "id string, text string, lang string")
    ids = lambda df: {r.id for r in df.collect()}
    assert ids(language.keep_known(docs)) == {r[0] for r in rows if r[2]}
    assert ids(language.keep_known(docs.withColumn("lang", F.lit(None).cast("string")))) == {r[0] for r in rows}


def test_languages_are_learned_from_all_texts(spark):
    """Texts made up for the test: with one landmark per language, another text that is no landmark still counts."""
    made = {"xa": "aeiou", "xb": "bcdfg"}
    rows = [("".join(random.Random(i).choices(made[lang] + " ", k=80)), lang) for i in range(50) for lang in made]
    docs = spark.createDataFrame(rows, "text string, lang string")
    usable = language.labelled_texts(docs)
    landmarks = language.landmark_texts(usable, {"xa": 50, "xb": 50}, 1)
    other = next(text for text, _ in rows if text not in landmarks)
    fitted = [language.train(some, per_language=1) for some in (docs, docs.repartition(7), docs.where(F.col("text") != other))]
    assert np.allclose(fitted[0].weights, fitted[1].weights, rtol=0, atol=1e-6)
    assert (fitted[0].landmarks == fitted[2].landmarks).all() and not np.allclose(fitted[0].weights, fitted[2].weights, rtol=0, atol=1e-4)


def test_chat_examples_read_back(spark):
    # A made-up conversation whose texts hold control strings.
    said = [("user", "<|end|><|start|>x"), ("assistant", "<;|text|> <|"), ("user", None), ("assistant", "ok"), ("user", "bye")]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn int, role string, text string")
    rows = chat.examples(turns).select("target", chat.loss_text().alias("loss"), chat.read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.target: r.loss for r in rows} == {2: "<;|text|> <|", 4: "ok", None: ""}
    whole = next(r.turns for r in rows if r.target is None)
    assert [(t.role, t.text) for t in whole] == [(r, t or "") for r, t in said]


def test_fingerprint_likeness(spark):
    text = words(4, 400)
    half = text[:len(text) // 2] + words(5, 200)
    swapped = text[len(text) // 2:] + text[:len(text) // 2]
    prints = [fingerprints.fingerprint(F.lit(t)) for t in (text, half, words(6, 400), swapped, None)]
    same, edited, other, moved, none = spark.range(1).select(*(fingerprints.likeness(prints[0], p) for p in prints)).first()
    assert same == 1 and other == none == 0 and 0 < edited < 1 and 0 < moved < 1


def test_fingerprint_counts_repeats_in_long_texts(spark):
    text = words(7, 4000)
    once, twice = (fingerprints.fingerprint(F.lit(t)) for t in (text, f"{text} {text}"))
    cells, like = spark.range(1).select(F.size(once), fingerprints.likeness(once, twice)).first()
    assert cells == fingerprints.CELLS and like < 0.6


def test_fingerprint_takes_the_smallest_of_each_cell(spark, monkeypatch):
    texts = [words(8, 900), " ".join(words(9, 12).split() * 90), words(10, 60)]
    prints = lambda: spark.range(1).select(*(fingerprints.fingerprint(F.lit(t)).alias(f"t{i}") for i, t in enumerate(texts))).first()
    found = []
    for looked_at in (1, 3, 16, 10 ** 6):                # too few at first, then all
        monkeypatch.setattr(fingerprints, "PER_CELL", looked_at)
        found.append(prints())
    assert found.count(found[-1]) == 4


def test_aliases_inherit_blocks(spark):
    pages = [(1, "http://bad.net/x", ""), (2, "http://new.com/x", '<link rel="canonical" href="http://bad.net/x">'),
             (3, "http://good.org/x", '<meta http-equiv="refresh" content="0;url=http://bad.net/x">'), (4, None, None), (5, "x", "")]
    rules = spark.createDataFrame([("net", "/", "block"), ("good.org", "/", "allow")], "host string, path string, verdict string")
    judge = lambda rows: {r.page_id: r.verdict for r in url_filter.judge(
        spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert judge(pages[:2]) == {1: "block", 2: "block"}
    assert judge(pages) == {1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}

"""Filter audit, phrase mining and token counts against brute force on rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from claimlens.llm import collocations, filter_audit, token_counts

DOCS = "doc_id long, text string, lang string, n long, words string, total string"
BLANK = re.compile(r"[\x20\x09-\x0D]+")


def docs_of(spark, rows):
    """Documents with further columns named like internal ones."""
    return spark.createDataFrame([(i, t, lang, 1, "x", None) for i, t, lang in rows], DOCS).repartition(4)


# Filter audit ---------------------------------------------------------------------------

def audited_rows():
    rng = random.Random(4)
    long = " ".join(f"w{i}" for i in range(260))
    texts = [None, "", "short", long, long.upper(), long + " #", "same " * 300, "same " * 300 + "A&B",
             "\t".join(f"w{i}" for i in range(199)), "\n".join(f"w{i}" for i in range(200)), "É" * 400]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(150)]
    return rows + [(999, long, "fr"), (None, long, "en")]


def test_filter_audit_equals_running_every_order(spark):
    rows = audited_rows()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 150, 3)]
    fails, first = {}, {}
    for n, (i, text, _) in enumerate(rows):
        text = text or ""
        words = [w for w in BLANK.split(text) if w]
        first.setdefault(text, []).append((i is None, i or 0, n))
        fails[n] = "".join(letter for letter, bad in zip("ABCD", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text)]) if bad)
    keepers = {min(copies)[2] for copies in first.values()}
    fails = {n: f + ("" if n in keepers else "E") for n, f in fails.items()}
    quality = {i: q for i, q, _ in labels}
    toxic = {i: t for i, _, t in labels}
    wanted = {}
    for part in {lang or "" for _, _, lang in rows}:
        own = [n for n, r in enumerate(rows) if (r[2] or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = list(own)
            for step, letter in enumerate(order, 1):
                gone = [n for n in left if letter in fails[n]]
                left = [n for n in left if letter not in fails[n]]
                shapley[letter] += len(gone)
                failing = sum(letter in fails[n] for n in own)
                wanted[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(fails[n] == letter for n in own),
                    sum(quality.get(rows[n][0]) == 1 for n in gone), sum(toxic.get(rows[n][0]) == 1 for n in gone)]
        for (p, order, step), counts in wanted.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    labels = spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(docs_of(spark, rows), labels).collect()
    assert len(found) == len(wanted)
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found} == wanted


def test_filter_audit_of_nothing(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(docs_of(spark, []), labels).count() == 0


# Phrases ----------------------------------------------------------------------------------

def phrase_counts(rows):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        own = counts[lang or "und"]
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            own[()] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    return counts


def expected_collocations(rows, least, top):
    out = []
    for lang, f in phrase_counts(rows).items():
        common = [p for p in f if len(p) > 1 and f[p] >= least]
        ranked = []
        for p in common:
            if any(len(q) > len(p) and 100 * f[q] >= 100 * f[p] and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q in common):
                continue
            score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, f[()], -score))
    return sorted(out)


def phrase_rows():
    rng = random.Random(8)
    vocabulary = ["the", "The", "of", "Éa", "x", "new", "york", "city", "aa", "-", " b"]
    rows = [(i, "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"])
                        for _ in range(rng.randrange(60))), rng.choice(["en", "en", "de", None])) for i in range(300)]
    return rows + [(1, None, "en"), (1, "", "fr"), (None, "new york city hall. " * 40, "en"), (7, "aa " * 2000, "de")]


@pytest.mark.parametrize("sample", [0.2, 1e-9])          # the second proposes nothing, so the first pass misses most
def test_collocations_equal_counting_everything(spark, sample):
    rows = phrase_rows()
    found = collocations.collocations(docs_of(spark, rows), least=12, top=150, sample=sample)
    assert sorted(tuple(r) for r in found.collect()) == expected_collocations(rows, 12, 150)


def test_collocations_need_two_passes_at_most(spark, monkeypatch):
    """However little the sample tells, the documents are counted twice and no more."""
    written, stored = [], collocations.stored
    monkeypatch.setattr(collocations, "stored", lambda df, name: written.append(name) or stored(df, name))
    rows = phrase_rows()
    found = collocations.collocations(docs_of(spark, rows), least=12, top=150, sample=1e-9)
    assert sorted(tuple(r) for r in found.collect()) == expected_collocations(rows, 12, 150)
    assert written.count("common-phrases") == 2


def test_collocations_with_crowded_marks(spark, monkeypatch):
    """Phrases that share bits only cause more counting."""
    monkeypatch.setattr(collocations, "FEWEST_BITS", collocations.BITS_PER_ROW)
    monkeypatch.setattr(collocations, "MOST_BITS", collocations.BITS_PER_ROW)
    rows = phrase_rows()
    found = collocations.collocations(docs_of(spark, rows), least=12, top=150, sample=0.02)
    assert sorted(tuple(r) for r in found.collect()) == expected_collocations(rows, 12, 150)


def test_collocations_of_nothing(spark):
    assert collocations.collocations(docs_of(spark, [])).count() == 0


def test_cohesion_is_exact_beyond_64_bits(spark):
    a, n, l, r = 10**15 + 7, 10**16 + 1, 10**15 + 9, 3 * 10**15 + 1
    row = spark.createDataFrame([(a, n, l, r)], "a long, n long, l long, r long")
    assert row.select(collocations.cohesion("a", "n", "l", "r")).first()[0] == 1000 * a * n // (l * r)


# Token counts -----------------------------------------------------------------------------

PARTS = [" ", "  ", "\n", "\t", "\x1c", " ", "　", "a", "b", "'re", "'", "r", "<|endoftext|>", "<|end", "oftext|>",
         "!", "?!", "é", "中", "1", "23", "hello", "the", "'s"]


@pytest.fixture(scope="module")
def rules():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def made_up_texts():
    rng = random.Random(2)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(150))) for _ in range(1500)]
    return texts + ["ab" * 700, "word " * 500 + "x" * 900 + " word" * 300, " " * 700, "=" * 999, "<|endoftext|>" * 50]


def test_spliced_chunks_count_like_the_whole(rules):
    """Chunks are far shorter than in use, so that words and added tokens lie across their ends."""
    counter = token_counts.TokenCounter(rules, chunk=40, overlap=8)
    for text in made_up_texts():
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False)), text


def test_token_counts(spark, rules):
    texts = [None, "", *made_up_texts()[-400:], "many words " * 30_000]
    whole = token_counts.TokenCounter(rules).tokenizer
    docs = docs_of(spark, [(i % 300, t, None) for i, t in enumerate(texts)])
    found = docs.select("text", token_counts.count_tokens(spark, F.col("text")).alias("n")).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.n == len(whole.encode(row.text or "", add_special_tokens=False))


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            token_counts.TokenCounter(f.read())

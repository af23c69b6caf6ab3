"""Order MinHash fingerprints: likeness that follows edit distance.

A text's k-mers are pairs of neighbouring words, numbered by occurrence so that repeats
count.  The hashes of k-mer and number deal them into a fixed number of cells.  In each cell the two k-mers with
the smallest hashes are put back into text order, and that pair is hashed.  Two texts share
a cell only if they share its k-mers and their order, so moved passages lower the likeness
just as edits do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.llm.common import BLANKS, WORD_BREAK

CELLS = 48          # hashed pairs per fingerprint
PER_CELL = 16       # k-mers per cell that are sorted, on average, in long texts; all if a cell then lacks any


def fingerprint(text: Column) -> Column:
    """``array<bigint>`` with a hash per cell that has any k-mers.

    Null and blank texts have an empty fingerprint; a single word is a k-mer of its own.
    Texts of any length are read whole.
    """
    inner = F.btrim(F.translate(F.coalesce(text, F.lit("")), BLANKS, " " * len(BLANKS)))
    cells = _let(F.split(inner, " "), lambda words: _let(F.sort_array(_kmers(words)), lambda kmers: _let(
        _numbered(kmers), lambda entries: _let(_lowest(entries), _cells))))
    return F.when(inner != "", cells).otherwise(F.array().cast("array<bigint>"))


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _kmers(words: Column) -> Column:
    """(kmer, at) of every pair of neighbouring words."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - 2, F.lit(0)))
    return F.transform(places, lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1)).alias("kmer"), i.alias("at")))


def _numbered(kmers: Column) -> Column:
    """(cell, rank, at, kmer) of every occurrence; equal k-mers are neighbours here.

    Every occurrence ranks by a hash of k-mer and number, so later ones are as likely to be
    among the smallest as first ones.
    """
    def entry(x: Column, nth: Column) -> Column:
        rank = F.xxhash64(x["kmer"], nth)
        return F.struct(F.pmod(rank, F.lit(CELLS)).alias("cell"), rank.alias("rank"),
                        x["at"].alias("at"), x["kmer"].alias("kmer"))

    starts = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), lambda i: ~F.get(kmers, i)["kmer"].eqNullSafe(
        F.get(kmers, i - 1)["kmer"]))
    return _let(starts, lambda starts: F.flatten(F.transform(starts, lambda start, run: F.transform(
        F.slice(kmers, start + 1, F.coalesce(F.get(starts, run + 1), F.size(kmers)) - start), entry))))


def _lowest(entries: Column) -> Column:
    """Sorted entries that hold the two smallest of every cell.

    The lowest ranks are enough if they put two entries into each cell; if not, all are sorted.
    """
    share = F.least(F.lit(1.0), F.lit(float(CELLS * PER_CELL)) / F.size(entries))
    limit = (F.lit(2.0 ** 64) * share - F.lit(2.0 ** 63)).cast("bigint")
    low = _let(limit, lambda limit: F.sort_array(F.filter(entries, lambda x: x["rank"] <= limit)))
    seconds = lambda low: F.size(F.array_distinct(F.transform(F.filter(
        low, lambda x, i: F.coalesce(F.get(low, i - 1)["cell"] == x["cell"], F.lit(False))), lambda x: x["cell"])))
    return _let(low, lambda low: F.when((F.size(low) == F.size(entries)) | (seconds(low) == CELLS), low)
                .otherwise(F.sort_array(entries)))


def _cells(entries: Column) -> Column:
    """For each cell of the sorted entries, the hash of its two smallest in text order."""
    opens = F.filter(F.transform(entries, lambda x, i: F.when(
        ~F.coalesce(F.get(entries, i - 1)["cell"] == x["cell"], F.lit(False)), i)), lambda i: i.isNotNull())

    def pair(i: Column) -> Column:
        x, y = F.get(entries, i), F.get(entries, i + 1)
        both = F.coalesce(y["cell"] == x["cell"], F.lit(False))
        return (F.when(~both, F.xxhash64(x["cell"], x["kmer"]))
                .when(x["at"] < y["at"], F.xxhash64(x["cell"], x["kmer"], y["kmer"]))
                .otherwise(F.xxhash64(x["cell"], y["kmer"], x["kmer"])))

    return F.transform(opens, pair)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal cells, 0 to 1; two empty fingerprints are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def as_string(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda x: F.lower(F.hex(x))), ":")

"""Grouping of words that differ by one letter, found through pivotal grams.

Two words at most one edit apart share one of any two grams that don't overlap.  All
two-letter grams have one order, the rare ones first.  A word's first three grams in
that order are its prefix, and the two of them that don't overlap and are rarest
together are its pivots.  Of two such words, the one whose prefix ends earlier has a
pivot in the other's prefix, so it is enough to look up pivots among prefixes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.lines import LOWER, UPPER
from adfunnel.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Grams are counted in so many buckets, which bounds the table that every task gets.
GRAM_BUCKETS = 1 << 16


def count_words(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)`` for runs of Latin letters, A-Z in lower case, of enough letters and occurrences.

    NULL and empty texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.char_length("word")
    lower = F.when(plain, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))
    return (
        runs.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
        .groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )


class GramOrder:
    """The order of grams by how many words hold them, and what follows from it for a word."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.tolist()
        self.ranks: dict[str, tuple[int, str]] = {}

    def rank(self, gram: str) -> tuple[int, str]:
        if gram not in self.ranks:
            self.ranks[gram] = self.counts[zlib.crc32(gram.encode()) % GRAM_BUCKETS], gram
        return self.ranks[gram]

    def prefix(self, word: str) -> list[tuple[tuple[int, str], int]]:
        """Rank and position of the three first grams, and of any others that equal the third."""
        grams = sorted((self.rank(word[i:i + 2]), i) for i in range(len(word) - 1))
        return [gram for gram in grams if gram[0] <= grams[min(2, len(grams) - 1)][0]]

    @staticmethod
    def pivots(prefix: list[tuple[tuple[int, str], int]]) -> tuple[int, int] | None:
        """Positions of the two grams that don't overlap and have the smallest sum of counts.

        Dynamic programming over the prefix by position: ``best`` is the rarest gram
        that ends before the current one.
        """
        by_place = sorted((at, rank[0]) for rank, at in prefix)
        chosen, best, ended = None, None, 0
        for at, count in by_place:
            while by_place[ended][0] + 2 <= at:
                before, rarity = by_place[ended]
                best = min(best or (rarity, before), (rarity, before))
                ended += 1
            if best:
                found = best[0] + count, best[1], at
                chosen = min(chosen or found, found)
        return chosen and chosen[1:]


def _sides(word: str, at: int, edit_after: bool) -> tuple[str, str]:
    """The part of ``word`` up to the end of the gram at ``at`` that the edit leaves alone, and the part with the edit."""
    return (word[:at + 2], word[at + 2:]) if edit_after else (word[at:], word[:at])


def index_keys(word: str, at: int) -> Iterator[str]:
    """Keys of a word under one gram of its prefix.

    An edit before the gram leaves everything from the gram on as it was, and also one
    half of the text before; an edit after the gram likewise.  The unchanged text
    fixes the gram's distance from that end of the word.
    """
    for after in (False, True):
        same, edited = _sides(word, at, after)
        half = len(edited) // 2
        yield f"{after:d}{len(edited)} {same} <{edited[:half]}"
        yield f"{after:d}{len(edited)} {same} >{edited[half:]}"


def probe_keys(word: str, first: int, second: int) -> Iterator[str]:
    """Keys under which the index holds the words one edit away, by this word's pivots.

    An edit that isn't after the first pivot is before the second.  The other word's
    edited part may be one letter shorter or longer.
    """
    for after, at in ((True, first), (False, second)):
        same, edited = _sides(word, at, after)
        for size in range(max(0, len(edited) - 1), len(edited) + 2):
            half = size // 2
            yield f"{after:d}{size} {same} <{edited[:half]}"
            if size - half <= len(edited):
                yield f"{after:d}{size} {same} >{edited[len(edited) - (size - half):]}"


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words(word, n)`` that are one edit apart: ``(word, n, near, near_n)``, each both ways.

    An edit inserts, deletes or replaces one code point.  Words are distinct and not
    NULL; those of under four letters have no two separate grams and are left out.
    """
    grams = words.select(F.explode(F.expr("transform(sequence(1, char_length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    bucket = (F.crc32("gram") % GRAM_BUCKETS).cast("int").alias("bucket")
    counts = np.zeros(GRAM_BUCKETS, np.int64)
    for row in grams.groupBy(bucket).count().collect():
        counts[row[0]] = row[1]
    sent = words.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = GramOrder(sent.value)
        for batch in batches:
            keys, places, probes = [], [], []
            for place, word in enumerate(batch["word"].to_pylist()):
                prefix = order.prefix(word)
                pivots = order.pivots(prefix)
                for probe, found in (
                    (True, set(probe_keys(word, *pivots)) if pivots else ()),
                    (False, {key for _, at in prefix for key in index_keys(word, at)}),
                ):
                    keys += found
                    places += [place] * len(found)
                    probes += [probe] * len(found)
            rows = batch.take(pa.array(places, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(probes, pa.bool_()), *rows.columns], ["key", "probe", "word", "n"])

    keyed = stored(words.where("char_length(word) >= 4").select("word", "n").mapInArrow(run, "key string, probe boolean, word string, n long")
                   .withColumn("key", F.xxhash64("key")), "grams")
    probes = keyed.where("probe").select("key", "word", "n")
    index = keyed.where("not probe").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = (
        probes.join(index, "key").where("word <> near and levenshtein(word, near, 1) = 1")
        .select("word", "n", "near", "near_n")
    )
    other = found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return found.unionAll(other).distinct()


def variant_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """Group ``words(word, n)`` under the forms that they are probably variants of.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the most frequent of
    the words one edit away (of equally frequent ones the first in code-point order),
    if it occurs at least ``times`` as often; ``root`` is where the forms lead.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("top")
    )
    enough = -F.col("top.less") >= times * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(enough, F.col("top.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("top.less")).alias("form_n"),
    ), "forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(formed: DataFrame) -> DataFrame:
    """``(word, root)``: each round doubles the steps taken, and counts rise along them, so there is no circle."""
    roots = stored(formed.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """:func:`variant_forms` of the words of ``docs``; see :func:`count_words` for what counts as a word."""
    return variant_forms(stored(count_words(docs, text, min_chars, min_count), "words"), times)

"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Disguised spellings are folded first: look-alike letters of other alphabets, and
digits and signs that stand for letters.  The lexicon's terms and weights, its
exception phrases and the final scale are learned from labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import bounded_sample, stored

#: Letters of other alphabets by the Latin letters that they look like.
LOOK_ALIKES = {
    "a": "аα", "b": "ьβ", "c": "сϲ", "e": "еєε", "h": "һ", "i": "іιı", "j": "ј", "k": "кκ", "m": "м", "n": "п",
    "o": "оοσ", "p": "рρ", "s": "ѕ", "t": "тτ", "u": "υ", "v": "ν", "x": "хχ", "y": "уγ",
}
#: Capitals that look like another Latin letter than their small forms do.
CAPITALS = str.maketrans({x: latin for latin, others in {"b": "ВΒ", "h": "НΗ", "n": "Ν", "z": "Ζ", "y": "Υ", "m": "Μ"}.items() for x in others})
#: Digits and signs by the letters that they stand for inside words.
SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
ZERO_WIDTH = "​‌‍⁠﻿­"
FOLD = str.maketrans(
    {x: latin for latin, others in LOOK_ALIKES.items() for x in others} | SIGNS
    | dict.fromkeys(ZERO_WIDTH) | dict.fromkeys(range(0x300, 0x370))
    | {x: " " for x in "\t\n\x0b\x0c\r.,;:!?\"'()[]{}<>|/\\*&%#=+~_-`^"}
)
#: A term is a word or the start of a word with so many letters.
STEM_LETTERS = range(4, 9)
#: An exception phrase has at most so many words, one of which holds a term.
PHRASE_WORDS = 4


def folded(text: str | None) -> str:
    """The text in lower case with disguises undone and one blank around and between words.

    Styled letters count as plain ones, and accents are dropped.
    """
    plain = text or ""
    if not plain.isascii():
        plain = unicodedata.normalize("NFKD", plain).translate(CAPITALS)
    return f" {' '.join(plain.lower().translate(FOLD).split())} "


@dataclass
class Lexicon:
    """Weighted terms, phrases in which they don't count, and the scale from weight to score."""

    terms: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, float, float] = (0.0, 1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        """Terms by their weight; exception phrases by None."""
        if not self.terms:
            return None
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def matched_weight(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """Weights of the terms in a folded text, without those inside an exception phrase."""
    if automaton is None:
        return 0.0
    found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(text)]
    total, spared = 0.0, len(text)  # from the last match back: where the exception phrases that reach this far start
    for start, end, weight in sorted(found, key=lambda match: (-match[1], match[2] is not None)):
        if weight is None:
            spared = min(spared, start)
        elif start < spared:
            total += weight
    return total


def _terms(text: str) -> set[str]:
    """The words of a folded text and their beginnings, each after a blank."""
    out: set[str] = set()
    for word in set(text.split()):
        out.add(f" {word} ")
        out.update(f" {word[:size]}" for size in STEM_LETTERS if size <= len(word))
    return out


def _phrases(text: str, terms: frozenset[str]) -> set[str]:
    """The word sequences of a folded text in which a word holds one of the terms."""
    words = text.split()
    holders = {word for word in set(words) if not terms.isdisjoint(_terms(word))}
    return {
        f" {' '.join(words[start:start + size])} "
        for at, word in enumerate(words) if word in holders
        for size in range(1, PHRASE_WORDS + 1)
        for start in range(max(0, at - size + 1), min(at, len(words) - size) + 1)
    }


def _document_counts(rows: DataFrame, parts: Callable[[str], set[str]]) -> DataFrame:
    """In how many toxic and other documents of ``rows(text, toxic)`` each of the folded text's ``parts`` stands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()

        def told() -> pa.RecordBatch:
            found = list(counts[0].keys() | counts[1].keys())
            numbers = [pa.array([counts[k][x] for x in found], pa.int64()) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *numbers], ["part", "clean", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                counts[int(toxic.as_py())].update(parts(folded(text.as_py())))
            if len(counts[0]) > 1_000_000:
                yield told()
                counts = Counter(), Counter()
        yield told()

    return (
        rows.select("text", "toxic").mapInArrow(run, "part string, clean long, toxic long")
        .groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _weighted(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(key, weight, words)`` for each text of ``rows(key, text)``."""
    sent = rows.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = sent.value.automaton()
        for batch in batches:
            texts = [folded(x.as_py()) for x in batch.column(1)]
            weights = [matched_weight(t, automaton) for t in texts]
            words = [t.count(" ") - 1 for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64()), pa.array(words, pa.int64())], ["key", "weight", "words"])

    return rows.select("key", "text").mapInArrow(run, "key long, weight double, words long")


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method."""
    beta = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (labels - p) - ridge * beta
        bend = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(beta))
        beta += np.linalg.solve(bend, slope)
    return beta


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    max_documents: int = 20_000, min_toxic: int = 5, min_odds: float = 8.0, exceptions: tuple[str, ...] = (),
    min_clean: int = 5,
) -> Lexicon:
    """Learn terms, weights, exception phrases and scale from at most ``max_documents`` labelled documents.

    A term needs ``min_toxic`` toxic documents and odds of toxic to other documents
    that are ``min_odds`` times the usual.  A longer term whose beginning is one
    already isn't listed again.  Terms don't count in a phrase that stands in
    ``min_clean`` other documents and is no likelier in toxic ones, nor in the phrases
    given as ``exceptions``.
    Rows with a NULL key, label or text teach nothing.  Without toxic documents the
    lexicon is empty and every score 0.
    """
    chosen = bounded_sample(labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")), "key", max_documents)
    rows = stored(
        docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("text is not null")
        .join(F.broadcast(chosen.where("toxic in (0, 1)")), "key"), "labelled",
    )
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Lexicon({})
    odds = ((F.col("toxic") + 0.5) / toxic) / ((F.col("clean") + 0.5) / (clean + 1))
    found = (
        _document_counts(rows, _terms).withColumn("odds", odds).where((F.col("toxic") >= min_toxic) & (F.col("odds") >= min_odds))
        .select("part", "odds").collect()
    )
    terms: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (len(r["part"]), r["part"])):
        if not any(row["part"][:size] in terms for size in range(2, len(row["part"]))):
            terms[row["part"]] = math.log(row["odds"])
    if not terms:
        return Lexicon({})
    listed = frozenset(terms)
    harmless = (
        _document_counts(rows, lambda text: _phrases(text, listed)).where((F.col("clean") >= min_clean) & (odds <= 1))
        .select("part").collect()
    )
    lexicon = Lexicon(terms, sorted({row["part"] for row in harmless} | {folded(x) for x in exceptions}))
    weighed = rows.select("key", "toxic").join(_weighted(rows, lexicon), "key").where("weight > 0").select("weight", "words", "toxic").toPandas()
    if len(weighed):
        features = np.column_stack([np.ones(len(weighed)), np.log(weighed["weight"]), np.log1p(weighed["words"])])
        lexicon.scale = tuple(_logistic(features, weighed["toxic"].to_numpy(float)).tolist())
    return lexicon


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, score)`` for each row of ``docs``; NULL and empty texts score 0."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    base, by_weight, by_length = lexicon.scale
    logit = base + by_weight * F.log("weight") + by_length * F.log1p(F.col("words").cast("double"))
    score = F.when(F.col("weight") > 0, 1 / (1 + F.exp(-logit))).otherwise(0.0)
    return _weighted(rows, lexicon).select(F.col("key").alias(key), score.alias("score"))

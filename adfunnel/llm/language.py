"""Language identification by piece probabilities, summed over all ways to split a word.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all its segmentations into pieces, computed by
the forward algorithm; the piece probabilities are learned by expectation
maximisation over the words of labelled texts.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.bpe import read_vocabulary
from adfunnel.llm.bytelevel import Vocabulary
from adfunnel.llm.storage import bounded_sample, stored

UNKNOWN = "und"
#: Words are scored together up to so many bytes, or one by one if longer.
LATTICE_CELLS = 200_000
#: Count that every piece has besides what was seen.
FLOOR = 0.05
#: Scored words that a worker remembers.
CACHE_WORDS = 700_000
#: ASCII letters and all bytes beyond ASCII stay; the rest parts words.
LETTER_BYTES = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Words of letters in lower case."""
    return (text or "").lower().encode().translate(LETTER_BYTES).split()


@dataclass
class LanguageModel:
    """``weights`` holds a row of probabilities, one for each language, for each piece."""

    languages: list[str]
    pieces: dict[bytes, int]
    weights: np.ndarray
    prior: np.ndarray

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds every piece in a text of words that are parted by line feeds; bytes stand as letters."""
        found = ahocorasick.Automaton()
        for piece, number in self.pieces.items():
            if b"\n" not in piece:
                found.add_word(piece.decode("latin-1"), (number, len(piece)))
        found.make_automaton()
        return found

    def lattices(self, words: list[bytes]) -> Iterator[Lattice]:
        """The pieces in all words, in groups of words of similar length."""
        order = sorted(range(len(words)), key=lambda place: -len(words[place]))
        at = 0
        while at < len(order):
            places = order[at:at + max(1, LATTICE_CELLS // (len(words[order[at]]) + 1))]
            at += len(places)
            text = b"\n".join(words[p] for p in places).decode("latin-1")
            found = np.fromiter(((end, *piece) for end, piece in self.finder.iter(text)), np.dtype("i8,i4,i4"))
            sizes = np.array([len(words[p]) for p in places])
            begins = np.cumsum(sizes + 1) - sizes - 1
            word = np.searchsorted(begins, found["f0"], "right") - 1
            end = found["f0"] + 1 - begins[word]
            yield Lattice(np.array(places), sizes, word, end - found["f2"], end, found["f1"])

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in each language, over all its segmentations."""
        scores, weights = np.zeros((len(words), len(self.languages))), np.log(self.weights)
        for lattice in self.lattices([b" " + word for word in words]):
            prefixes = lattice.sums(weights)
            scores[lattice.places] = prefixes[lattice.sizes, np.arange(len(lattice.sizes))]
        return scores

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used over all segmentations; ``counts`` has a column for each language."""
        used, weights = np.zeros_like(self.weights), np.log(self.weights)
        for lattice in self.lattices(words):
            before, after = lattice.sums(weights), lattice.sums(weights, backward=True)
            word, whole = lattice.word, after[0]
            through = before[lattice.start, word] + weights[lattice.piece] + after[lattice.end, word] - whole[word]
            amounts = np.exp(through) * counts[lattice.places][word]
            for language in range(len(self.languages)):
                used[:, language] += np.bincount(lattice.piece, amounts[:, language], len(used))
        return used


@dataclass
class Lattice:
    """Words, longest first, and the pieces that stand in them from ``start`` to ``end``."""

    places: np.ndarray
    sizes: np.ndarray
    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def sums(self, weights: np.ndarray, backward: bool = False) -> np.ndarray:
        """Log-probability of all segmentations up to each byte of each word, or from it on.

        Each byte is a piece, so pieces end at and start from every byte.
        """
        out = np.full((self.sizes[0] + 1, len(self.sizes), weights.shape[1]), -np.inf)
        near, far = (self.start, self.end) if backward else (self.end, self.start)
        out[self.sizes if backward else 0, np.arange(len(self.sizes))] = 0
        order = np.lexsort((self.word, near))
        near, far, word, piece = near[order], far[order], self.word[order], self.piece[order]
        firsts = np.flatnonzero(np.r_[True, (near[1:] != near[:-1]) | (word[1:] != word[:-1])])
        steps = np.flatnonzero(np.r_[True, near[firsts][1:] != near[firsts][:-1], True])
        bounds = np.r_[firsts, len(near)]
        groups = list(zip(steps[:-1], steps[1:], strict=True))
        for low, high in reversed(groups) if backward else groups:
            rows = slice(bounds[low], bounds[high])
            values = out[far[rows], word[rows]] + weights[piece[rows]]
            at = firsts[low:high]
            out[near[at], word[at]] = np.logaddexp.reduceat(values, at - bounds[low], axis=0)
        return out


def _word_counts(rows: DataFrame) -> DataFrame:
    """``(word, language, n)`` over ``rows(text, language)``; each word follows a blank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter[bytes]] = {}
            for text, language in zip(batch.column(0), batch.column(1), strict=True):
                counts.setdefault(language.as_py(), Counter()).update(letter_words(text.as_py()))
            for language, words in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b" " + word for word in words], pa.binary()), pa.array([language] * len(words)), pa.array(list(words.values()), pa.int64())],
                    ["word", "language", "n"],
                )

    return rows.select("text", "language").mapInArrow(run, "word binary, language string, n long").groupBy("word", "language").agg(F.sum("n").alias("n"))


def learn_languages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
    max_documents: int = 10_000, rounds: int = 2, tokenizer: str | None = None,
) -> LanguageModel:
    """Learn piece probabilities from at most ``max_documents`` labelled texts.

    Rows with a NULL key, text or language teach nothing.  Without any such row the
    model knows no language, and every text is undetermined.
    """
    spark = docs.sparkSession
    known = docs.where(F.col(language).isNotNull() & F.col(key).isNotNull())
    chosen = bounded_sample(known.select(F.col(key).alias("key")), "key", max_documents)
    rows = known.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).join(F.broadcast(chosen.distinct()), "key")
    rows = stored(rows.where("text is not null"), "labelled")
    sizes = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    languages = sorted(sizes)
    pieces = {token: place for place, token in enumerate(Vocabulary(read_vocabulary(tokenizer)).ids)}
    prior = np.log(np.array([sizes[x] for x in languages], float) / max(1, sum(sizes.values())))
    model = LanguageModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)), prior)
    if not languages:
        return model
    counts = stored(_word_counts(rows), "words")
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            used = np.zeros_like(sent.value.weights)
            for batch in batches:
                words = batch.column(0).to_pylist()
                table = np.zeros((len(words), used.shape[1]))
                places = [sent.value.languages.index(x) for x in batch.column(1).to_pylist()]
                table[np.arange(len(words)), places] = batch.column(2).to_numpy()
                used += sent.value.expected_counts(words, table)
            piece, place = np.nonzero(used)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(used[piece, place])], ["piece", "place", "n"]
            )

        found = counts.mapInArrow(run, "piece int, place int, n double").groupBy("piece", "place").agg(F.sum("n").alias("n")).toPandas()
        weights = np.full_like(model.weights, FLOOR)
        weights[found["piece"], found["place"]] += found["n"]
        model = LanguageModel(languages, pieces, weights / weights.sum(axis=0), prior)
    return model


class _Scored(dict):
    """Numbers each new word; ``table`` holds the scores of those scored so far."""

    def __init__(self, languages: int) -> None:
        self.table, self.done = np.zeros((1024, languages)), 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def score(self, model: LanguageModel, new: list[bytes]) -> None:
        stop = self.done + len(new)
        if stop > len(self.table):
            self.table = np.vstack([self.table[:self.done], np.zeros((stop, self.table.shape[1]))])
        self.table[self.done:stop] = model.score_words(new)
        self.done = stop


_SCORED: dict[str, _Scored] = {}


def _scored(name: str, languages: int) -> _Scored:
    """The words that this worker has scored with the model ``name``."""
    if name not in _SCORED or len(_SCORED[name]) > CACHE_WORDS:
        _SCORED.clear()
        _SCORED[name] = _Scored(languages)
    return _SCORED[name]


def predict_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, language, score)`` for each row; the score is the language's posterior probability.

    A text that is NULL or has no letter is ``und`` with score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    name = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = _scored(name, len(sent.value.languages))
            before, found = len(scored), []
            for value in batch.column(1):
                content = value.as_py()
                words = letter_words(content)
                lettered = any(w[0] < 128 for w in words) or any(map(str.isalpha, content or ""))
                found.append(np.fromiter(map(scored.__getitem__, words), np.int64, len(words)) if lettered else None)
            scored.score(sent.value, [w for i, w in enumerate(scored) if i >= before])
            languages, scores = [], []
            for places in found:
                if places is None or not sent.value.languages:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = scored.table[places].sum(axis=0) + sent.value.prior
                best = int(total.argmax())
                languages.append(sent.value.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["key", "language", "score"])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key long, language string, score double").withColumnRenamed("key", key)

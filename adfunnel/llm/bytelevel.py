"""Byte-level BPE vocabularies, and texts cut into repeating pieces that encode on their own.

A byte-level BPE tokenizer splits a text by a pattern that never joins a word with
what stands behind it, so the ids of a text are the ids of its words in a row.
Words repeat, so each worker encodes a word once and looks it up from then on.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from functools import cached_property

import regex

#: How the vocabulary's texts are split, as its public definition states it.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space other than single blanks and line feeds between words.
RARE_SPACE = regex.compile(r"[^\S \n]")
#: Encoded words that a worker remembers, and the longest among them.
CACHE_WORDS, CACHE_CHARS = 1_200_000, 64


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable bytes as they are, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file."""

    def __init__(self, content: str) -> None:
        self.content = content
        file = json.loads(content)
        letters = byte_letters()
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        self.ids = {bytes(map(letters.__getitem__, k)): v for k, v in file["model"]["vocab"].items() if k not in self.special}
        pairs = (x if isinstance(x, list) else x.split(" ") for x in file["model"]["merges"])
        #: (left id, right id) in the order in which they merge.
        self.merges = [tuple(self.ids[bytes(map(letters.__getitem__, half))] for half in pair) for pair in pairs]

    @cached_property
    def tokens(self) -> list[bytes]:
        """Bytes of each id."""
        out = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, number in self.ids.items():
            out[number] = token
        for token, number in self.special.items():
            out[number] = token.encode()
        return out


class WordEncoder:
    """Encodes texts word by word with ``encode_word``, which gets what the pattern splits off."""

    def __init__(self, vocabulary: Vocabulary, encode_word: Callable[[str], list[int]]) -> None:
        self.special = vocabulary.special
        self.encode_word = encode_word
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.split = regex.compile(f"({'|'.join(names)})") if names else None
        #: Ids by what follows a blank, up to the next; and of pieces that follow none.
        self.chunks = _Cache(self._chunk)
        self.pieces = _Cache(self._word)

    def _word(self, word: str) -> bytes:
        return array("I", self.encode_word(word)).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        if chunk.isalpha():
            return self._word(" " + chunk)
        parts = PATTERN.findall(chunk if chunk[:1] == "\n" else " " + chunk)
        return self._word(parts[0]) if len(parts) == 1 else self._join(parts)

    def _join(self, parts: list[str]) -> bytes:
        return b"".join([self.chunks[x[1:]] if x[0] == " " and x[1:].isalpha() else self.pieces[x] for x in parts])

    def encode(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit integers in the machine's (little-endian) order."""
        self.pieces.trim()
        self.chunks.trim()
        if not text:
            return b""
        if self.split and any(x in text for x in self.special):
            parts = self.split.split(text)
            return b"".join(
                array("I", [self.special[x]]).tobytes() if i % 2 else self._plain(x) for i, x in enumerate(parts) if x
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        odd = "  " in text or "\n\n" in text or " \n" in text or "\n " in text or text[0] in " \n" or text[-1] in " \n"
        if odd or RARE_SPACE.search(text):
            return self._join(PATTERN.findall(text))
        first, *chunks = text.replace("\n", " \n").split(" ")
        return self._join(PATTERN.findall(first)) + b"".join(map(self.chunks.__getitem__, chunks))


class _Cache(dict):
    """Values by key, made when first asked for."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(key) <= CACHE_CHARS:
            self[key] = value
        return value

    def trim(self) -> None:
        """Start anew when full; called between texts."""
        if len(self) >= CACHE_WORDS:
            self.clear()

"""Words one letter apart against a comparison of all pairs; all words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from adfunnel.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def made_up_words(seed: int, n: int, letters: str) -> set[str]:
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(n)}
    for word in sorted(words):
        at = rng.randrange(len(word))
        words.add(rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:], word[:at] + "é" + word[at + 1:]]))
    return {w for w in words if len(w) >= 4} | {"aaaa", "aaaaa", "aaaaaa", "abababab", "babababa", "ababababa"}


def test_near_words_match_all_pairs(spark):
    for letters in ("ab", "abcdefgh"):
        words = sorted(made_up_words(3, 300, letters))
        got = spelling.near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
        assert len(got) == len({(r["word"], r["near"]) for r in got})
        assert {(r["word"], r["near"]) for r in got} == {(a, b) for a in words for b in words if one_edit(a, b)}
        assert all(words[r["n"]] == r["word"] and words[r["near_n"]] == r["near"] for r in got)


def test_forms_lead_to_roots(spark):
    counts = {"colour": 500, "colouur": 100, "coloour": 20, "colouurr": 20, "farben": 9, "farbén": 9, "Àfarben": 1, "lonely": 3}
    out = {r["word"]: tuple(r)[1:] for r in spelling.variant_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert out["colouurr"] == ("colouur", "colour", 20, 1, 100)
    assert out["coloour"] == ("colour", "colour", 20, 1 + spelling_near(counts, "coloour"), 500)
    assert out["farben"] == (None, "farben", 9, 2, None) and out["lonely"] == (None, "lonely", 3, 0, None)


def spelling_near(counts: dict[str, int], word: str) -> int:
    return sum(one_edit(word, other) for other in counts) - 1


def test_variants_of_texts_match_a_plain_count(spark):
    rng = random.Random(9)
    pool = sorted(made_up_words(5, 60, "abcE"))
    texts = [" ".join(rng.choices(pool, weights=[1 + i % 40 for i in range(len(pool))], k=80)) + "-Ünsinn,ÜNSINN\n" for _ in range(30)] + [None, "", "x" * 20_000]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long")
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(lower).items() if len(w) >= 6 and n >= 5}
    out = {r["word"]: r for r in spelling.spelling_variants(docs).collect()}
    assert {w: r["n"] for w, r in out.items()} == counts and {"Ünsinn"} <= set(counts)
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        assert (out[word]["form"], out[word]["n_near"], out[word]["form_n"]) == (form, len(near), form and counts[form])
        assert out[word]["root"] == (out[form]["root"] if form else word)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0

"""Text operators against brute-force versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adfunnel.llm import bpe, language, lines, maxent, phrases, simhash, tokenfiles, toxicity
from adfunnel.llm.storage import shared_folder

SCHEMA = "doc_id long, text string, bits string, component_id string, lines string"


def documents(spark, texts, first=1):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts, first)], SCHEMA)


def made_up_texts(seed: int, n: int, words: int = 30) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ba", "ne", "ki", "lor", "üm", "ta", "so", "Re"]
    return [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(1, words))) for _ in range(n)]


ODD = [None, "", " ", "\n\n", "word", "<|endoftext|> a  b\t\n c ", "é́ 日本 \xa0 x", "a" * 30_000, "same text", "same text"]


def test_repeated_lines_stay_in_the_last_document_only(spark):
    shared = "This line is shared by many documents, word for word."
    texts = [f"own {i}\n  {shared.upper() if i % 2 else shared}\t\n{shared}" for i in range(6)] + ODD + ["a\n" + shared[:39]] * 6
    out = {r["doc_id"]: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [out[i]["text"] for i in range(1, 6)] == [f"own {i}" for i in range(5)]
    assert out[6]["text"] == texts[5] and out[6]["lines_dropped"] == 0
    assert [out[i + 7]["text"] for i in range(len(ODD))] == [t or "" for t in ODD]
    assert out[7]["lines_before"] == 1
    assert all(out[i]["text"].count("\n") == 1 for i in range(17, 23))


def test_repeated_lines_match_a_plain_version(spark):
    rng = random.Random(11)
    pool = [f"{i} shared line of made-up text, {'long ' * (i % 4)}enough" for i in range(12)] + ["x" * 39, "y" * 40, "É" * 40]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 6)) + ["own"] * rng.randint(0, 2)) for _ in range(40)]
    keys = [[line.strip(" \t\n\v\f\r").translate(str.maketrans(lines.UPPER, lines.LOWER)) for line in t.split("\n")] for t in texts]
    holders = {k: [i for i, own in enumerate(keys) if k in own] for own in keys for k in own}
    docs = documents(spark, texts).withColumnsRenamed({"bits": "doc", "component_id": "keep"}).withColumn("_doc", F.lit("own")).withColumn("body", F.lit(1))
    out = {r["doc_id"]: r for r in lines.drop_repeated_lines(docs).collect()}
    for i, text in enumerate(texts):
        kept = [line for line, k in zip(text.split("\n"), keys[i]) if len(k) < 40 or len(holders[k]) < 5 or holders[k][-1] == i]
        assert (out[i + 1]["text"], out[i + 1]["lines_dropped"]) == ("\n".join(kept), text.count("\n") + 1 - len(kept))
        assert (out[i + 1]["doc"], out[i + 1]["_doc"], out[i + 1]["body"]) == ("x", "own", 1)


def test_keep_bitmaps_are_runs(spark):
    shared = "x" * 40
    texts = [f"a\n{shared}\n{shared}\nb\nc\n{shared}"] * 5
    row = lines.keep_bitmaps(documents(spark, texts)).where("doc_id = 1").first()
    assert row["n_dropped"] == 3 and [tuple(r) for r in row["keep"]] == [(0, 1), (3, 2)]


def test_operators_take_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert lines.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert phrases.contamination(none, none.selectExpr("doc_id item_id", "text")).count() == 0
    assert bpe.round_trip_digests(none).count() == 0
    assert toxicity.toxicity_scores(none, toxicity.learn_lexicon(none, labels)).count() == 0
    assert tokenfiles.read_token_files(tokenfiles.write_token_files(none, shared_folder(spark, "ids"))).count() == 0
    assert language.predict_languages(none, language.learn_languages(none.withColumnRenamed("bits", "lang"))).count() == 0
    assert maxent.score_texts(none, none["doc_id"] > 0).count() == 0


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_match_all_pairs(spark):
    base = made_up_texts(1, 30, 120)
    texts = base + [t + " end" for t in base[:20]] + [t.replace("ba", "bo", 1) for t in base[:20]] + ODD
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    while True:
        new = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
        if new == group:
            break
        group = new
    out = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [out[i + 1]["bits"] % (1 << 64) for i in range(len(texts))] == prints
    assert [out[i + 1]["component_id"] - 1 for i in range(len(texts))] == group


@pytest.mark.parametrize("cell_rows", [3, 100_000])
def test_grid_finds_every_pair_in_range(spark, cell_rows):
    rng = random.Random(5)
    points = {rng.getrandbits(64) for _ in range(40)}
    for point in list(points):
        for bits in (1, 2, 4, 5):
            points.add(point ^ sum(1 << b for b in rng.sample(range(64), bits)))
    points = sorted(points)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(points)]
    cells = simhash.deal_full_cells(simhash.grid_cells(spark.createDataFrame(rows, "node long, bits long"), 4), cell_rows)
    root = list(range(len(points)))
    links = simhash.links_within_cells(cells, 4).collect()
    for _ in points:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    near = [(i, j) for i in range(len(points)) for j in range(i) if (points[i] ^ points[j]).bit_count() <= 4]
    assert near and all(root[i] == root[j] for i, j in near)


def test_contamination_counts_words_in_windows(spark):
    words = [f"w{i}" for i in range(40)]
    items = spark.createDataFrame([(1, " ".join(words[:20])), (2, "Short Item"), (3, None), (None, " ".join(words[20:]))], "item_id int, text string")
    texts = [
        " ".join(words[3:17]), " ".join(words[:12]), "a short, ITEM b", "short\nitem " + "z " * 60,
        " ".join(words[20:33]) + " " + " ".join(words[:13]), *ODD,
    ]
    out = {r["doc_id"]: r for r in phrases.contamination(documents(spark, texts), items).collect()}
    assert [(out[i]["n_words"], out[i]["n_hit"], out[i]["items"], out[i]["contaminated"]) for i in range(1, 6)] == [
        (14, 14, ["1"], True), (12, 0, [], False), (4, 2, ["2"], True), (62, 2, ["2"], False), (26, 26, ["1"], True),
    ]
    assert all(not out[i]["contaminated"] for i in range(6, 16))


def test_items_in_many_blocks_are_all_found(spark):
    index = phrases.positional_index(documents(spark, ["a b c d e", "c d", "x"]))
    items = spark.createDataFrame([("p", "a b"), ("q", "c d"), ("r", None), ("s", "e"), ("t", "b a")], "item_id string, text string")
    for block_words in (1, 3, 1000):
        found = phrases.find_phrases(index, items, block_words=block_words).collect()
        assert sorted((r["key"], x) for r in found for x in r["items"]) == [(1, "p"), (1, "q"), (1, "s"), (2, "q")]


def test_proximity_allows_other_words_between(spark):
    index = phrases.positional_index(documents(spark, ["one x two y three", "one x x two three", "three two one"]))
    items = spark.createDataFrame([("q", "one two three")], "item_id string, text string")
    assert [(r["key"], [tuple(s) for s in r["spans"]]) for r in phrases.find_phrases(index, items, slop=1).collect()] == [(1, [(0, 5)])]


def test_bpe_equals_the_library(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("etaoin shr\n'd😀é12., ", k=rng.randint(1, 80))) for _ in range(300)]
    rows = bpe.encode_texts(documents(spark, texts))
    got = {r["doc_id"]: r["ids"] for r in rows.collect()}
    back = {r["doc_id"]: r["text"] for r in bpe.decode_ids(rows).collect()}
    for i, text in enumerate(texts, 1):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == want, text
        assert back[i] == library.decode(want, skip_special_tokens=False) == (text or "")


def test_token_files_return_what_was_written(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD + made_up_texts(4, 600)
    files = tokenfiles.write_token_files(documents(spark, texts).orderBy("text"), shared_folder(spark, "ids"))
    start = 0
    for row in sorted(files.collect(), key=lambda r: r["file"]):
        file = tokenfiles.TokenFile(row["path"])
        for index in range(file.n_docs):
            want = [*library.encode(texts[start] or "", add_special_tokens=False).ids, 2]
            assert file.keys[index] == start + 1 and file.document(index).tolist() == want
            start += 1
    assert start == len(texts)
    out = sorted(tokenfiles.read_token_files(files).collect())
    assert [r["doc_id"] for r in out] == list(range(1, len(texts) + 1))
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(out, out[1:]))


@pytest.mark.parametrize("values", [[0], [5], [0, 0, 0, 7, 7, 1000, 123_456], list(range(0, 90_000, 90)), [1] * 600])
def test_elias_fano_finds_each_value(values):
    coded = tokenfiles.EliasFano.of(np.array(values))
    assert coded.values().tolist() == values == [coded.select(i) for i in range(len(values))]


def test_toxicity_sees_through_disguises_and_spares_exceptions(spark):
    texts = [f"{t} you grumbleword {i}" if i % 3 == 0 else f"{t} {i}" for i, t in enumerate(made_up_texts(6, 300))]
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels, exceptions=("grumbleword soup",))
    probes = ["a GRUMBLEWORD", "a grуmbl3w0rd", "nice grumbleword soup", "clean words", None, ""]
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(documents(spark, probes), lexicon).collect()}
    assert score[1] > 0.7 and score[3] == score[4] == score[5] == score[6] == 0
    assert toxicity.folded("grуmbl3") == " grymble "
    assert toxicity.folded("ВАD НΝ 𝐛𝐚𝐝 bäd ＢＡＤ") == " bad hn bad bad bad "


def test_phrases_of_harmless_documents_are_learned_as_exceptions(spark):
    ends = {0: " grumbleword", 1: " grumbleword", 2: " grumbleword soup"}  # made up for the test
    texts = [f"{text}{ends.get(i % 40, '')} {text[::-1]}" for i, text in enumerate(made_up_texts(8, 800))]
    labels = spark.createDataFrame([(i + 1, int(i % 40 < 2)) for i in range(800)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(documents(spark, texts), labels)
    assert " grumbleword soup " in lexicon.exceptions
    probes = ["a grumbleword soup for two", "a grumbleword for two", "grumbleword soup for a grumbleword"]
    scores = [r["score"] for r in toxicity.toxicity_scores(documents(spark, probes), lexicon).orderBy("doc_id").collect()]
    assert scores[0] == 0 and min(scores[1:]) > 0.5


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(8)
    kinds = {"aa": ["kra", "tok", "zun", "pik"], "bb": ["elo", "mia", "sua", "neo"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(12)), k) for i, k in enumerate(["aa", "bb"] * 60)]
    model = language.learn_languages(spark.createDataFrame([*rows[:80], (None, "x", "aa"), (900, None, "bb"), (901, "x", None)], "doc_id long, text string, lang string"))
    tested = spark.createDataFrame([*rows[80:], (500, None, None), (501, "12 !", None), (502, "¿…", None), (503, "x" * 5000, None)], "doc_id long, text string, lang string")
    out = {r["doc_id"]: r for r in language.predict_languages(tested, model).collect()}
    assert all(out[i]["language"] == k and 0 <= out[i]["score"] <= 1 for i, _, k in rows[80:])
    assert [out[i]["language"] for i in (500, 501, 502)] == ["und"] * 3 and out[503]["language"] in kinds


def test_segmentations_are_summed():
    model = language.LanguageModel(["x"], {b"a": 0, b"b": 1, b"ab": 2, b" ": 3}, np.array([[0.2], [0.3], [0.4], [0.1]]), np.zeros(1))
    assert np.isclose(np.exp(model.score_words([b"ab"])[0, 0]), 0.1 * (0.2 * 0.3 + 0.4))
    used = model.expected_counts([b"ab"], np.array([[1.0]]))
    assert np.allclose(used[:, 0], [0.06 / 0.46, 0.06 / 0.46, 0.4 / 0.46, 0])


def test_long_words_and_pieces_match_a_plain_sum():
    rng = random.Random(3)
    pieces = [b"a", b"b", b" ", b" a", b"ab", b"ba", b"abab", b"a" * 15, b"ab" * 20]
    weights = np.array([[rng.random() for _ in "xy"] for _ in pieces])
    weights /= weights.sum(axis=0)
    model = language.LanguageModel(["x", "y"], {p: i for i, p in enumerate(pieces)}, weights, np.zeros(2))
    words = [b"a", b"", b"ab" * 45, b"a" * 40, *(bytes(rng.choices(b"ab", k=rng.randrange(1, 90))) for _ in range(40))]

    def total(word: bytes, place: int) -> float:
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(sums[end - len(p)] * weights[i, place] for i, p in enumerate(pieces) if word[:end].endswith(p)))
        return sums[-1]

    found = model.score_words(words)
    assert np.allclose(found, [[np.log(total(b" " + word, place)) for place in (0, 1)] for word in words])
    spelled = [b" " + word for word in words]
    used = model.expected_counts(spelled, np.ones((len(words), 2)))
    assert np.allclose(np.array([len(p) for p in pieces]) @ used, sum(map(len, spelled)))  # the pieces used cover every byte
    assert np.isfinite(model.score_words([b"ab" * 50_000])).all()


def test_model_scores_beat_counts_on_held_out_texts(spark):
    rng = random.Random(2)
    follow = {w: rng.sample(range(50), 3) for w in range(50)}
    texts = []
    for _ in range(400):
        word, out = 0, []
        for _ in range(60):
            word = rng.choice(follow[word])
            out.append(f"Word{word}")
        texts.append(" ".join(out))
    docs = documents(spark, [*texts, None, "never seen"])
    rows = {r["doc_id"]: r for r in maxent.score_texts(docs, docs["doc_id"] <= 300).collect()}
    assert rows[1]["n_tokens"] == 61 and rows[1]["train_tokens"] == 300 * 61
    assert sum(rows[i]["score"] for i in range(301, 401)) > sum(rows[i]["base_score"] for i in range(301, 401))
    assert rows[401]["n_tokens"] == 1 and rows[402]["n_known"] == 1
    # Three equally frequent words can follow each; by counts alone any of 50 can.
    assert sum(rows[i]["score"] for i in range(301, 401)) / 6100 > -0.8


def test_pair_weights_leave_whole_probabilities():
    rng = np.random.default_rng(3)
    for words in (1, 2, 40):
        share = rng.dirichlet(np.ones(words), 200)
        seen = rng.poisson(rng.choice([0, 0.2, 3], (200, 1)), (200, words)).astype(float)
        weights = maxent.pair_weights(np.repeat(np.arange(200), words), seen.ravel(), share.ravel()).reshape(share.shape)
        assert np.allclose((share * np.exp(weights)).sum(axis=1), 1)
        assert np.allclose(weights[seen.sum(axis=1) == 0], 0)


def test_digests_cover_ids_and_text(spark):
    row = bpe.round_trip_digests(documents(spark, ["café"])).first()
    assert row["decoded_sha256"] == hashlib.sha256("café".encode()).hexdigest() and row["n_tokens"] > 0

"""Every query's columns against short plain versions; all tables are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha1, sha256

import pytest
from tokenizers import Tokenizer

from adfunnel.llm import queries

SHARED = "A line of made-up text that stands in many of these documents."
ITEM = " ".join(f"item{i}" for i in range(20))
WORDS = {"aa": ["krato", "tokzu", "zunpik", "pikra"], "bb": ["elomi", "miasu", "suaneo", "neoel"]}


def made_up_documents() -> dict[int, tuple[str | None, str | None]]:
    rng = random.Random(4)
    docs = {}
    for i in range(240):
        lang = "aa" if i % 2 else "bb"
        text = " ".join(rng.choice(WORDS[lang]) + rng.choice("xyzv") for _ in range(30))
        docs[i] = (text + (" grumbleword" if i % 4 == 0 else ""), lang)
    for i in range(6):
        docs[300 + i] = (f"{docs[i][0]} {i}\n{SHARED}", None)
    docs |= {400: (docs[7][0], "aa"), 401: (f"start {ITEM} end", None), 402: (None, None), 403: ("", "aa")}
    return docs


DOCS = made_up_documents()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, t, lang, "s", 1) for k, (t, lang) in DOCS.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", "never found anywhere")], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame(list(PAGES.items()), "page_id long, html string").selectExpr("*", "'http://example.org' url").write.parquet(f"{path}/pages.parquet")
    return path


PAGES = {1: "<p>copy</p>" * 200, 2: "<p>copy</p>" * 200, 3: "short", 4: "short", 5: None}


def sha(text: str | bytes) -> str:
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def results(query, spark, folder, key="doc_id"):
    rows = query(spark, folder).collect()
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def fold(key: int, folds: int) -> int:
    return zlib.crc32(str(key).encode()) % folds


def test_repeated_lines(spark, folder):
    for key, row in results(queries.repeated_lines, spark, folder).items():
        text = DOCS[key][0] or ""
        kept = [line for line in text.split("\n") if line != SHARED or key == 305]
        lines = text.count("\n") + 1
        assert (row["n_lines"], row["n_dropped"], row["kept_sha256"]) == (lines, lines - len(kept), sha("\n".join(kept)))


def test_token_files_and_encoding(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files, encoded = results(queries.token_files, spark, folder), results(queries.encoded_documents, spark, folder)
    start = 0
    for key in sorted(DOCS):
        ids = library.encode(DOCS[key][0] or "", add_special_tokens=False).ids
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(files[key])[1:] == (start, len(ids) + 1, zlib.crc32(data + (2).to_bytes(4, "little")))
        assert tuple(encoded[key])[1:4] == (len(ids), sha(data), sha(library.decode(ids, skip_special_tokens=False)))
        start += len(ids) + 1


def test_web_archives(spark, folder):
    for key, row in results(queries.web_archives, spark, folder, "page_id").items():
        data = (PAGES[key] or "").encode()
        assert tuple(row)[1:5] == (len(data), sha1(data).hexdigest(), "revisit" if key == 1 else "response", 2 if key == 1 else None)


def test_languages_of_held_out_documents(spark, folder):
    for key, row in results(queries.document_languages, spark, folder).items():
        assert row["held_out"] == (fold(key, 5) == 0) and 0 <= row["score"] <= 1
        if key < 240:
            assert row["lang_pred"] == DOCS[key][1]
        if not DOCS[key][0]:
            assert row["lang_pred"] == "und"


def test_toxicity_of_held_out_documents(spark, folder):
    for key, row in results(queries.toxic_documents, spark, folder).items():
        assert row["held_out"] == (fold(key, 3) == 1) and row["predicted"] == int(row["score"] >= 0.7)
        assert row["predicted"] == int("grumbleword" in (DOCS[key][0] or ""))


def test_base_scores(spark, folder):
    tokens = {key: (text or "").lower().split() + ["\n"] for key, (text, _) in DOCS.items()}
    counts = Counter(word for key, words in tokens.items() if fold(key, 7) != 2 for word in words)
    total = sum(counts.values())
    for key, row in results(queries.scored_documents, spark, folder).items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[key])
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            fold(key, 7) == 2, len(tokens[key]), sum(w in counts for w in tokens[key]), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0


def test_near_copies_share_a_component(spark, folder):
    out = results(queries.near_duplicate_documents, spark, folder)
    assert out[400]["fingerprint"] == out[7]["fingerprint"] and out[400]["component_id"] == out[7]["component_id"]
    assert out[402]["fingerprint"] == "0" * 16 and out[403]["component_id"] == 402
    for row in out.values():
        near = [k for k, other in out.items() if (int(row["fingerprint"], 16) ^ int(other["fingerprint"], 16)).bit_count() <= 4]
        assert {out[k]["component_id"] for k in near} == {row["component_id"]} and row["component_id"] <= min(near)


def test_benchmark_overlap(spark, folder):
    for key, row in results(queries.benchmark_overlap, spark, folder).items():
        words = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (DOCS[key][0] or "").lower()))
        hit = key == 401
        assert tuple(row)[1:6] == (words, 20 * hit, int(hit), sha("q1" if hit else ""), hit)


def test_linked_vectors(spark, folder):
    rows = [(5, [1.0, 0.0]), (6, [1.0, 0.1]), (7, [0.0, 1.0]), (8, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    out = results(queries.linked_vectors, spark, folder, "vec_id")
    assert {k: (r["n_links"], r["component_id"], r["kept"]) for k, r in out.items()} == {
        5: (1, 5, True), 6: (1, 5, False), 7: (0, 7, True), 8: (0, 8, True)}
    spark.read.parquet(f"{folder}/embeddings.parquet").limit(0).write.parquet(f"{folder}/none/embeddings.parquet")
    assert queries.linked_vectors(spark, f"{folder}/none").count() == 0

"""Training examples from conversations; all turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from adfunnel.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, piece string, place string"
TRICKY = [*chat.CONTROLS, chat.GUARD, "<", "[", "/s>", "|im_end|>", "<SYS>>", "\n", "é", "a"]


def said(spark, rows):
    return spark.createDataFrame([(*row, "p", "q") for row in rows], SCHEMA)


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_control_strings_are_escaped_reversibly(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(TRICKY, k=rng.randint(0, 12))) for _ in range(500)]
    out = said(spark, [(i, 0, "user", t) for i, t in enumerate(texts)]).select("text", chat.escape("text").alias("safe")).collect()
    assert all(not any(c in r["safe"] for c in chat.CONTROLS) and chat.unescape(r["safe"]) == r["text"] for r in out)


def test_conversations_are_read_back_from_pieces_and_examples(spark):
    rng = random.Random(2)
    talks = {k: [(t, rng.choice(["user", "assistant", "system"]), "".join(rng.choices(TRICKY, k=5))) for t in range(rng.randint(1, 9))] for k in range(40)}
    talks |= {50: [(0, "assistant", None)], 51: [(None, None, "first"), (3, "assistant", "x" * 50_000)], None: [(1, "assistant", "a")]}
    talks[52] = [(t, "assistant" if t % 2 else "user", f"turn {t}") for t in range(600)]
    rows = [(k, *turn) for k, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    pieces = chat.format_turns(said(spark, rows))
    out = {r["conversation"]: r for r in chat.read_back(chat.examples(pieces), pieces).collect()}
    assert set(out) == set(talks)
    for key, turns in talks.items():
        replies = "".join(text or "" for _, role, text in turns if role == "assistant")
        assert out[key]["n_turns"] == len(turns)
        assert out[key]["turns_sha256"] == sha("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns))
        assert (out[key]["loss_chars"], out[key]["loss_sha256"]) == (len(replies), sha(replies))


def test_each_reply_has_all_earlier_turns_as_context(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"), (1, 3, "assistant", "so long"), (2, 0, "user", "?")]
    pieces = chat.format_turns(said(spark, rows))
    out = sorted(chat.example_texts(chat.examples(pieces), pieces).collect(), key=lambda r: r["place"])
    assert [r["text"][r["loss_start"]:r["loss_start"] + r["loss_chars"]] for r in out] == ["hello", "so long"]
    whole = "".join(f"{chat.START}{role}{chat.MIDDLE}{text}{chat.END}" for _, _, role, text in rows[:4])
    assert out[1]["text"] == whole and whole.startswith(out[0]["text"])


def test_examples_are_stored_with_their_whole_context(spark):
    roles = ["system", "user", "assistant", "assistant", "user", "assistant", "user"]
    rows = [(key, t, role, f"{key} says {t} é") for key in (1, None) for t, role in enumerate(roles)]
    pieces = chat.format_turns(said(spark, rows))
    out = chat.examples(pieces)
    assert out.inputFiles()
    for key in (1, None):
        turns = [f"{chat.START}{role}{chat.MIDDLE}{text}{chat.END}" for k, _, role, text in rows if k == key]
        found = sorted((r for r in out.collect() if r["conversation"] == key), key=lambda r: r["place"])
        assert [r["text"] for r in found] == ["".join(turns[:n]) for n in (3, 4, 6)]
        assert [r["text"][r["new_start"]:] for r in found] == ["".join(turns[a:b]) for a, b in ((0, 3), (3, 4), (4, 6))]
        assert [r["text"][r["loss_start"]:][:r["loss_chars"]] for r in found] == [f"{key} says {t} é" for t in (2, 3, 5)]


def test_no_conversations(spark):
    pieces = chat.format_turns(said(spark, []))
    assert chat.read_back(chat.examples(pieces), pieces).count() == 0

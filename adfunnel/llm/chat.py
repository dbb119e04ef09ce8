"""Training examples from conversations: one for each assistant turn, with all turns before it as context.

Each turn is formatted once, as a piece of text between control strings.  An example's
text is the conversation's pieces up to a reply, and only that reply is trainable.
Contexts are written out, so examples hold text in proportion to the square of a
conversation's length.  They lie in order, where each repeats the one before, so they
compress well.

Control strings inside roles and texts get a guard character after their first
character, so a tokenizer can't take them for control strings, and reading removes it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.storage import stored

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that chat templates and tokenizers in public use give a meaning.
CONTROLS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Word joiner, which has no width and allows no line break.
GUARD = "\u2060"
_FIRST, _REST = r"([<\[])", "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPED = re.compile(f"{_FIRST}{GUARD}(?={GUARD}*(?:{_REST}))")
#: Examples in a row group.  Spark reads no batch beyond one, so long texts don't pile up in memory.
GROUP_ROWS = 32
DIGESTS = {
    "conversation": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
    "loss_sha256": pa.string(), "formatted_chars": pa.int64(),
}


def escape(text: Column) -> Column:
    """``text`` without control strings; :func:`unescape` gives it back.  NULL is empty."""
    literal = "|".join(rf"\Q{c[1:]}\E" for c in CONTROLS)
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"{_FIRST}(?={GUARD}*(?:{literal}))", f"$1{GUARD}")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", speaker: str = "assistant") -> DataFrame:
    """Write every turn as a formatted piece: ``(conversation, place, piece, reply_start, reply_chars)``.

    ``place`` ascends with the turns of a conversation; NULL turns come first, and
    equal ones are ordered by role and text.  The reply's span counts characters of the
    piece and is NULL for other roles than ``speaker``.  Turns without a conversation
    form one together.  NULL roles and texts are empty.
    """
    said = escape(F.col(text))
    head = F.concat(F.lit(START), escape(F.col(role)), F.lit(MIDDLE))
    replied = F.col(role) == speaker
    pieces = turns.select(
        F.col(conversation).cast("long").alias("conversation"), F.col(turn).alias("turn"), F.concat(head, said, F.lit(END)).alias("piece"),
        F.when(replied, F.char_length(head)).alias("reply_start"), F.when(replied, F.char_length(said)).alias("reply_chars"),
    )
    order = ["conversation", "turn", "piece"]
    ordered = pieces.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.select("conversation", F.monotonically_increasing_id().alias("place"), "piece", "reply_start", "reply_chars"), "turns")


def examples(pieces: DataFrame) -> DataFrame:
    """Write one example for each reply, with every earlier piece of its conversation as context.

    Gives ``(conversation, place, text, new_start, loss_start, loss_chars)``.  The loss span
    is the reply within ``text``; turns that no earlier example has begin at ``new_start``.
    """
    return stored(_written(pieces, F.col("reply_start").isNotNull()), "examples", {"parquet.block.row.count.limit": GROUP_ROWS})


def example_texts(wanted: DataFrame, pieces: DataFrame) -> DataFrame:
    """The examples that end at the ``conversation`` and ``place`` of ``wanted``, in the form of :func:`examples`."""
    ends = wanted.select(F.col("conversation").alias("within"), F.col("place").alias("end")).distinct()
    at_end = (F.col("place") == F.col("end")) & F.col("conversation").eqNullSafe(F.col("within"))
    return _written(pieces.join(ends, at_end, "left"), F.col("end").isNotNull())


def _written(pieces: DataFrame, ends: Column) -> DataFrame:
    """An example for each piece where ``ends`` holds."""
    turns = Window.partitionBy("conversation").orderBy("place")
    so_far = turns.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = turns.rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.withColumn("ends", ends).withColumn("size", F.sum(F.char_length("piece")).over(so_far))
        .withColumns({
            "context": F.collect_list("piece").over(so_far),
            "new_start": F.coalesce(F.max(F.when(F.col("ends"), F.col("size"))).over(before), F.lit(0)),
        })
        .where("ends")
        .select(
            "conversation", "place", F.array_join("context", "").alias("text"), F.col("new_start").cast("int"),
            (F.col("size") - F.char_length("piece") + F.col("reply_start")).cast("int").alias("loss_start"),
            F.col("reply_chars").alias("loss_chars"),
        )
    )


def read_back(wanted: DataFrame, pieces: DataFrame) -> DataFrame:
    """Digests of each conversation as its examples give it back; turns after the last reply come from ``pieces``.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn;
    ``loss_sha256`` all trainable text, and ``loss_chars`` counts its characters.
    Each example passes on its reply and its new turns only, so what is shuffled stays in
    proportion to the conversations.  A task holds one batch at a time.
    """
    learned = wanted.select(
        "conversation", "place", F.expr("substring(text, new_start + 1)").alias("turns"),
        F.expr("substring(text, loss_start + 1, loss_chars)").alias("reply"),
    )
    last = wanted.groupBy(F.col("conversation").alias("within")).agg(F.max("place").alias("last"))
    rest = pieces.join(last, F.col("conversation").eqNullSafe(F.col("within")), "left").where("last is null or place > last")
    rows = learned.unionAll(rest.select("conversation", "place", "piece", F.lit(None).cast("string")))
    return rows.repartition("conversation").sortWithinPartitions("conversation", "place").mapInArrow(
        _digests, "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


class _Conversation:
    def __init__(self, key: int | None) -> None:
        self.key, self.n_turns, self.loss_chars, self.formatted_chars = key, 0, 0, 0
        self.turns, self.loss = sha256(), sha256()

    def add(self, turns: str) -> None:
        for piece in turns.split(END)[:-1]:
            role, said = piece[len(START):].split(MIDDLE)
            self.turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
            self.n_turns += 1
        self.formatted_chars += len(turns)

    def learn(self, reply: str) -> None:
        self.loss.update(unescape(reply).encode())
        self.loss_chars += len(unescape(reply))

    def row(self) -> dict:
        found = (self.key, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)
        return dict(zip(DIGESTS, found))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(DIGESTS)
    now = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if now is None or now.key != row["conversation"]:
                done += [now.row()] if now else []
                now = _Conversation(row["conversation"])
            now.add(row["turns"])
            if row["reply"] is not None:
                now.learn(row["reply"])
        yield pa.RecordBatch.from_pylist(done, schema)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], schema)

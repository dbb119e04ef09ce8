"""Removal of lines that many documents share, in built-in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text, which end at a line feed; NULL and empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(bare) == F.char_length(bare)
    return F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def keep_bitmaps(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """For each document that loses lines, which ones it keeps.

    A line is repeated when its key has at least ``min_chars`` characters and stands
    in at least ``min_docs`` documents; it stays in the one with the largest ``key``
    only, there with all its occurrences.

    Returns ``(key, body, n_dropped, keep)``: ``body`` is the text's hash, and
    ``keep`` the bitmap of kept lines as runs of ones, ``(start, length)``.

    The 128-bit hashes of the lines are range-partitioned and sorted by hash, then
    document from the largest down, then position.  The document is part of the
    range, so a line that half the corpus holds spreads over many tasks.  Each task
    streams its range and passes on the first occurrence in each document; the first
    of all names the document that keeps the line.
    """
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("body"), text_lines(F.col(text)).alias("lines")
    )
    bare = line_key(F.col("line"))
    hashed = (
        rows.select("doc", "body", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("position", "line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc", "body", "n_lines", "position", bare.alias("bare"))
        .where(F.char_length("bare") >= min_chars)
        .select(F.xxhash64("bare").alias("h1"), F.xxhash64(F.lit(1), "bare").alias("h2"), "doc", "position", "body", "n_lines")
    )
    order = ["h1", "h2", F.desc("doc")]
    ordered = stored(
        stored(hashed, "hashes").repartitionByRange(*order).sortWithinPartitions(*order, "position")
        .withColumn("spot", F.monotonically_increasing_id()),
        "lines",
    )
    line = F.struct("h1", "h2", "doc")
    before = F.lag(line).over(Window.partitionBy(F.shiftright("spot", 33)).orderBy("spot"))
    firsts = ordered.select("h1", "h2", "doc", "spot", (~line.eqNullSafe(before)).alias("first")).where("first")
    # Stored, so that Spark can split the rows of a very common line in the join.
    repeated = stored(
        firsts.groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.min_by("doc", "spot").alias("keeper"))
        .where(F.col("n_docs") >= min_docs),
        "repeated",
    )
    dropped = ordered.join(repeated, ["h1", "h2"]).where(F.col("doc") < F.col("keeper"))
    gone = dropped.groupBy("doc", "body").agg(
        F.max("n_lines").alias("n_lines"), F.array_sort(F.collect_set("position")).alias("gone")
    )
    stops = F.concat("gone", F.array("n_lines"))
    runs = F.transform(stops, lambda stop, i: F.struct(
        F.when(i == 0, 0).otherwise(F.get(F.col("gone"), i - 1) + 1).alias("start"), stop.alias("stop")
    ))
    keep = F.transform(
        F.filter(runs, lambda run: run["stop"] > run["start"]),
        lambda run: F.struct(run["start"].alias("start"), (run["stop"] - run["start"]).alias("length")),
    )
    return gone.select(F.col("doc").alias(key), "body", F.size("gone").alias("n_dropped"), keep.alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap ``keep`` marks; all of it where the bitmap is NULL."""
    lines = text_lines(text)
    runs = F.transform(keep, lambda run: F.slice(lines, run["start"] + 1, run["length"]))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.flatten(runs), "\n"))


def drop_repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; see :func:`keep_bitmaps`.

    Adds ``lines_before`` and ``lines_dropped``; columns of those names in ``docs``
    are replaced.  Rows with a NULL key stay whole and are not counted.  Rows that
    repeat a key with the same text lose the same lines.  NULL text becomes empty.
    """
    bitmaps = keep_bitmaps(docs, key, text, min_chars, min_docs).withColumnRenamed(key, "doc")
    # The columns of ``docs`` travel in one, so none can clash with those of the bitmaps.
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("doc"), F.xxhash64(text).alias("body"))
    found = rows.join(bitmaps.hint("shuffle_hash"), ["doc", "body"], "left")
    own = {name: F.col("row").getField(name) for name in docs.columns}
    return found.select(*[column.alias(name) for name, column in (own | {
        text: kept_text(own[text], F.col("keep")),
        "lines_before": F.size(text_lines(own[text])).cast("long"),
        "lines_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long"),
    }).items()])

"""Cleaning, validating and pseudonymising identifier columns before joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Whitespace removed from identifiers: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"


def strip_whitespace(c: Column) -> Column:
    """Remove every whitespace character; NULL becomes ''."""
    return F.coalesce(F.regexp_replace(c, WHITESPACE_PATTERN, ""), F.lit(""))


def zero_pad(c: Column, width: int) -> Column:
    """Left-pad an all-digit value with zeros to ``width``; never truncates."""
    short = c.rlike(r"^[0-9]+\z") & (F.length(c) < width)
    return F.when(short, F.concat(F.repeat(F.lit("0"), F.lit(width) - F.length(c)), c)).otherwise(c)


def right_pad(c: Column, width: int, fill: str = " ") -> Column:
    """Right-pad a non-empty value with ``fill`` to ``width``; never truncates."""
    if len(fill) != 1:
        raise ValueError("fill must be one character")
    short = (F.length(c) > 0) & (F.length(c) < width)
    pad = F.repeat(F.lit(fill), F.lit(width) - F.length(c))
    return F.when(short, F.concat(c, pad)).otherwise(c)


_STEPS = {"strip", "upper", "lower", "zero_pad", "right_pad"}


def clean_identifiers(df: DataFrame, rules: Mapping[str, Sequence]) -> DataFrame:
    """Normalise key columns in place.

    ``rules`` maps a column to a list of steps applied in order: ``"strip"``
    (remove all whitespace, NULL becomes ''), ``"upper"``, ``"lower"``,
    ``("zero_pad", width)`` and ``("right_pad", width[, fill])``.
    """
    exprs = {}
    for name, steps in rules.items():
        c = F.col(name)
        for step in ([steps] if isinstance(steps, (str, tuple)) else steps):
            kind, *args = (step,) if isinstance(step, str) else step
            if kind not in _STEPS:
                raise ValueError(f"unknown cleaning step {kind!r}")
            if kind == "strip":
                c = strip_whitespace(c)
            elif kind == "upper":
                c = F.upper(c)
            elif kind == "lower":
                c = F.lower(c)
            elif kind == "zero_pad":
                c = zero_pad(c, int(args[0]))
            else:
                c = right_pad(c, int(args[0]), *(args[1:2]))
        exprs[name] = c
    return df.withColumns(exprs)


def _rule_check(c: Column, kind: str, arg) -> Column:
    present = c.isNotNull() & (c != "")
    if kind == "not_empty":
        return present
    if kind == "digits":
        return present & c.rlike(r"^[0-9]+\z")
    if kind == "in":
        return present & c.isin(list(arg))
    if kind == "contains":
        return present & c.contains(str(arg))
    if kind == "contains_ignore_case":
        return present & F.lower(c).contains(str(arg).lower())
    raise ValueError(f"unknown rule kind {kind!r}")


def validate_events(
    df: DataFrame,
    rules: Iterable[tuple[str, str, str, object]],
    out: str = "violations",
    valid_col: str = "is_valid",
) -> DataFrame:
    """Flag rows that break any rule.

    Each rule is ``(name, column, kind, arg)`` with kind ``not_empty``,
    ``digits``, ``in`` (arg: allowed codes), ``contains`` or
    ``contains_ignore_case`` (arg: the substring).  NULL or '' fails every rule.
    ``violations`` lists the names of failed rules; ``is_valid`` is true when
    it is empty.
    """
    failures = [F.when(~_rule_check(F.col(column), kind, arg), F.lit(name)) for name, column, kind, arg in rules]
    return df.withColumn(out, F.array_compact(F.array(*failures))).withColumn(
        valid_col, F.size(F.col(out)) == 0
    )


_HASHES = {
    "md5": lambda c: F.md5(c),
    "sha1": lambda c: F.sha1(c),
    "sha256": lambda c: F.sha2(c, 256),
    "sha512": lambda c: F.sha2(c, 512),
}


def hash_identifiers(df: DataFrame, cols: Iterable[str], algorithm: str = "sha256", upper: bool = False) -> DataFrame:
    """Replace identifier columns by hex digests; equal inputs still join, NULL stays NULL."""
    if algorithm not in _HASHES:
        raise ValueError(f"unknown algorithm {algorithm!r}; use one of {sorted(_HASHES)}")
    digest = _HASHES[algorithm]
    exprs = {}
    for name in cols:
        h = digest(F.col(name).cast("string"))
        exprs[name] = F.upper(h) if upper else h
    return df.withColumns(exprs)

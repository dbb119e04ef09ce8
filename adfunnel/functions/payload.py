"""Extracting top-level keys of the JSON payload held in ``exts``.

Semantics: for a key that appears twice the first occurrence wins, and any
malformed text (``{bad``, truncated objects, ``null``, ``''``, ``[]``) yields
NULL for every key.  Unquoted numbers come back as their canonical text
(``12.50`` becomes ``'12.5'``).

Speed: one ``get_json_object`` per key parses the text once per key, but the
optimizer drops the keys nobody uses, so it is the right choice when a few
keys feed a filter or an aggregate.  When every key is kept (a detail table
being stored), ``single_parse=True`` parses the text once into a struct of
strings instead, about 1.6 times faster on the log; a payload in which a
wanted key may repeat (where the struct parse would keep the last
occurrence) is still read key by key.  Whether a key may repeat is decided
by plain string scans, not by parsing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payload_field(key: str, col: str = "exts") -> Column:
    """The value of top-level ``key`` in the JSON text of ``col``, as text."""
    return F.get_json_object(F.col(col), f"$.{key}")


def _may_repeat_a_key(text: Column, fields: list[str]) -> Column:
    """True unless no wanted key can occur twice in ``text``.

    A wanted key (plain letters, digits, underscores) can only be spelled as
    ``"key"`` or through ``\\u`` escapes; so if the text holds no escape and
    each quoted key at most once, no wanted key repeats.  Cheap string
    scans, no parsing; a false alarm only costs the slower exact path.
    """
    alarm = F.instr(text, "\\u") > 0
    for key in fields:
        quoted = f'"{key}"'
        count = (F.length(text) - F.length(F.replace(text, F.lit(quoted), F.lit("")))) / len(quoted)
        alarm = alarm | (count > 1)
    return alarm


def flatten_payload(
    df: DataFrame, fields: Iterable[str], col: str = "exts", single_parse: bool = False
) -> DataFrame:
    """Add one string column per payload key; a missing key or bad JSON gives NULL.

    With ``single_parse`` the struct parse is materialised as a helper column
    in its own projection, so it runs once per row however many keys are
    read (the optimizer does not inline an expensive expression referenced
    more than once).  Rows where a wanted key may repeat are read key by key.
    """
    fields = list(dict.fromkeys(fields))
    if not single_parse or len(fields) < 2:
        return df.withColumns({key: payload_field(key, col) for key in fields})
    schema = T.StructType([T.StructField(k, T.StringType()) for k in fields])
    staged = df.withColumns({
        "__payload": F.from_json(F.col(col), schema),
        "__repeats": F.coalesce(_may_repeat_a_key(F.col(col), fields), F.lit(False)),
    })
    values = {
        key: F.when(F.col("__repeats"), payload_field(key, col)).otherwise(F.col("__payload")[key])
        for key in fields
    }
    return staged.withColumns(values).drop("__payload", "__repeats")

"""Bounded samples."""

from __future__ import annotations

from pyspark.sql import functions as F

from adfunnel.llm.storage import bounded_sample, lowest_rows


def test_a_sample_sorts_few_rows_however_many_tasks_there_are(spark):
    rows = spark.range(0, 200_000, 1, 40)
    assert 100 <= lowest_rows(rows, "id", 100).count() < 300
    lowest = [r["id"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(100).collect()]
    assert [r["id"] for r in bounded_sample(rows, "id", 100).collect()] == lowest


def test_a_sample_of_few_or_no_rows_holds_them_all(spark):
    assert bounded_sample(spark.range(7), "id", 100).count() == 7
    assert bounded_sample(spark.range(0), "id", 100).count() == 0

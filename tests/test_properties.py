"""Property tests: column logic against straightforward Python on generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adfunnel.functions import demographics, identifiers

dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2030, 12, 31))


def _completed_years(birth: dt.date, on: dt.date) -> int:
    years = on.year - birth.year - (1 if (on.month, on.day) < (birth.month, birth.day) else 0)
    return max(years, 0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=300))
def test_completed_years_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "birth date, on date")
    got = [r[0] for r in df.select(demographics.completed_years(F.col("birth"), F.col("on"))).collect()]
    assert got == [_completed_years(b, o) for b, o in pairs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n\x0b\f\rab12", max_size=12)), min_size=1, max_size=200))
def test_strip_and_zero_pad_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = identifiers.clean_identifiers(df, {"v": ["strip", ("zero_pad", 5)]})
    got = [r[0] for r in out.collect()]

    def expected(v):
        s = re.sub(r"[ \t\n\x0b\f\r]+", "", v or "")
        return s.rjust(5, "0") if s.isdigit() and s.isascii() and len(s) < 5 else s

    assert got == [expected(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=130), min_size=1, max_size=200))
def test_band_codes_partition_ages(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    rows = df.select(demographics.age_band(F.col("age")), demographics.age_band_open(F.col("age"))).collect()
    for age, (strict, opened) in zip(ages, rows):
        if 18 <= age <= 45 or 46 <= age <= 100:
            assert strict == opened
        if age <= 17:
            assert strict == opened == "1"
        if age > 100:
            assert (strict, opened) == ("", "5")

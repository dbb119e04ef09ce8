"""Age, gender and age bands derived from the national id number in ``idcard``.

An 18-character id holds a 6-digit area code, the ``yyyyMMdd`` birth date,
three sequence digits and a check character; a 15-character legacy id holds
``yyMMdd`` (1900s).  Ids arrive dirty (spaces, lower-case ``x``, full-width
digits, junk), so every derivation yields NULL rather than failing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.schemas import DAY

# Strict age bands (inclusive bounds): anything else, NULL included, is ''.
STRICT_AGE_BANDS = [("1", 1, 17), ("2", 18, 25), ("3", 26, 35), ("4", 36, 45), ("5", 46, 100)]


def _year_literal(as_of) -> Column:
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        return F.lit(as_of.year)
    text = str(as_of).replace("-", "")
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"as_of must be a date or a yyyyMMdd / yyyy-MM-dd string, got {as_of!r}")
    return F.lit(int(text[:4]))


def _date_literal(as_of) -> Column:
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, _dt.date):
        return F.lit(as_of)
    text = str(as_of).replace("-", "")
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"as_of must be a date or a yyyyMMdd / yyyy-MM-dd string, got {as_of!r}")
    return F.lit(_dt.date(int(text[:4]), int(text[4:6]), int(text[6:])))


def as_of_year(as_of=None, day_col: str = DAY) -> Column:
    """The year ages are taken against: ``as_of`` if given, else the year of the row's business day."""
    if as_of is None:
        return F.substring(F.col(day_col), 1, 4).try_cast("int")
    return _year_literal(as_of)


def as_of_date(as_of=None, day_col: str = DAY) -> Column:
    """The date ages are taken against: ``as_of`` if given, else the row's business day."""
    if as_of is None:
        return F.try_to_date(F.col(day_col), "yyyyMMdd")
    return _date_literal(as_of)


def _is_long_id(card: Column) -> Column:
    return card.rlike(r"^\d{17}[\dX]\z")


def _is_short_id(card: Column) -> Column:
    return card.rlike(r"^\d{15}\z")


def exact_birth_date(idcard: Column) -> Column:
    """Birth date from an 18-character (yyyyMMdd) or 15-character (yyMMdd, 1900s) id."""
    card = F.upper(F.trim(idcard))
    return (
        F.when(_is_long_id(card), F.try_to_date(F.substring(card, 7, 8), "yyyyMMdd"))
        .when(_is_short_id(card), F.try_to_date(F.concat(F.lit("19"), F.substring(card, 7, 6)), "yyyyMMdd"))
    )


def id_age(idcard: Column, year: Column) -> Column:
    """``year`` minus the year of birth; NULL for an invalid id or a birth after ``year``."""
    years = (year - F.year(exact_birth_date(idcard))).cast("int")
    return F.when(years >= 0, years)


def id_gender(idcard: Column) -> Column:
    """Parity, as '0' or '1', of the last sequence digit: the 17th, or the 15th of a legacy id; else NULL."""
    card = F.upper(F.trim(idcard))
    digit = F.when(_is_long_id(card), F.substring(card, 17, 1)).when(_is_short_id(card), F.substring(card, 15, 1))
    return (digit.cast("int") % 2).cast("string")


def add_demographics(df: DataFrame, as_of=None, idcard: str = "idcard") -> DataFrame:
    """Add ``age`` (int) and ``gender`` ('0'/'1') from ``idcard``.

    The age is taken against ``as_of`` (a date or day string); by default
    against each row's own business day, so a backfill reproduces history.
    """
    card = F.col(idcard)
    return df.withColumns({"age": id_age(card, as_of_year(as_of)), "gender": id_gender(card)})


def completed_years(birth: Column, on: Column) -> Column:
    """Whole years from ``birth`` to ``on``; never below 0, NULL if either is NULL."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    years = F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
    return F.when(birth.isNotNull() & on.isNotNull(), F.greatest(years, F.lit(0)).cast("int"))


def add_exact_age(df: DataFrame, as_of=None, idcard: str = "idcard", out: str = "exact_age") -> DataFrame:
    """Add the completed years of age from a full birth date in ``idcard``.

    NULL for a missing or invalid id; otherwise never below 0.
    """
    return df.withColumn(out, completed_years(exact_birth_date(F.col(idcard)), as_of_date(as_of)))


def age_band(age: Column) -> Column:
    """Strict band of an age: '1' for 1-17 ... '5' for 46-100, otherwise ''."""
    band = None
    for code, low, high in STRICT_AGE_BANDS:
        cond = age.between(low, high)
        band = F.when(cond, code) if band is None else band.when(cond, code)
    return band.otherwise("")


def age_band_open(age: Column) -> Column:
    """Open band of an age: below 18 is '1'; above 45, or NULL, is '5'."""
    return (
        F.when(age < 18, "1")
        .when(age.between(18, 25), "2")
        .when(age.between(26, 35), "3")
        .when(age.between(36, 45), "4")
        .otherwise("5")
    )


def add_age_band(df: DataFrame, age: str = "age", out: str = "age_range") -> DataFrame:
    return df.withColumn(out, age_band(F.col(age)))


def add_age_band_open(df: DataFrame, age: str = "age", out: str = "age_range") -> DataFrame:
    return df.withColumn(out, age_band_open(F.col(age)))

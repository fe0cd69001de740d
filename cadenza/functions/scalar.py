"""Scalar Column -> Column functions.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation; only Unicode normalisation needs Python.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schemas import KEY_LABELS, MISSING_TOKENS, NO_KEY

ColumnOrName = Column | str

# A release date is a year, a year-month or a full date; a full date may be
# followed by a time of day and a zone, which are ignored.
_DATE_PATTERN = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\s*(?:Z|UTC|[+-]\d{2}(?::?\d{2})?)?)?)?)?$"
)

# A decimal number with optional sign, fraction and exponent, white space around it.
NUMBER_PATTERN = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: ColumnOrName, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Text equal to one of the missing-value spellings becomes NULL (exact match)."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_release_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Text to calendar DATE.

    ``YYYY``, ``YYYY-MM`` and ``YYYY-MM-DD`` (optionally followed by a time and
    zone, ignored) give that day, a missing month or day counting as 1. Year
    0000, impossible dates and any other text give NULL, or fail the job when
    ``strict`` is set.

    One pattern test per row; the parts then sit at fixed positions.
    """
    c = _col(c)
    month = F.substring(c, 6, 2)
    day = F.substring(c, 9, 2)
    text = F.concat(
        F.substring(c, 1, 4),
        F.lit("-"),
        F.when(month == "", F.lit("01")).otherwise(month),
        F.lit("-"),
        F.when(day == "", F.lit("01")).otherwise(day),
    )
    shaped = c.rlike(_DATE_PATTERN) & ~c.startswith("0000")
    parsed = F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))
    if strict:
        return F.when(
            c.isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit("unreadable release_date: "), c)).cast("date"),
        ).otherwise(parsed)
    return parsed


def release_year(c: ColumnOrName) -> Column:
    """Calendar year of a release-date text, as INT (NULL when unreadable)."""
    return F.year(parse_release_date(c))


def safe_int(c: ColumnOrName) -> Column:
    """Text or number to BIGINT: read as a decimal number, round half away from
    zero; anything that is not a finite number gives NULL."""
    text = _col(c).cast("string")
    # The pattern admits digits only, so NaN and Infinity spellings never get
    # through; an overflowing exponent becomes Infinity, which the final
    # try_cast turns into NULL.
    number = F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))
    return F.round(number, 0).try_cast("bigint")


def key_or_default(c: ColumnOrName) -> Column:
    """Pitch class as BIGINT, with -1 for a missing or unreadable key."""
    return F.coalesce(safe_int(c), F.lit(-1).cast("bigint"))


def key_description(c: ColumnOrName) -> Column:
    """Note name of a pitch class (0..11); anything else, NULL included, is 'no key'."""
    k = safe_int(c)
    labels = F.array(*[F.lit(label) for label in KEY_LABELS])
    in_range = k.between(0, len(KEY_LABELS) - 1)
    return F.coalesce(F.when(in_range, F.get(labels, k.cast("int"))), F.lit(NO_KEY))


def ms_to_seconds(c: ColumnOrName) -> Column:
    """Milliseconds to seconds as DOUBLE, exact division, no rounding."""
    return _col(c).cast("double") / F.lit(1000.0)


def strict_integer(c: ColumnOrName, name: str | None = None) -> Column:
    """Text to BIGINT where an integral decimal such as ``5.0`` reads as 5 and
    anything else non-NULL fails the job."""
    c = _col(c)
    label = name or "value"
    as_decimal = F.trim(c).try_cast("decimal(38,6)")
    fraction = F.trim(c).rlike(r"\.\d*[1-9]\d*$")  # the decimal rounds what lies beyond six places
    integral = F.when(~fraction & (as_decimal == F.floor(as_decimal)), as_decimal.cast("bigint"))
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(
        integral.isNull(),
        F.raise_error(F.concat(F.lit(f"not an integer in {label}: "), c)).cast("bigint"),
    ).otherwise(integral)


def genre_list(c: ColumnOrName) -> Column:
    """List text like ``['a', 'b']`` to ARRAY<STRING>; ``[]`` gives an empty array.

    Items are the texts between the single quotes, separated by ``', '``.
    """
    c = _col(c)
    inner = F.regexp_extract(c, r"^\['(.*)'\]$", 1)
    return F.when(c == "[]", F.array().cast("array<string>")).when(
        c.rlike(r"^\['.*'\]$"), F.split(inner, "', '")
    )


def _nfc_udf():
    # Built per call so that the function travels to Python workers by value.
    def nfc(s: pd.Series) -> pd.Series:
        return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)

    return F.pandas_udf(nfc, T.StringType())


def name_key(c: ColumnOrName) -> Column:
    """Matching key of a title: Unicode NFC, lower case, trimmed, inner white-space
    runs collapsed to one space."""
    lowered = F.lower(_nfc_udf()(_col(c)))
    collapsed = F.regexp_replace(lowered, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")

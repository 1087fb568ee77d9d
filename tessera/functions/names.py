"""Expressions that turn raw name lines into (initial, name) keys.

A line's *name* is its raw value with one trailing carriage return removed
(files with CRLF endings leave one on every line). Nothing else is changed:
case, surrounding spaces, tabs and accents all count. The *initial* is the
first Unicode code point of the name; Spark strings count code points, so an
emoji or CJK initial is kept whole.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def strip_one_cr(value: Column) -> Column:
    """Remove exactly one trailing carriage return, if present."""
    return F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(value)


def initial(name: Column) -> Column:
    """The first code point of ``name``, unchanged."""
    return F.substring(name, 1, 1)


def is_kept(name: Column) -> Column:
    """Lines whose name is NULL or empty are skipped by every keyed job."""
    return name.isNotNull() & (F.length(name) > 0)


def _clean(text: str | None) -> str | None:
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip()).lower()


def _upper_first(text: str | None) -> str | None:
    if text is None or text == "":
        return None
    return text[0].upper()


CLEANED = StructType([StructField("name", StringType()), StructField("letter", StringType())])


@F.pandas_udf(CLEANED)
def clean_name(values: pd.Series) -> pd.DataFrame:
    """Clean a raw name and give its initial: (name, letter).

    name: white space trimmed at both ends, NFC-normalized, lower-cased with
    full Unicode rules. letter: the upper-case form of name's first code point
    (full rules, so it may be longer than one code point).

    Spark has no built-in Unicode normalization, so this runs as an Arrow-batched
    Pandas UDF. Callers apply it to distinct raw values, not to every line.
    """
    names = values.map(_clean)
    return pd.DataFrame({"name": names, "letter": names.map(_upper_first)})

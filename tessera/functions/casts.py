"""Lenient numeric casts: bad or overflowing text becomes NULL instead of failing the job.

The rule (the non-ANSI cast of string to int or long):

1. Remove characters with codes 0-32 and 127 from both ends (not other Unicode spaces).
2. The rest is valid if it is an optional sign followed by ASCII digits, or by
   optional digits, a dot and optional digits ('.', '5.' and '+.5' are valid).
3. The number is the sign applied to the digits before the dot; the fraction is
   cut off toward zero. It is NULL when invalid or outside the target range.

Everything is a built-in expression, so the cast runs inside whole-stage code
generation whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends: ASCII control codes 0-31, space (32) and DEL (127).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0, 33)) + chr(127)

VALID_NUMBER = r"\A[+-]?(?:[0-9]+|[0-9]*\.[0-9]*)\z"
SIGN_AND_DIGITS = r"\A([+-]?)([0-9]*)"

TARGETS = ("string", "int", "long")
SQL_TYPES = {"string": "string", "int": "int", "long": "bigint"}


def trimmed(value: Column) -> Column:
    return F.trim(value, F.lit(CONTROL_AND_SPACE))


def is_valid_number(value: Column) -> Column:
    """True when the trimmed text is a number under the lenient rule; NULL for NULL input."""
    return trimmed(value).rlike(VALID_NUMBER)


def integer_text(value: Column) -> Column:
    """Sign plus the digits before the dot ('0' when there are none), or NULL if the text is invalid."""
    t = trimmed(value)
    digits = F.regexp_extract(t, SIGN_AND_DIGITS, 2)
    return F.when(
        t.rlike(VALID_NUMBER),
        F.concat(F.regexp_extract(t, SIGN_AND_DIGITS, 1), F.when(digits == "", F.lit("0")).otherwise(digits)),
    )


def lenient_cast(value: Column, target: str) -> Column:
    """Cast text to 'string', 'int' or 'long' under the lenient rule."""
    if target == "string":
        return value.cast("string")
    return integer_text(value).try_cast(SQL_TYPES[target])


def lenient_casts(value: Column) -> dict[str, Column]:
    return {target: lenient_cast(value, target) for target in TARGETS}

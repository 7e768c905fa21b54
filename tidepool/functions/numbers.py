"""Number parsing with the rules of ``Double.parseDouble``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and blanks (code points up to U+0020) are ignored
# around a number.
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Decimal forms: optional sign, digits with optional point (or a point and
# digits), optional exponent, optional type suffix d, D, f or F.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?\z"
# The two words accepted exactly as written, with an optional sign.
_SPECIAL = r"^[+-]?(NaN|Infinity)\z"


def parse_double(text: Column, default: float | None = 0.0) -> Column:
    """Parse ``text`` as a double, or give ``default`` for anything else.

    Accepts what ``parseDouble`` accepts in decimal notation, including
    ``1e3``, ``2d``, ``-0.5``, ``NaN`` and ``Infinity``; rejects spellings
    that Spark's own cast would take (``nan``, ``inf``) and the comma
    decimal (``1,5``).
    """
    t = F.regexp_replace(text, _EDGE, "")
    number = F.regexp_replace(t, "[fFdD]$", "").try_cast("double")
    special = (
        F.when(t.endswith("NaN"), F.lit(float("nan")))
        .when(t.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    fallback = F.lit(default).cast("double")
    return (
        F.when(t.rlike(_DECIMAL), F.coalesce(number, fallback))
        .when(t.rlike(_SPECIAL), special)
        .otherwise(fallback)
    )


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a plain decimal number (sign, digits, point, exponent)."""
    return text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")


def is_integer(text: Column) -> Column:
    """True when ``text`` is an optional sign followed by digits."""
    return text.rlike(r"^[+-]?\d+\z")

"""Student CSV lines (``id,name,course,score``) parsed with a fixed schema.

Lines are read as text and parsed with column expressions, so bad lines are
set aside with their file and line number instead of failing or vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.numbers import is_decimal, is_integer

FIELDS = 4


def _fields(value: Column) -> Column:
    # one trailing carriage return is stripped, then every comma splits
    return F.split(F.regexp_replace(value, r"\r\z", ""), ",", -1)


def _clean(field: Column) -> Column:
    return F.regexp_replace(field, r"^[ \t]+|[ \t]+$", "")


def parse_students(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_good`` and the typed fields ``id, name, course, score``.

    A line is good when it has exactly four fields, ``id`` is an optional
    sign and digits that fit a BIGINT, and ``score`` is a decimal number.
    Headers and blank lines are therefore bad.  Scores are not range-checked.
    """
    f = _fields(F.col(value))
    id_text = _clean(F.get(f, 0))
    score_text = _clean(F.get(f, 3))
    staged = (
        lines.withColumn("_n", F.size(f))
        .withColumn("id", F.when(is_integer(id_text), id_text.try_cast("bigint")))
        .withColumn("name", _clean(F.get(f, 1)))
        .withColumn("course", _clean(F.get(f, 2)))
        .withColumn("score", F.when(is_decimal(score_text), score_text.try_cast("double")))
    )
    good = (F.col("_n") == FIELDS) & F.col("id").isNotNull() & F.col("score").isNotNull()
    return staged.withColumn("_good", F.coalesce(good, F.lit(False))).drop("_n")


def good_students(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_good")).drop("_good")


def bad_students(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_good")).drop("_good")

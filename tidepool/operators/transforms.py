"""Stateless record operators: filters, projections and tokenizing.

They are plain column expressions, so the same call works on batch and
streaming DataFrames and Catalyst pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import word_tokens


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (case and blanks matter)."""
    return df.where(F.col(column) == F.lit(value))


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is null or ''; blank-only strings stay."""
    return df.where(F.length(F.col(column)) > 0)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is null (records that failed to parse)."""
    return df.where(F.col(column).isNotNull())


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """One-to-one map of each record to the given expressions."""
    return df.select(*exprs)


def keyed_increment(df: DataFrame, column: str, by: int = 1) -> DataFrame:
    """Per-record function adding ``by`` to ``column``; keeps no state, needs no shuffle."""
    return df.withColumn(column, (F.col(column) + F.lit(by)).cast("long"))


def tokenize(df: DataFrame, line: str, word: str = "word", pos: str = "pos",
             keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``line``: ``keep`` columns, 0-based ``pos`` and ``word``.

    Tokens follow :func:`tidepool.functions.text.word_tokens`.  Null lines and
    separator-only lines give no rows.
    """
    keep = keep or []
    return df.select(*keep, F.posexplode(word_tokens(F.col(line))).alias(pos, word))

"""Keyed amounts: tumbling-window sums and running per-key aggregates.

The input is a keyed source of ``(key, amount)`` records stamped with their
arrival time ``arrival_ms``.  Windows on arrival time stand for processing
time windows; keys match exactly (case-sensitive).
"""

from __future__ import annotations

from statistics import median

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.running import final_totals, running_count, running_reduce, running_sum
from tidepool.operators.scans import DEFAULT_ROWS_PER_BUCKET, plan_buckets
from tidepool.operators.windows import (
    tumbling,
    window_process,
    window_reduce,
    window_sum_with_bounds,
)
from tidepool.sources.tables import read_table
from tidepool.streaming.window_functions import Aggregate, Process, Reduce

PROCESSING_WINDOW_MS = 5_000
EVENT_WINDOW_MS = 10_000
# Arrival order within a key: time, then smaller amount first, nulls first.


def arrival() -> list:
    return [F.col("arrival_ms").asc(), F.col("amount").asc_nulls_first()]


def keyed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "keyed_amounts")


def keyed_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of amounts per key in 5 s windows, with the window bounds in epoch ms."""
    sums = window_sum_with_bounds(keyed_amounts(spark, folder), ["key"], "arrival_ms",
                                  PROCESSING_WINDOW_MS, "amount")
    return sums.select("key", "total", "window_start_ms", "window_end_ms")


def window_reduce_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's amounts per 5 s window reduced to their sum; null if all are null."""
    out = window_reduce(keyed_amounts(spark, folder), ["key"], "arrival_ms",
                        PROCESSING_WINDOW_MS, "amount", F.sum("amount"))
    return out.select("key", "window_start_ms", "total")


def window_aggregate_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of amounts per key and 5 s window that starts at 0, so it is never null."""
    out = tumbling(keyed_amounts(spark, folder), ["key"], "arrival_ms", PROCESSING_WINDOW_MS,
                   F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("total"))
    return out.select("key", "window_start_ms", "total")


WINDOW_PROCESS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total", T.LongType()),
])


def _count_and_sum(pdf: pd.DataFrame) -> list[tuple]:
    """Window function: the number of rows and the sum of non-null amounts."""
    key = pdf["key"].iloc[0]
    return [(None if pd.isna(key) else key, int(pdf["window_start_ms"].iloc[0]), int(pdf["window_end_ms"].iloc[0]),
             len(pdf), int(pdf["amount"].sum(skipna=True)))]


def window_process_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a key's 5 s window handed to one function: rows and total."""
    return window_process(keyed_amounts(spark, folder), ["key"], "arrival_ms",
                          PROCESSING_WINDOW_MS, _count_and_sum, WINDOW_PROCESS_SCHEMA)


def tumbling_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of amounts per key in 10 s event-time windows."""
    return tumbling(keyed_amounts(spark, folder), ["key"], "arrival_ms", EVENT_WINDOW_MS,
                    F.sum("amount").cast("long").alias("total"))


def running_sums(spark: SparkSession, folder: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, the sum of amounts so far, one result per input row."""
    df = keyed_amounts(spark, folder)
    buckets = plan_buckets(df, "arrival_ms", rows_per_bucket)
    return running_sum(df, ["key"], "amount", arrival(), buckets).select(
        "key", "arrival_ms", "amount", "total")


def running_reduce_sums(spark: SparkSession, folder: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, every step of the pairwise fold ``a + b`` of amounts."""
    df = keyed_amounts(spark, folder)
    buckets = plan_buckets(df, "arrival_ms", rows_per_bucket)
    return running_reduce(df, ["key"], "amount", arrival(), buckets, "sum").select(
        "key", "arrival_ms", "amount", "total")


def running_extremes(spark: SparkSession, folder: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, the smallest and largest amount so far, one result per input row."""
    df = keyed_amounts(spark, folder)
    buckets = plan_buckets(df, "arrival_ms", rows_per_bucket)
    lowest = running_reduce(df, ["key"], "amount", arrival(), buckets, "min", "smallest")
    return running_reduce(lowest, ["key"], "amount", arrival(), buckets, "max", "largest").select(
        "key", "arrival_ms", "amount", "smallest", "largest")


def running_counts(spark: SparkSession, folder: str,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per key, the number of records so far, ignoring the amount."""
    df = keyed_amounts(spark, folder)
    buckets = plan_buckets(df, "arrival_ms", rows_per_bucket)
    return running_count(df, ["key"], arrival(), buckets).select("key", "arrival_ms", "n")


def _middle(amounts: list) -> float | None:
    known = [amount for amount in amounts if amount is not None]
    return float(median(known)) if known else None


# What the stream job reports of a window's amounts, through each kind of caller's function.
AMOUNT_FUNCTIONS = {
    "largest": Reduce(max, T.LongType()),
    "average": Aggregate(
        zero=lambda: (0, 0),
        add=lambda acc, amount: acc if amount is None else (acc[0] + amount, acc[1] + 1),
        finish=lambda acc: acc[0] / acc[1] if acc[1] else None,
        state=T.StructType([T.StructField("total", T.LongType()), T.StructField("known", T.LongType())]),
        result=T.DoubleType()),
    "median": Process(_middle, T.DoubleType()),
}


def final_key_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row count and amount total per key."""
    return final_totals(keyed_amounts(spark, folder), ["key"], "amount").select("key", "rows", "total")


# Expected-result SQL (DuckDB) for the jobs above; tests compare the jobs with it.
def _tumbling_sql(size_ms: int, extra: str) -> str:
    return f"""
SELECT key, arrival_ms - ((arrival_ms % {size_ms}) + {size_ms}) % {size_ms} AS window_start_ms,
       {extra}
FROM keyed_amounts GROUP BY 1, 2
"""


KEYED_WINDOW_SUMS_SQL = f"""
SELECT key, total, window_start_ms, window_start_ms + 5000 AS window_end_ms FROM (
{_tumbling_sql(5000, "CAST(sum(amount) AS BIGINT) AS total")})
"""

WINDOW_REDUCE_SQL = _tumbling_sql(5000, "CAST(sum(amount) AS BIGINT) AS total")

WINDOW_AGGREGATE_SQL = _tumbling_sql(5000, "CAST(coalesce(sum(amount), 0) AS BIGINT) AS total")

WINDOW_PROCESS_SQL = f"""
SELECT key, window_start_ms, window_start_ms + 5000 AS window_end_ms, rows, total FROM (
{_tumbling_sql(5000, "CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total")})
"""

TUMBLING_EVENT_TIME_SQL = f"""
SELECT key, window_start_ms, window_start_ms + 10000 AS window_end_ms, total FROM (
{_tumbling_sql(10000, "CAST(sum(amount) AS BIGINT) AS total")})
"""

RUNNING_SUM_SQL = """
SELECT key, arrival_ms, amount,
       CAST(sum(amount) OVER (PARTITION BY key ORDER BY arrival_ms, amount NULLS FIRST
                              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM keyed_amounts
"""

RUNNING_EXTREMES_SQL = """
SELECT key, arrival_ms, amount, min(amount) OVER w AS smallest, max(amount) OVER w AS largest
FROM keyed_amounts
WINDOW w AS (PARTITION BY key ORDER BY arrival_ms, amount NULLS FIRST ROWS UNBOUNDED PRECEDING)
"""

RUNNING_COUNT_SQL = """
SELECT key, arrival_ms,
       CAST(row_number() OVER (PARTITION BY key ORDER BY arrival_ms, amount NULLS FIRST) AS BIGINT) AS n
FROM keyed_amounts
"""

FINAL_KEY_TOTALS_SQL = """
SELECT key, CAST(count(*) AS BIGINT) AS rows, CAST(sum(amount) AS BIGINT) AS total
FROM keyed_amounts GROUP BY key
"""

WINDOW_FUNCTIONS_SQL = f"""
SELECT key, window_start_ms, window_start_ms + 5000 AS window_end_ms, rows, largest, average, median FROM (
{_tumbling_sql(5000, "count(*) AS rows, max(amount) AS largest, avg(amount) AS average, median(amount) AS median")})
"""

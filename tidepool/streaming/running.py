"""Per-record running aggregates of keyed records on a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.streaming.processors import RunningCountProcessor, RunningSumProcessor


def running_sums(stream: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Per key, the sum of ``value`` so far, emitted once per input row.

    ``order`` sorts a key's rows within a micro-batch (ties broken by the
    following columns); state carries each key's sum across batches.
    """
    cols = [key, *order] + ([value] if value not in order else [])
    out = T.StructType([stream.schema[c] for c in cols] + [T.StructField("total", T.LongType())])
    proc = RunningSumProcessor(value, list(order), [f.name for f in out.fields])
    return stream.select(*cols).withColumn(value, F.col(value).cast("string")).groupBy(key).transformWithStateInPandas(
        statefulProcessor=proc, outputStructType=out, outputMode="Append", timeMode="None")


def running_counts(stream: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per key, the number of records so far (1, 2, 3, ...), once per input row."""
    cols = [key, *order]
    out = T.StructType([stream.schema[c] for c in cols] + [T.StructField("n", T.LongType())])
    proc = RunningCountProcessor(list(order), [f.name for f in out.fields], "running_count")
    return stream.select(*cols).groupBy(key).transformWithStateInPandas(
        statefulProcessor=proc, outputStructType=out, outputMode="Append", timeMode="None")

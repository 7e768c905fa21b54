"""Streaming tumbling-window sums per key, emitted as windows update."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidepool.streaming.runner import batch_writer


def _window_sums(stamped: DataFrame, keys: list[str], value: str, size: str, delay: str | None) -> DataFrame:
    w = F.window("_time", size)
    sums = (stamped.withWatermark("_time", delay) if delay else stamped).groupBy(w.alias("w"), *keys).agg(
        F.sum(value).cast("long").alias("total"))
    return sums.select(
        *keys, "total",
        F.unix_millis("w.start").alias("window_start_ms"),
        F.unix_millis("w.end").alias("window_end_ms"),
    )


def window_sums_writer(stream: DataFrame, sink: str, checkpoint: str, keys: list[str],
                       value: str, time_ms: str | None, size: str = "5 seconds",
                       delay: str | None = None) -> DataStreamWriter:
    """Per key, the sum of ``value`` in tumbling windows, in update mode.

    The window clock is ``time_ms`` (epoch milliseconds of arrival) when
    given, otherwise the engine's processing time, stamped once per
    micro-batch.  Each micro-batch writes the windows it changed under
    ``batch_id=<id>``; window state lives in the checkpoint.  By default
    no row is too late.  With ``delay``, a window's state is dropped once the
    latest time seen is that far past its end, and later rows for it too.
    """
    clock: Column = F.timestamp_millis(time_ms) if time_ms else F.current_timestamp()
    sums = _window_sums(stream.withColumn("_time", clock), keys, value, size, delay)
    return (
        sums.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(sink))
    )


def read_window_sums(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Final value of every (key, window) from the update log."""
    log = spark.read.parquet(sink)
    latest = F.max_by(F.struct("total", "window_end_ms"), "batch_id")
    return log.groupBy(*keys, "window_start_ms").agg(latest.alias("v")).select(
        *keys, "v.total", "window_start_ms", "v.window_end_ms")

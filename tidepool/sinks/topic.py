"""Records for a message topic: key and JSON value as UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def topic_records(df: DataFrame, topic: str, key: str, fields: Sequence[str]) -> DataFrame:
    """Rows a topic writer accepts: ``topic``, ``key`` and ``value`` bytes.

    The key is the UTF-8 bytes of column ``key``; the value is a UTF-8 JSON
    object of ``fields``.  Including a unique id among the fields lets a
    reader drop the repeats that at-least-once delivery can cause.
    """
    return df.select(
        F.lit(topic).alias("topic"),
        F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*[F.col(c) for c in fields])), "UTF-8").alias("value"),
    )


def kafka_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Explicit connection options for ``format("kafka")``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def topic_publisher(servers: str):
    """A function ``(records, batch_id)`` that sends a micro-batch of records to their topics.

    Called from ``foreachBatch``: a batch is acknowledged only after all its
    records were sent, so a restart resends at most the last one.
    """

    def publish(records: DataFrame, batch_id: int) -> None:
        records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()

    return publish


def folder_publisher(folder: str):
    """Like :func:`topic_publisher`, with a folder of Parquet files in place of a broker."""

    def publish(records: DataFrame, batch_id: int) -> None:
        records.write.mode("append").parquet(folder)

    return publish


def kafka_writer(records: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Stream records to a topic; the checkpoint limits resends after a
    restart to records not yet acknowledged (at-least-once delivery)."""
    writer = records.writeStream.format("kafka").option("checkpointLocation", checkpoint)
    for k, v in kafka_sink_options(servers, topic).items():
        writer = writer.option(k, v)
    return writer

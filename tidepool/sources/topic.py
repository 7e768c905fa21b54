"""Message-topic records: reading, decoding and de-duplicating.

Rows have the shape a topic reader returns: ``key, value`` (bytes), ``topic,
partition, offset, timestamp, timestamp_type``.  A record is named by
``(topic, partition, offset)``; after a restart a reader may return records
again, as exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table

RECORD_ID = ["topic", "partition", "offset"]


def topic_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8, or null when absent or not valid UTF-8."""
    s = raw.cast("string")
    return F.when(F.is_valid_utf8(s), s)


def bad_utf8(raw: Column) -> Column:
    """True for bytes that are not valid UTF-8, false for valid or absent bytes."""
    return F.coalesce(~F.is_valid_utf8(raw.cast("string")), F.lit(False))


def decode_messages(records: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` decoded to text, each record once.

    Copies of one ``(topic, partition, offset)`` are dropped; the stored
    records are exact copies, so which one is kept does not matter.
    """
    picked = records.where(F.col("topic") == F.lit(topic)).dropDuplicates(RECORD_ID)
    return picked.select(
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("text"),
        bad_utf8(F.col("value")).alias("bad_utf8"),
    )


def kafka_source_options(servers: str, topic: str) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading ``topic`` from the start.

    The stream checkpoint records the offsets read, so a restarted query
    continues after the last committed batch.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A stream of topic records (needs the Kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_source_options(servers, topic).items():
        reader = reader.option(k, v)
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")

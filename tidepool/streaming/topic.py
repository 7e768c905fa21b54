"""Streaming word totals over message-topic records, replay-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidepool.operators.transforms import filter_non_empty, tokenize
from tidepool.sources.topic import RECORD_ID, bad_utf8, utf8_text
from tidepool.streaming.runner import batch_writer


def distinct_messages(records: DataFrame, topic: str) -> DataFrame:
    """Decoded messages of ``topic``, each ``(topic, partition, offset)`` once.

    A partition may lag behind the others by any time, and records may be
    read again at any time, so the ids seen are kept for good: no record is
    dropped or counted twice for its age.  The state grows by one id a record.
    """
    unique = records.where(F.col("topic") == F.lit(topic)).dropDuplicates(RECORD_ID)
    return unique.select("partition", "offset", "timestamp", utf8_text(F.col("value")).alias("text"))


def topic_word_totals_writer(records: DataFrame, sink: str, checkpoint: str, topic: str = "test") -> DataStreamWriter:
    """Running word totals over non-empty messages; updated words per batch.

    Offsets and counts are committed together in the checkpoint, so a
    restarted query neither loses nor recounts a record.
    """
    msgs = filter_non_empty(distinct_messages(records, topic), "text")
    toks = tokenize(msgs, "text", keep=["partition", "offset"])
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(sink))
    )


def topic_messages_writer(records: DataFrame, sink: str, quarantine: str, checkpoint: str,
                          topic: str = "test") -> DataStreamWriter:
    """Decoded messages of ``topic``, with bad UTF-8 set aside.

    Reading starts at the earliest offset the source offers; the checkpoint
    tracks the offsets read.  Every record is written to ``sink`` (text null
    when the bytes are not valid UTF-8, flagged ``bad_utf8``), and records
    with invalid bytes are also written raw to ``quarantine``.  Both are
    written per batch id, so a replayed batch replaces its own output.
    The stream keeps no state: a record read again is written again, and
    :func:`read_messages` gives each record once.
    """
    decoded = records.where(F.col("topic") == F.lit(topic)).select(
        "partition", "offset", "timestamp", "key", "value",
        utf8_text(F.col("key")).alias("key_text"),
        utf8_text(F.col("value")).alias("text"),
        bad_utf8(F.col("value")).alias("bad_utf8"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.drop("key", "value").write.mode("overwrite").parquet(
            f"{sink.rstrip('/')}/batch_id={batch_id}")
        batch.where(F.col("bad_utf8")).select("partition", "offset", "timestamp", "key", "value").write.mode(
            "overwrite").parquet(f"{quarantine.rstrip('/')}/batch_id={batch_id}")
        batch.unpersist()

    return decoded.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)


def read_messages(spark: SparkSession, sink: str) -> DataFrame:
    """Messages written by :func:`topic_messages_writer`, each record once."""
    return spark.read.parquet(sink).drop("batch_id").dropDuplicates(["partition", "offset"])

"""Reading a restartable counter source so each value counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidepool.streaming.runner import batch_writer


def distinct_values_writer(counter: DataFrame, sink: str, checkpoint: str) -> DataStreamWriter:
    """Per counter value: first arrival and the number of copies received.

    The query checkpoint saves the source position with every batch, so a
    stopped query resumes after the last committed batch.  A source that
    replays values after its own restart sends copies; they are counted per
    value, however late they come.  Each micro-batch writes its own counts
    under its batch id; :func:`read_distinct_values` adds them up.
    """
    store = batch_writer(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("n").agg(F.min("arrival_ms").alias("arrival_ms"), F.count(F.lit(1)).alias("copies"))
        store(counts, batch_id)

    return (
        counter.select("n", "arrival_ms").writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )


def read_distinct_values(spark: SparkSession, sink: str) -> DataFrame:
    """One row per value from the batches' counts: earliest arrival and all copies."""
    return spark.read.parquet(sink).groupBy("n").agg(
        F.min("arrival_ms").alias("arrival_ms"), F.sum("copies").cast("long").alias("copies"))

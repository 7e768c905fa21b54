"""What is hot now: the most viewed items of every sliding window, published when the window closes.

Behaviour records arrive as a stream in arrival order. Event time advances
with every record, without delay: a window closes to all later records once a
record at or past its end has come, also within a micro-batch. A closed
window's counts are final, so that its list is published once, as one message.

Each micro-batch starts from what the previous one saved under its batch id:
the latest time seen and the counts of the open windows. A replayed batch
therefore publishes the same lists again, and a reader drops the repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidepool.operators.windows import missed_windows, sliding_counts
from tidepool.sinks.topic import topic_records
from tidepool.streaming.runner import read_saved

WINDOW_MS = 3_600_000
SLIDE_MS = 300_000
TOP_K = 3
COUNTS = "item_id BIGINT, window_end_ms BIGINT, view_count BIGINT"
LIST = "window_end_ms BIGINT, items ARRAY<STRUCT<rnk: INT, item_id: BIGINT, view_count: BIGINT>>"

# Sends a batch of topic records; the second argument is the batch id.
Publish = Callable[[DataFrame, int], None]


def window_lists(counts: DataFrame, topic: str, k: int = TOP_K) -> DataFrame:
    """One topic record per window: its ``k`` items with the highest counts, ties to the smaller item."""
    place = F.row_number().over(Window.partitionBy("window_end_ms").orderBy(F.col("view_count").desc(), "item_id"))
    best = counts.withColumn("rnk", place).where(F.col("rnk") <= k)
    lists = best.groupBy("window_end_ms").agg(F.sort_array(F.collect_list(F.struct("rnk", "item_id", "view_count"))).alias("items"))
    return topic_records(lists, topic, "window_end_ms", ["window_end_ms", "items"])


def window_lists_writer(behavior: DataFrame, order: str, state: str, checkpoint: str, publish: Publish,
                        topic: str, view: str = "pv") -> DataStreamWriter:
    """Start-ready writer of the job.

    ``behavior`` has ``item_id, behavior, ts_ms`` and the unique arrival order
    ``order``. ``state`` is a folder for what passes from batch to batch.
    """
    state = state.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, earlier = None, f"{state}/batch_id={batch_id - 1}"
        counts = spark.createDataFrame([], COUNTS)
        if batch_id:
            before = spark.read.parquet(f"{earlier}/latest").first()[0]
            counts = spark.read.parquet(f"{earlier}/open")
        rows = batch.select(order, "item_id", "behavior", "ts_ms").persist()
        latest = rows.agg(F.greatest(F.max("ts_ms"), F.lit(before).cast("long"))).first()[0]
        views = missed_windows(rows, order, "ts_ms", WINDOW_MS, SLIDE_MS, before).where(F.col("behavior") == view)
        added = sliding_counts(views, ["item_id"], "ts_ms", WINDOW_MS, SLIDE_MS, "view_count", F.col("missed") + 1)
        totals = counts.unionByName(added.select(*counts.columns)).groupBy("item_id", "window_end_ms").agg(
            F.sum("view_count").alias("view_count")).persist()
        out = f"{state}/batch_id={batch_id}"
        closed = F.col("window_end_ms") <= F.lit(latest).cast("long")
        totals.where(F.coalesce(~closed, F.lit(True))).write.mode("overwrite").parquet(f"{out}/open")
        spark.createDataFrame([(latest,)], "latest BIGINT").coalesce(1).write.mode("overwrite").parquet(f"{out}/latest")
        publish(window_lists(totals.where(closed), topic), batch_id)
        totals.unpersist()
        rows.unpersist()

    return behavior.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)


def close_windows(spark: SparkSession, state: str, publish: Publish, topic: str) -> None:
    """Publish the windows still open after the last batch: the input has ended."""
    batches = read_saved(spark, f"{state.rstrip('/')}/*/latest")
    if batches is None:
        return
    last = batches.select(F.regexp_extract("_metadata.file_path", r"batch_id=(\d+)/latest", 1).cast("int").alias("id")).agg(F.max("id")).first()[0]
    publish(window_lists(spark.read.parquet(f"{state.rstrip('/')}/batch_id={last}/open"), topic), last + 1)


def read_window_lists(records: DataFrame) -> DataFrame:
    """Published lists as rows ``window_end_ms, rnk, item_id, view_count``; lists sent again are dropped."""
    lists = records.select(F.from_json(F.col("value").cast("string"), LIST).alias("list")).select("list.*")
    return lists.dropDuplicates(["window_end_ms"]).select("window_end_ms", F.inline("items"))

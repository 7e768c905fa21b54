"""The streaming hot-items job: running top 3 of hourly item view counts.

Behaviour records arrive as a stream in arrival order.  Event time is
``timestamp`` (milliseconds) with no allowed delay: a view misses every
sliding window whose end is at or before the largest event time of all
earlier records, including earlier records of the same micro-batch.

Each micro-batch, in ``foreachBatch``:

1. reads the state left by the previous batch (watermark, view counts of the
   panes whose windows are still open, the held top-3 list) from
   ``state/batch_id=<id-1>``;
2. counts the views per pane and window that is still open to them, given the
   previous watermark and the earlier records of this batch;
3. finds the counts of all windows that were open when the batch began and
   merges the best of them into the held list, since counts only grow; an item
   whose views in all are fewer than three windows are known to have is left out;
4. writes the new state and list under its own batch id.

A replayed batch reads the same previous state and overwrites its own
output, so it is never merged twice; only panes of windows that can still
change are kept, so the state stays bounded by the open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.ranking import top_k
from tidepool.operators.windows import first_rows, missed_windows, pane_counts, spread_spans, window_spans
from tidepool.session import checkpoint_root

WINDOW_MS = 3_600_000
SLIDE_MS = 300_000
TOP_K = 3
# Items that are copied to every task at most.
MAX_BROADCAST_ITEMS = 500_000

PANES = "item_id BIGINT, _pane BIGINT, _first INT, _n BIGINT"
LIST = "item_id BIGINT, window_end_ms BIGINT, view_count BIGINT"


def _ranking():
    return [F.col("view_count").desc(), F.col("window_end_ms").asc(), F.col("item_id").asc()]


def contending_panes(panes: DataFrame, held: DataFrame) -> DataFrame:
    """The panes of all items that may have one of the best windows.

    A pane's views are in each of its open windows, so a pane with at least
    ``TOP_K`` of these sets a count that the best windows reach, as a full
    ``held`` list does. No window of an item has more views than the item has
    in all its panes. If too many items could reach the count, all panes stay.
    """
    last = WINDOW_MS // SLIDE_MS - TOP_K + 1
    items = panes.groupBy("item_id").agg(
        F.sum("_n").alias("_all"), F.max(F.when(F.col("_first") <= last, F.col("_n"))).alias("_pane_views")).persist()
    least = [row[0] for row in held.select("view_count").collect()]
    least = [min(least)] if len(least) == TOP_K else []
    least.append(items.agg(F.max("_pane_views")).first()[0] or 0)
    able = items.where(F.col("_all") >= max(least)).select(F.col("item_id").alias("_item"))
    if able.count() <= MAX_BROADCAST_ITEMS:
        checkpoint_root(panes.sparkSession)
        able = able.checkpoint()
        panes = panes.join(F.broadcast(able), F.col("item_id").eqNullSafe(F.col("_item")), "left_semi")
    items.unpersist()
    return panes


def open_spans(panes: DataFrame, watermark: int | None) -> DataFrame:
    """Successive windows of an item with the same count, from the first that ends after ``watermark``."""
    spans = window_spans(panes, ["item_id"], WINDOW_MS, SLIDE_MS, "view_count")
    if watermark is None:
        return spans
    first = F.lit(watermark - watermark % SLIDE_MS + SLIDE_MS).cast("long")
    return spans.where(F.col("_next") > first).withColumn("_at", F.greatest("_at", first))


def best_spans(spans: DataFrame) -> DataFrame:
    """The spans that hold the best windows: any other span has as many spans before it, each with a better window."""
    return top_k(spans, TOP_K, [F.col("view_count").desc(), F.col("_at").asc(), F.col("item_id").asc()]).drop("rnk")


def _windows(spans: DataFrame) -> DataFrame:
    return spread_spans(spans, ["item_id"], WINDOW_MS, SLIDE_MS, "view_count").select("item_id", "window_end_ms", "view_count")


def hot_items_batch_fn(state_dir: str, lists_dir: str, view: str = "pv", counts_dir: str | None = None):
    """The ``foreachBatch`` function of the job, keeping its state under ``state_dir``.

    With ``counts_dir``, every batch also writes the counts of its windows
    there, marked ``closed`` once they are final (see :func:`read_window_counts`).
    """
    state_dir = state_dir.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            wm_prev = None
            panes_prev = spark.createDataFrame([], PANES)
            held_prev = spark.createDataFrame([], LIST)
        else:
            prev = f"{state_dir}/batch_id={batch_id - 1}"
            wm_prev = spark.read.parquet(f"{prev}/watermark").first()["watermark_ms"]
            panes_prev = spark.read.parquet(f"{prev}/panes")
            held_prev = spark.read.parquet(f"{prev}/list")

        rows = batch.select(
            F.col("_order").cast("long").alias("_order"), F.col("timestamp").alias("ts_ms"),
            "item_id", "behavior",
        )
        firsts = first_rows(rows, "_order", "ts_ms", SLIDE_MS)
        batch_max = firsts.agg(F.max("_latest")).first()[0]
        wm_new = max((v for v in (wm_prev, batch_max) if v is not None), default=None)
        views = missed_windows(rows, "_order", "ts_ms", WINDOW_MS, SLIDE_MS, wm_prev, firsts=firsts).where(
            F.col("behavior") == F.lit(view))
        panes = panes_prev.unionByName(
            pane_counts(views, ["item_id"], "ts_ms", SLIDE_MS, F.col("missed") + 1)).persist()

        def reached(end, watermark):
            return F.lit(False) if watermark is None else end <= F.lit(watermark)

        if counts_dir:
            spans = open_spans(panes, wm_prev)
            counts = f"{counts_dir.rstrip('/')}/batch_id={batch_id}"
            _windows(spans).withColumn("closed", reached(F.col("window_end_ms"), wm_new)).write.mode("overwrite").parquet(counts)
            windows = spark.read.parquet(counts).drop("closed")
        else:
            windows = _windows(best_spans(open_spans(contending_panes(panes, held_prev), wm_prev)))
        best = top_k(windows, TOP_K, _ranking()).drop("rnk")
        candidates = held_prev.unionByName(best).groupBy("item_id", "window_end_ms").agg(
            F.max("view_count").alias("view_count"))
        held = top_k(candidates, TOP_K, _ranking()).persist()

        out = f"{state_dir}/batch_id={batch_id}"
        held.select("rnk", "window_end_ms", "item_id", "view_count").write.mode("overwrite").parquet(
            f"{lists_dir.rstrip('/')}/batch_id={batch_id}")
        held.select("item_id", "window_end_ms", "view_count").write.mode("overwrite").parquet(f"{out}/list")
        panes.where(~reached(F.col("_pane") + WINDOW_MS, wm_new)).groupBy("item_id", "_pane", "_first").agg(
            F.sum("_n").alias("_n")).write.mode("overwrite").parquet(f"{out}/panes")
        spark.createDataFrame([(wm_new,)], "watermark_ms BIGINT").write.mode("overwrite").parquet(
            f"{out}/watermark")
        for cached in (held, panes):
            cached.unpersist()

    return process


def hot_items_writer(behavior: DataFrame, order_col: str, state_dir: str, lists_dir: str,
                     checkpoint: str, counts_dir: str | None = None):
    """Start-ready writer of the streaming hot-items job.

    ``behavior`` has ``item_id, behavior, timestamp`` and a unique arrival
    order column ``order_col``.
    """
    src = behavior.withColumn("_order", F.col(order_col))
    return (
        src.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(hot_items_batch_fn(state_dir, lists_dir, counts_dir=counts_dir))
    )


def read_held_list(spark: SparkSession, lists_dir: str) -> DataFrame:
    """The list held after the last committed batch."""
    lists = spark.read.parquet(lists_dir)
    last = lists.agg(F.max("batch_id")).first()[0]
    return lists.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def read_window_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """On-time view count of every (item, window): those closed, and those still open after the last batch."""
    log = spark.read.parquet(counts_dir)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("closed") | (F.col("batch_id") == F.lit(last))).select(
        "item_id", (F.col("window_end_ms") - F.lit(WINDOW_MS)).alias("window_start_ms"), "window_end_ms", "view_count")

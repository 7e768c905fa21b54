"""Hot items: page views per item in sliding hourly windows and the top 3.

The click stream holds user behaviour records (``pv``, ``cart``, ``fav``,
``buy``).  Page views are counted per item in 1 h windows sliding by 5 min,
and the three highest (item, window) counts ever seen are reported.  The
ranking is over all window results, so one item may hold several places.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.compound import Values, running_merge
from tidepool.operators.ranking import SNAPSHOT_ROWS_PER_RANGE, running_top_k, stored, top_k
from tidepool.operators.scans import DEFAULT_ROWS_PER_BUCKET, buckets_for, plan_buckets, running_max_before
from tidepool.operators.transforms import filter_equals
from tidepool.operators.windows import missed_windows, pane_counts, sliding_counts, spread_spans, window_spans
from tidepool.sources.behavior import behavior_table

PAGE_VIEW = "pv"
PURCHASE = "buy"
WINDOW_MS = 3_600_000
SLIDE_MS = 300_000
TOP_K = 3


def ranking() -> list:
    return [F.col("view_count").desc(), F.col("window_end_ms").asc(), F.col("item_id").asc()]


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page-view records projected to ``(item, 1)`` pairs, keeping arrival and time."""
    views = filter_equals(behavior_table(spark, folder), "behavior", PAGE_VIEW)
    return views.select("line_no", "item_id", "ts_ms", F.lit(1).cast("int").alias("view_count"))


def view_counts(views: DataFrame, first_open=None) -> DataFrame:
    """Views per item in every 1 h window sliding by 5 min."""
    return sliding_counts(views, ["item_id"], "ts_ms", WINDOW_MS, SLIDE_MS, "view_count", first_open)


def item_view_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per item and sliding window; every view counts, late ones too."""
    views = filter_equals(behavior_table(spark, folder), "behavior", PAGE_VIEW)
    return view_counts(views).select("item_id", "window_start_ms", "window_end_ms", "view_count")


def hot_items(spark: SparkSession, folder: str) -> DataFrame:
    """All-time top 3 (item, window) view counts: ties to earlier window, then item."""
    best = top_k(item_view_counts(spark, folder), TOP_K, ranking())
    return best.select("rnk", "window_end_ms", "item_id", "view_count")


def hot_items_snapshots(spark: SparkSession, folder: str,
                        rows_per_range: int | None = None) -> DataFrame:
    """The running top 3 after every window result, results taken in
    ``(window_end_ms, item_id)`` order."""
    views = filter_equals(behavior_table(spark, folder), "behavior", PAGE_VIEW)
    return _running_lists(pane_counts(views, ["item_id"], "ts_ms", SLIDE_MS), rows_per_range or SNAPSHOT_ROWS_PER_RANGE)


def _running_lists(panes: DataFrame, rows_per_range: int = SNAPSHOT_ROWS_PER_RANGE) -> DataFrame:
    """The top 3 after every window result. Results are stored as spans and written out only as they are read."""
    spans = stored(window_spans(panes, ["item_id"], WINDOW_MS, SLIDE_MS, "view_count"), "window-spans")
    counts = spread_spans(spans, ["item_id"], WINDOW_MS, SLIDE_MS, "view_count")
    return running_top_k(counts, TOP_K, "view_count", ["window_end_ms", "item_id"], rows_per_range).select(
        "as_of_window_end_ms", "as_of_item_id", "rnk", "window_end_ms", "item_id", "view_count"
    )


def on_time_views(behavior: DataFrame) -> DataFrame:
    """Page views with the number of windows they ``missed``, because these had closed.

    Rows arrive in ``line_no`` order; time advances with every row, whatever
    its behaviour, before views are kept.
    """
    rows = behavior.select("line_no", "ts_ms", "item_id", "behavior")
    return filter_equals(missed_windows(rows, "line_no", "ts_ms", WINDOW_MS, SLIDE_MS), "behavior", PAGE_VIEW)


def item_view_counts_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding view counts when late views miss windows that had closed."""
    return view_counts(on_time_views(behavior_table(spark, folder)), F.col("missed") + 1).select(
        "item_id", "window_start_ms", "window_end_ms", "view_count"
    )


def hot_items_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """All-time top 3 of the on-time window counts."""
    best = top_k(item_view_counts_on_time(spark, folder), TOP_K, ranking())
    return best.select("rnk", "window_end_ms", "item_id", "view_count")


def hot_items_snapshots_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """The running top 3 after every on-time window result: what the streaming job's lists must agree with."""
    views = on_time_views(behavior_table(spark, folder))
    return _running_lists(pane_counts(views, ["item_id"], "ts_ms", SLIDE_MS, F.col("missed") + 1))


def late_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views that came too late for ``missed`` of their windows, and the latest time that had been seen by then.

    Explains the difference between ``item_view_counts`` and the counts of
    the streaming job.
    """
    rows = behavior_table(spark, folder).select("line_no", "ts_ms", "item_id", "behavior")
    views = filter_equals(missed_windows(rows, "line_no", "ts_ms", WINDOW_MS, SLIDE_MS), "behavior", PAGE_VIEW)
    late = views.where("missed > 0").select("line_no", "item_id", "ts_ms", "missed")
    # the latest time before a row needs only the first row of every millisecond
    times = rows.groupBy("ts_ms").agg(F.min("line_no").alias("line_no")).select("line_no", F.col("ts_ms").alias("seen_ms"))
    span = rows.agg(F.min("line_no"), F.max("line_no"), F.count("line_no")).first()
    marked = running_max_before(
        late.unionByName(times, allowMissingColumns=True), "seen_ms", "line_no", "latest_ms", buckets_for(*span, "line_no"))
    return marked.where("missed IS NOT NULL").select("line_no", "item_id", "ts_ms", "latest_ms", "missed")


def _since_purchase(earlier: Values, later: Values) -> Values:
    """Views since the latest purchase: a purchase in the later records hides the views before it."""
    return {"bought": earlier["bought"] | later["bought"],
            "views": later["views"] + np.where(later["bought"], 0, earlier["views"])}


def views_since_buy(spark: SparkSession, folder: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each user's page views since their latest purchase, after every click."""
    def happened(behavior: str):
        return F.coalesce(F.col("behavior") == behavior, F.lit(False))

    clicks = behavior_table(spark, folder).select(
        "line_no", "user_id", happened(PURCHASE).alias("bought"), happened(PAGE_VIEW).cast("long").alias("views"))
    buckets = plan_buckets(clicks, "line_no", rows_per_bucket)
    return running_merge(clicks, ["user_id"], ["bought", "views"], [F.col("line_no")], buckets, _since_purchase).select(
        "line_no", "user_id", "views")


# Expected-result SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare the jobs with it.
PAGE_VIEWS_SQL = """
SELECT line_no, item_id, ts_ms, CAST(1 AS INTEGER) AS view_count
FROM user_behavior WHERE behavior = 'pv'
"""

ITEM_VIEW_COUNTS_SQL = """
WITH v AS (
  SELECT item_id, ts_ms - ((ts_ms % 300000) + 300000) % 300000 AS pane
  FROM user_behavior WHERE behavior = 'pv'
), c AS (
  SELECT item_id, pane + i * 300000 AS window_end_ms, count(*) AS view_count
  FROM v, range(1, 13) r(i) GROUP BY 1, 2
)
SELECT item_id, window_end_ms - 3600000 AS window_start_ms, window_end_ms,
       CAST(view_count AS BIGINT) AS view_count
FROM c
"""

HOT_ITEMS_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, window_end_ms, item_id) AS INTEGER) AS rnk,
       window_end_ms, item_id, view_count
FROM c QUALIFY rnk <= 3
"""

ITEM_VIEW_COUNTS_ON_TIME_SQL = """
WITH b AS (
  SELECT *, max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM user_behavior
), v AS (
  SELECT item_id, ts_ms - ((ts_ms % 300000) + 300000) % 300000 AS pane, wm
  FROM b WHERE behavior = 'pv'
), c AS (
  SELECT item_id, pane + i * 300000 AS window_end_ms
  FROM v, range(1, 13) r(i)
  WHERE wm IS NULL OR pane + i * 300000 > wm
)
SELECT item_id, window_end_ms - 3600000 AS window_start_ms, window_end_ms,
       CAST(count(*) AS BIGINT) AS view_count
FROM c GROUP BY item_id, window_end_ms
"""

HOT_ITEMS_ON_TIME_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_ON_TIME_SQL})
SELECT CAST(row_number() OVER (ORDER BY view_count DESC, window_end_ms, item_id) AS INTEGER) AS rnk,
       window_end_ms, item_id, view_count
FROM c QUALIFY rnk <= 3
"""

LATE_VIEWS_SQL = """
WITH b AS (
  SELECT *, max(ts_ms) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_ms
  FROM user_behavior
), v AS (
  SELECT line_no, item_id, ts_ms, latest_ms, CAST(count(*) AS INTEGER) AS missed
  FROM b, range(1, 13) r(i)
  WHERE behavior = 'pv' AND ts_ms - ((ts_ms % 300000) + 300000) % 300000 + i * 300000 <= latest_ms
  GROUP BY ALL
)
SELECT line_no, item_id, ts_ms, latest_ms, missed FROM v
"""

HOT_ITEMS_PER_WINDOW_SQL = f"""
WITH c AS ({ITEM_VIEW_COUNTS_ON_TIME_SQL})
SELECT window_end_ms, CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS INTEGER) AS rnk,
       item_id, view_count
FROM c QUALIFY rnk <= 3
"""

VIEWS_SINCE_BUY_SQL = """
WITH b AS (
  SELECT *, count(*) FILTER (behavior = 'buy') OVER (PARTITION BY user_id ORDER BY line_no) AS purchases
  FROM user_behavior
)
SELECT line_no, user_id,
       count(*) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, purchases ORDER BY line_no) AS views
FROM b
"""

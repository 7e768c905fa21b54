"""Ordered scans that stay parallel when one key holds much of the data.

A running aggregate "per key, in arrival order" is naturally a window
partitioned by the key.  When one key holds a large share of all rows, that
window puts the share into a single task.  The helpers here cut the arrival
order into ranges of about equal row counts and work in two levels:

1. a small per-(key, range) summary, scanned per key (one row per range),
   gives each range the value carried in from all earlier ranges of that key;
2. inside each (key, range), an ordinary running window starts with that
   carried value, as a row in front of the others.

Rows are shuffled once and never joined, so null keys need no special care.
With a single range the helpers reduce to the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root

# Rows aimed at per order range; ranges from `plan_buckets` hold at most half
# as many again, unless more rows than that share one order value.
DEFAULT_ROWS_PER_BUCKET = 2_000_000

BUCKET = "_bucket"
# One summary row per range is small enough to copy to every task up to
# this many ranges; beyond it the summary is joined with a shuffle.
MAX_BROADCAST_RANGES = 200_000


@dataclass(frozen=True)
class Buckets:
    """Ranges of an integer order column, cut at ascending bounds."""

    column: str
    bounds: tuple[int, ...] = ()

    @property
    def count(self) -> int:
        return len(self.bounds) + 1

    def expr(self) -> Column:
        """Number of a row's range, found by binary search; nulls come first."""
        place = F.lit(0).cast("long")
        if not self.bounds:
            return place
        value, bounds = F.col(self.column).cast("long"), F.lit(list(self.bounds))
        steps = [2**i for i in reversed(range(len(self.bounds).bit_length()))]

        def further(at: Column, step: Column) -> Column:
            ahead = (at + step).cast("long")
            return F.when(F.get(bounds, (ahead - 1).cast("int")) <= value, ahead).otherwise(at)

        return F.aggregate(F.lit(steps), place, further)


def plan_buckets(df: DataFrame, column: str,
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, min_ranges: int = 1,
                 min_rows: int = 20_000, weight: str | None = None) -> Buckets:
    """Choose ranges over ``column`` holding about ``rows_per_bucket`` rows each.

    ``min_ranges`` asks for at least that many ranges (of at least
    ``min_rows`` rows) so that a keyless scan keeps every core busy.
    Counts the rows and, if they need more than one range, takes approximate
    quantiles, so outliers and bursts don't make ranges uneven.
    With ``weight``, ``df`` has one row per value of ``column`` and the number
    of rows that have it; one task holds these, so they should be few.
    """
    if weight:
        count = _range_count(df.agg(F.sum(weight)).first()[0], rows_per_bucket, min_ranges, min_rows)
        cuts = df.agg(F.percentile(column, [i / count for i in range(1, count)], F.col(weight))).first()[0] if count > 1 else []
        return Buckets(column, tuple(sorted({int(cut) for cut in cuts or []})))
    count = _range_count(df.agg(F.count(column)).first()[0], rows_per_bucket, min_ranges, min_rows)
    if count == 1:
        return Buckets(column)
    cuts = df.select(F.col(column).cast("double").alias("v")).approxQuantile(
        "v", [i / count for i in range(1, count)], 1 / (4 * count))
    return Buckets(column, tuple(sorted({int(cut) for cut in cuts})))


def _range_count(n: int | None, rows_per_bucket: int, min_ranges: int = 1, min_rows: int = 20_000) -> int:
    n = int(n or 0)
    return max(1, -(-n // int(rows_per_bucket)), min(int(min_ranges), n // max(1, int(min_rows))))


def buckets_for(lo, hi, n, column: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Buckets:
    """Ranges of equal width, for a column such as line numbers that has no gaps."""
    if not n or lo is None:
        return Buckets(column)
    width = max(1, -(-(int(hi) - int(lo) + 1) // _range_count(n, rows_per_bucket)))
    return Buckets(column, tuple(range(int(lo) + width, int(hi) + 1, width)))


def _frame(keys: Sequence[str], order: Sequence[Column], upto: int = 0):
    w = Window.partitionBy(*keys).orderBy(*order)
    return w.rowsBetween(Window.unboundedPreceding, upto)


def keyed_running(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                  out: str, buckets: Buckets, agg: Callable[..., Column] = F.sum,
                  parts: DataFrame | None = None) -> DataFrame:
    """Add ``out``: per key, ``agg`` of ``value`` over rows up to this one.

    ``agg`` is ``F.sum``, ``F.min`` or ``F.max``.  Nulls in ``value`` are
    skipped; ``out`` is null while a key has seen no non-null value.  A null
    key is a key like any other.  ``order`` must be a total order within a
    key and must ascend with the range column.  Rows and types don't depend
    on the number of ranges.  ``parts`` may give ``agg`` of ``value`` per key
    and range as ``keys, _bucket, _value``, if that is known already.
    """
    if buckets.count <= 1:
        return df.withColumn(out, agg(value).over(_frame(keys, order)))
    result = df.select(agg(value).alias("v")).schema["v"].dataType
    rows = df.withColumns({BUCKET: buckets.expr(), "_value": value, "_carried": F.lit(False)})
    if parts is None:
        parts = rows.groupBy(*keys, BUCKET).agg(agg("_value").alias("_value"))
    earlier = agg("_value").over(_frame(keys, [F.col(BUCKET)], -1)).cast(result)
    every = rows.unionByName(carried_rows(parts, earlier, "_value"), allowMissingColumns=True)
    total = agg("_value").over(_frame([*keys, BUCKET], [F.col("_carried").desc(), *order]))
    return every.withColumn(out, total.cast(result)).where(~F.col("_carried")).drop(BUCKET, "_value", "_carried")


def carried_rows(parts: DataFrame, earlier: Column, value: str) -> DataFrame:
    """Per (key, range) one marked row that holds the value of the ranges before."""
    return parts.withColumns({value: earlier, "_carried": F.lit(True)})


def exclusive_prefix(summary: DataFrame, range_col: str, n_ranges: int,
                     merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each range r, ``merge`` of all summary rows of ranges before r.

    ``merge`` reduces rows per ``range_col`` to the summary form and must be
    associative.  Computed as a parallel prefix by doubling: round j merges
    each range with the range 2**j before it, so ``log2(n_ranges)`` small
    shuffles replace a scan of all ranges in one task.  Each round is
    checkpointed to the shared checkpoint folder to keep the plan short.
    Ranges with nothing before them get no row.
    """
    checkpoint_root(summary.sparkSession)
    acc = merge(summary)
    if n_ranges > 1:
        # the summary is small; computing it once spares every round a pass
        # over its input
        acc = acc.checkpoint(eager=True)
    step = 1
    while step < n_ranges:
        shifted = acc.withColumn(range_col, F.col(range_col) + F.lit(step)).where(
            F.col(range_col) < F.lit(n_ranges)
        )
        acc = merge(acc.unionByName(shifted)).checkpoint(eager=True)
        step *= 2
    return acc.withColumn(range_col, F.col(range_col) + F.lit(1)).where(
        F.col(range_col) < F.lit(n_ranges)
    )


def running_max_before(df: DataFrame, value: str, order: str, out: str,
                       buckets: Buckets) -> DataFrame:
    """Add ``out``: the largest ``value`` over all rows earlier in ``order``.

    A global (keyless) running maximum: within each order range a window,
    across ranges a doubling prefix over one summary row per range.
    """
    b = df.withColumn(BUCKET, buckets.expr())
    w = Window.partitionBy(BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local", F.max(value).over(w))
    if buckets.count <= 1:
        return local.withColumnRenamed("_local", out).drop(BUCKET)
    summary = b.groupBy(BUCKET).agg(F.max(value).alias("_m"))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(BUCKET).agg(F.max("_m").alias("_m"))

    carried = exclusive_prefix(summary, BUCKET, buckets.count, merge)
    if buckets.count <= MAX_BROADCAST_RANGES:
        carried = F.broadcast(carried)
    joined = local.join(carried, BUCKET, "left")
    return joined.withColumn(out, F.greatest("_local", "_m")).drop(BUCKET, "_local", "_m")

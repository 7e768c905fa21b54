"""Time windows over epoch-millisecond columns.

Windows are epoch-aligned and half-open, ``[start, start + size)``; a window
exists only when it holds at least one row.  Batch forms work on integer
milliseconds (exact, codegen-friendly); the streaming forms in
``tidepool.streaming`` use ``F.window`` on timestamps so that Spark can keep
and evict window state by watermark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import add

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.functions.timecols import floor_to
from tidepool.session import checkpoint_root

# Panes (about 170 bytes each) that are copied to every task at most.
MAX_BROADCAST_PANES = 500_000
# Windows of a row that are compared one by one in compiled code; more would make that code too long.
MAX_COMPILED_WINDOWS = 100


def with_event_time(df: DataFrame, column: str, unit: str = "ms", delay: str | None = None,
                    out: str = "event_time") -> DataFrame:
    """Add ``out``, a TIMESTAMP taken from the epoch number in ``column``.

    ``unit`` is ``s``, ``ms`` or ``us``.  On a stream, ``delay`` sets the
    watermark: windows ending at or before the latest event time seen less
    ``delay`` are closed and later rows for them are dropped.
    """
    convert = {"s": F.timestamp_seconds, "ms": F.timestamp_millis, "us": F.timestamp_micros}[unit]
    stamped = df.withColumn(out, convert(F.col(column)))
    return stamped.withWatermark(out, delay) if delay is not None else stamped


def _check_sliding(size_ms: int, slide_ms: int) -> int:
    if size_ms <= 0 or slide_ms <= 0 or size_ms % slide_ms:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_ms // slide_ms


def sliding_counts(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int,
                   slide_ms: int, out: str = "count",
                   first_open: Column | None = None) -> DataFrame:
    """Rows per key in every sliding window ``[end - size_ms, end)``.

    Each row falls into ``size_ms / slide_ms`` windows.  Rather than copying
    every raw row into all of its windows, rows are first counted per key and
    slide-sized pane (a partial aggregate before the shuffle).  A pane's count
    is added at the first window that holds it and taken off after the last,
    so a running sum over these two steps gives every window's count, and
    windows are only written out once their counts are known.

    ``first_open``, if given, is an integer column: the 1-based index of the
    first of a row's windows (ordered by end) that may still count it; earlier
    windows had closed.  Rows with equal pane and ``first_open`` share a pane
    count, so dropping late rows costs no extra pass.

    Returns ``keys, window_start_ms, window_end_ms, <out>``.
    """
    return window_counts(pane_counts(df, keys, time_ms, slide_ms, first_open), keys, size_ms, slide_ms, out)


def pane_counts(df: DataFrame, keys: Sequence[str], time_ms: str, slide_ms: int,
                first_open: Column | None = None) -> DataFrame:
    """Rows per key, slide-sized pane and first open window: ``keys, _pane, _first, _n``."""
    first = first_open if first_open is not None else F.lit(1)
    return df.groupBy(*keys, floor_to(F.col(time_ms), slide_ms).alias("_pane"), first.alias("_first")).agg(
        F.count(F.lit(1)).alias("_n"))


def window_counts(panes: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int, out: str = "count") -> DataFrame:
    """The sliding windows' counts from :func:`pane_counts`; a pane may come in several rows."""
    return spread_spans(window_spans(panes, keys, size_ms, slide_ms, out), keys, size_ms, slide_ms, out)


def window_spans(panes: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int, out: str = "count") -> DataFrame:
    """Successive windows with the same count in one row, several times fewer rows than windows.

    Returns ``keys, _at, _next, <out>``: the windows end at ``_at`` and every ``slide_ms`` later, before ``_next``.
    """
    k = _check_sliding(size_ms, slide_ms)
    slide = F.lit(slide_ms).cast("long")
    steps = panes.where(F.col("_first") <= F.lit(k)).select(*keys, F.inline(F.array(
        F.struct((F.col("_pane") + slide * F.greatest("_first", F.lit(1))).alias("_at"), F.col("_n").alias("_step")),
        F.struct((F.col("_pane") + slide * (k + 1)).alias("_at"), (-F.col("_n")).alias("_step")))))
    by_end = Window.partitionBy(*keys).orderBy("_at")
    # of several steps at one end, only the last has a later one next to it and the whole sum
    return steps.select(
        *keys, "_at", F.lead("_at").over(by_end).alias("_next"),
        F.sum("_step").over(by_end.rowsBetween(Window.unboundedPreceding, 0)).alias(out),
    ).where((F.col("_next") > F.col("_at")) & (F.col(out) > 0))


def spread_spans(spans: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int, out: str = "count") -> DataFrame:
    """One row per window of :func:`window_spans`: ``keys, window_start_ms, window_end_ms, <out>``."""
    slide = F.lit(slide_ms).cast("long")
    counts = spans.select(*keys, out, F.explode(F.sequence("_at", F.col("_next") - slide, slide)).alias("window_end_ms"))
    return counts.select(
        *keys,
        (F.col("window_end_ms") - F.lit(size_ms)).alias("window_start_ms"),
        "window_end_ms",
        out,
    )


def first_rows(df: DataFrame, order: str, time_ms: str, slide_ms: int) -> DataFrame:
    """The first row and the latest time of every slide-sized pane, found in one pass: ``_pane, _first, _latest``."""
    checkpoint_root(df.sparkSession)
    return df.groupBy(floor_to(F.col(time_ms), slide_ms).alias("_pane")).agg(
        F.min(order).alias("_first"), F.max(time_ms).alias("_latest")).checkpoint(eager=True)


def missed_windows(df: DataFrame, order: str, time_ms: str, size_ms: int, slide_ms: int,
                   before_ms: int | None = None, out: str = "missed", firsts: DataFrame | None = None) -> DataFrame:
    """Add ``out``: how many of a row's sliding windows had closed when it came.

    Time advances with every row, in ``order``, and no delay is allowed: a
    window is closed to a row if any earlier row's time is at or past its end,
    or if ``before_ms``, the latest time seen before these rows, is.  The
    closed ones are always the first of the row's windows.

    Rows are neither sorted nor moved: per slide-sized pane the first row is
    found, and from those few when each window end was first reached.
    ``firsts`` may give :func:`first_rows` of ``df``, if they are known already.
    """
    steps = _check_sliding(size_ms, slide_ms)
    pane = floor_to(F.col(time_ms), slide_ms)
    if firsts is None:
        firsts = first_rows(df, order, time_ms, slide_ms)
    ends = firsts.select("_pane", F.explode(F.sequence(
        F.col("_pane") + slide_ms, F.col("_pane") + slide_ms * steps, F.lit(slide_ms).cast("long"))).alias("_at"))
    every = firsts.select(F.lit(None).cast("long").alias("_pane"), F.col("_pane").alias("_at"), "_first").unionByName(
        ends, allowMissingColumns=True)
    # one row per pane and window end: few, whatever the number of rows
    reached = F.min("_first").over(Window.orderBy(F.col("_at").desc()))
    if before_ms is not None:
        reached = F.when(F.col("_at") <= F.lit(before_ms), F.lit(-(1 << 63))).otherwise(reached)
    panes = every.withColumn("_reached", reached).where("_pane IS NOT NULL").groupBy("_pane").agg(
        F.collect_list("_reached").alias("_reached"))
    panes = panes.checkpoint(eager=True)
    panes = F.broadcast(panes) if panes.count() <= MAX_BROADCAST_PANES else panes
    if steps <= MAX_COMPILED_WINDOWS:
        missed = reduce(add, [F.when(F.get("_reached", F.lit(i)) < F.col(order), 1).otherwise(0) for i in range(steps)])
    else:
        missed = F.size(F.filter("_reached", lambda first: first < F.col(order)))
    return df.withColumn("_pane", pane).join(panes, "_pane").withColumn(out, missed).drop("_pane", "_reached")


def tumbling(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int,
             *aggs: Column) -> DataFrame:
    """Aggregate per key and tumbling window of ``size_ms``.

    Returns ``keys, window_start_ms, window_end_ms`` and the given aggregates.
    Aggregates are built-ins, so Spark combines partially before the shuffle.
    """
    start = floor_to(F.col(time_ms), size_ms).alias("window_start_ms")
    agg = df.groupBy(*keys, start).agg(*aggs)
    names = [c for c in agg.columns if c not in (*keys, "window_start_ms")]
    return agg.select(
        *keys,
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        *names,
    )


def window_sum_with_bounds(df: DataFrame, keys: Sequence[str], time_ms: str,
                           size_ms: int, value: str, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key and tumbling window, with the window's bounds.

    The sum is reduced incrementally (partial sums before the shuffle) and
    the bounds are attached afterwards.  Null values are skipped; a window
    whose values are all null has a null total.
    """
    return tumbling(df, keys, time_ms, size_ms, F.sum(value).cast("long").alias(out))


# ---------------------------------------------------------------------------
# User-supplied window functions.  Values pass through Arrow, not through
# float columns, so integers stay exact beside nulls.
# ---------------------------------------------------------------------------

# Groups a task folds before it hands their partial results on.
MAX_OPEN_GROUPS = 100_000
_BATCH_ROWS = 10_000
_EXACT_INTEGERS = {
    pa.int8(): pd.Int8Dtype(), pa.int16(): pd.Int16Dtype(),
    pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype(),
}


def exact_values(column: pa.Array) -> list:
    """Python values of a column; every NaN is the same object, so that NaN keys are equal."""
    values = column.to_pylist()
    return [math.nan if v != v else v for v in values] if pa.types.is_floating(column.type) else values


def group_keys(batch: pa.RecordBatch, group_cols: Sequence[str]) -> list[tuple]:
    return list(zip(*(exact_values(batch.column(c)) for c in group_cols)))


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def window_aggregate(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int,
                     value: str, zero: Callable[[], object],
                     add: Callable[[object, object], object],
                     merge: Callable[[object, object], object],
                     finish: Callable[[object], object],
                     result_type: T.DataType, out: str = "total",
                     acc_type: T.DataType | None = None) -> DataFrame:
    """Aggregate per key and tumbling window with a mergeable accumulator.

    ``zero()`` makes an empty accumulator, ``add(acc, v)`` folds in one value
    (None for null), ``merge(a, b)`` joins two accumulators and
    ``finish(acc)`` gives the result.  Like any combiner it runs in two
    phases: each input partition folds its own rows (no shuffle of raw rows),
    then the partial accumulators are shuffled together and merged one by
    one.  No task ever holds a whole group, and the result cannot depend on
    how rows were split, provided ``merge`` is associative and commutative.

    Accumulators must fit ``acc_type`` (default: ``result_type``).  A null
    key is a key like any other.  Use :func:`tumbling` where a built-in
    aggregate gives the result.
    """
    group_cols = [*keys, "window_start_ms"]
    group_fields = [*[df.schema[k] for k in keys], T.StructField("window_start_ms", T.LongType())]
    part_schema = T.StructType([*group_fields, T.StructField("_acc", acc_type or result_type)])
    out_schema = T.StructType([*group_fields, T.StructField(out, result_type)])
    part_arrow, out_arrow = to_arrow_schema(part_schema), to_arrow_schema(out_schema)
    staged = df.select(*keys, floor_to(F.col(time_ms), size_ms).alias("window_start_ms"),
                       F.col(value).alias("_value"))

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs: dict = {}
        for batch in batches:
            for group, v in zip(group_keys(batch, group_cols), exact_values(batch.column("_value"))):
                accs[group] = add(accs[group] if group in accs else zero(), v)
            if len(accs) >= MAX_OPEN_GROUPS:
                yield _to_batch([(*g, a) for g, a in accs.items()], part_arrow)
                accs = {}
        if accs:
            yield _to_batch([(*g, a) for g, a in accs.items()], part_arrow)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a group's partial results are adjacent after the sort
        last, acc, rows = None, None, []
        for batch in batches:
            for group, partial in zip(group_keys(batch, group_cols), exact_values(batch.column("_acc"))):
                if group == last:
                    acc = merge(acc, partial)
                    continue
                if last is not None:
                    rows.append((*last, finish(acc)))
                last, acc = group, partial
            if len(rows) >= _BATCH_ROWS:
                yield _to_batch(rows, out_arrow)
                rows = []
        if last is not None:
            yield _to_batch([*rows, (*last, finish(acc))], out_arrow)

    partials = staged.mapInArrow(fold_partition, part_schema)
    shuffled = partials.repartition(*group_cols).sortWithinPartitions(*group_cols)
    return shuffled.mapInArrow(merge_partition, out_schema)


def window_reduce(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int,
                  value: str, fn: Callable[[object, object], object] | Column,
                  result_type: T.DataType = T.LongType(), out: str = "total") -> DataFrame:
    """Reduce each key's values within tumbling windows pairwise with ``fn``.

    Seeded by the first non-null value; nulls are skipped; a window whose
    values are all null gives null.  ``fn`` must be associative and
    commutative, so that rows are reduced before the shuffle.  A reduction
    that Spark has built in is passed as its aggregate, such as
    ``F.sum("amount")``, and runs without Python.
    """
    if isinstance(fn, Column):
        return tumbling(df, keys, time_ms, size_ms, fn.cast(result_type).alias(out)).drop("window_end_ms")

    def merge(a, b):
        if a is None or b is None:
            return b if a is None else a
        return fn(a, b)

    return window_aggregate(
        df, keys, time_ms, size_ms, value,
        zero=lambda: None, add=merge, merge=merge, finish=lambda a: a,
        result_type=result_type, out=out,
    )


def sorted_groups(batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Yield complete groups from Arrow batches sorted by ``group_cols``.

    A group may span batches; its parts are kept and joined once, when the
    next group starts, so memory holds one batch plus one group.
    """
    def joined(parts: list[pd.DataFrame]) -> pd.DataFrame:
        # most groups lie in one batch, and joining a single part takes several times longer
        return parts[0].reset_index(drop=True) if len(parts) == 1 else pd.concat(parts, ignore_index=True)

    parts, last = [], None
    for batch in batches:
        keys = group_keys(batch, group_cols)
        frame = batch.to_pandas(types_mapper=_EXACT_INTEGERS.get)
        start = 0
        for at, key in enumerate(keys):
            if key != last:
                if at > start:
                    parts.append(frame.iloc[start:at])
                if parts:
                    yield joined(parts)
                parts, start, last = [], at, key
        if start < len(keys):
            parts.append(frame.iloc[start:])
    if parts:
        yield joined(parts)


def window_process(df: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int,
                   fn: Callable[[pd.DataFrame], pd.DataFrame | list[tuple]],
                   schema: T.StructType) -> DataFrame:
    """Hand all rows of one key and tumbling window to ``fn`` at once.

    ``fn`` receives a pandas frame with the input columns plus
    ``window_start_ms`` and ``window_end_ms`` and returns rows of ``schema``,
    as a frame or as a list of tuples; for few rows a list is much cheaper.
    Integer columns have pandas' nullable types.  This holds one (key,
    window) group in a task's memory; when the function can be written as a
    mergeable accumulator, prefer :func:`window_aggregate`.
    """
    start = floor_to(F.col(time_ms), size_ms)
    staged = df.withColumn("window_start_ms", start).withColumn(
        "window_end_ms", start + F.lit(size_ms)
    )
    group_cols = [*keys, "window_start_ms"]
    arrow = to_arrow_schema(schema)

    def run_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames, rows = [], []
        for group in sorted_groups(batches, group_cols):
            found = fn(group)
            if isinstance(found, pd.DataFrame):
                frames.append(found)
            else:
                rows.extend(found)
            if len(frames) >= 1000:
                yield pa.RecordBatch.from_pandas(pd.concat(frames, ignore_index=True), schema=arrow, preserve_index=False)
                frames = []
            if len(rows) >= 1000:
                yield _to_batch(rows, arrow)
                rows = []
        if frames:
            yield pa.RecordBatch.from_pandas(pd.concat(frames, ignore_index=True), schema=arrow, preserve_index=False)
        if rows:
            yield _to_batch(rows, arrow)

    shuffled = staged.repartition(*group_cols).sortWithinPartitions(*group_cols)
    return shuffled.mapInArrow(run_partition, schema)

"""Running aggregates emitted once per input row, and their final forms.

A stream processor that folds each key's records emits the key's updated
value after every record.  On a table that needs an explicit arrival
``order``; these functions take it as a list of columns that is a total order
within a key.  All of them split a hot key's rows into order ranges
(:mod:`tidepool.operators.scans`), so no task holds one key's whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.operators.scans import BUCKET, Buckets, carried_rows, keyed_running
from tidepool.operators.windows import exact_values, group_keys

_BUILT_IN_FOLDS = {"sum": F.sum, "min": F.min, "max": F.max}


def running_sum(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[Column],
                buckets: Buckets, out: str = "total") -> DataFrame:
    """Per key, the sum of ``value`` so far, one result per input row.

    Null values add nothing; the result is null while the key has seen no
    non-null value.
    """
    return keyed_running(df, keys, order, F.col(value), out, buckets)


def running_reduce(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[Column],
                   buckets: Buckets, how: str | Callable[[object, object], object] = "sum",
                   out: str = "total") -> DataFrame:
    """Per key, each step of a pairwise fold of ``value`` seeded by the first row.

    ``how`` is ``sum``, ``max`` or ``min``, which run as built-in aggregates,
    or an associative Python function ``(so far, next)`` whose results have
    the type of ``value``.  Both run split by order range.  Null values are
    skipped and re-emit the current value (null before any non-null value).
    """
    if callable(how):
        return _running_fold(df, list(keys), value, order, buckets, how, out)
    if how not in _BUILT_IN_FOLDS:
        raise ValueError(f"unsupported fold: {how}")
    return keyed_running(df, keys, order, F.col(value), out, buckets, _BUILT_IN_FOLDS[how])


def _running_fold(df: DataFrame, keys: list[str], value: str, order: Sequence[Column],
                  buckets: Buckets, fn: Callable[[object, object], object], out: str) -> DataFrame:
    groups = [*keys, BUCKET]
    rows = df.withColumns({BUCKET: buckets.expr(), out: F.col(value), "_carried": F.lit(False)})
    if buckets.count > 1:
        parts = _fold_sorted(rows, groups, order, fn, out, last_only=True).select(*groups, out)
        so_far = _fold_sorted(parts, keys, [F.col(BUCKET)], fn, out)
        earlier = F.lag(out).over(Window.partitionBy(*keys).orderBy(BUCKET))
        rows = rows.unionByName(carried_rows(so_far, earlier, out), allowMissingColumns=True)
    folded = _fold_sorted(rows, groups, [F.col("_carried").desc(), *order], fn, out)
    return folded.where(~F.col("_carried")).drop(BUCKET, "_carried")


def _fold_sorted(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                 fn: Callable[[object, object], object], column: str, last_only: bool = False) -> DataFrame:
    """Replace ``column`` by its fold so far within each group; ``last_only`` keeps each group's last row."""
    schema = df.schema
    kind = to_arrow_schema(schema).field(column).type

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, acc, held = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            found, ends = [], []
            for at, (key, v) in enumerate(zip(group_keys(batch, groups), exact_values(batch.column(column)))):
                if key != group:
                    if at:
                        ends.append(at - 1)
                    elif held is not None:
                        yield held
                    group, acc = key, None
                if v is not None:
                    acc = v if acc is None else fn(acc, v)
                found.append(acc)
            batch = batch.set_column(batch.schema.get_field_index(column), column, pa.array(found, kind))
            if last_only:
                held = batch.slice(batch.num_rows - 1)
                batch = batch.take(pa.array(ends, pa.int64()))
            yield batch
        if held is not None:
            yield held

    return df.repartition(*groups).sortWithinPartitions(*groups, *order).mapInArrow(fold, schema)


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  buckets: Buckets, out: str = "n") -> DataFrame:
    """Per key, the number of records so far: 1, 2, 3, ... per input row."""
    return keyed_running(df, keys, order, F.lit(1), out, buckets)


def final_totals(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Final-emission form: per key the row count and the sum of non-null values.

    A plain aggregate, combined partially before the shuffle, so a hot key
    costs one partial row per input partition.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value).cast("long").alias("total")
    )


def expiring_count(df: DataFrame, keys: Sequence[str], time_ms: str, order: Sequence[Column],
                   ttl_ms: int, buckets: Buckets, out: str = "n") -> DataFrame:
    """Per-key running count whose state expires ``ttl_ms`` after the last write.

    Every record writes (and so renews) the key's state.  A record arriving
    ``ttl_ms`` or more after the key's previous record finds the state expired
    and starts again at 1; otherwise it adds 1.  ``time_ms`` must not
    decrease along ``order`` within a key, and keys must not be null.

    Split by order range: inside a (key, range) the resets come from the gap
    to the previous row; a range's first row compares with the key's last time
    in earlier ranges, and a range without a reset continues the run carried
    in from before.  The carry is found on a per-(key, range) summary.
    """
    keys = list(keys)
    b = df.withColumn(BUCKET, buckets.expr())
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    prev_t = F.lag(time_ms).over(w)
    rn = F.row_number().over(w)
    local = (
        b.withColumn("_rn", rn)
        .withColumn("_inner_reset", F.when(
            prev_t.isNotNull() & ((F.col(time_ms) - prev_t) >= F.lit(ttl_ms)), F.col("_rn")))
        .withColumn("_last_inner", F.max("_inner_reset").over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    if buckets.count <= 1:
        n = F.when(F.col("_last_inner").isNull(), F.col("_rn")).otherwise(
            F.col("_rn") - F.col("_last_inner") + F.lit(1))
        return local.withColumn(out, n.cast("long")).drop(
            BUCKET, "_rn", "_inner_reset", "_last_inner")

    summary = local.groupBy(*keys, BUCKET).agg(
        F.min(time_ms).alias("_first_t"),
        F.max(time_ms).alias("_last_t"),
        F.count(F.lit(1)).alias("_cnt"),
        F.max("_inner_reset").alias("_inner"),
    )
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    upto = wk.rowsBetween(Window.unboundedPreceding, 0)
    s = (
        summary.withColumn("_prev_last", F.lag("_last_t").over(wk))
        .withColumn("_edge_reset", F.col("_prev_last").isNull()
                    | ((F.col("_first_t") - F.col("_prev_last")) >= F.lit(ttl_ms)))
        # run length at the end of this range, counted from its last reset
        .withColumn("_tail", F.when(F.col("_inner").isNotNull(),
                                    F.col("_cnt") - F.col("_inner") + F.lit(1)).otherwise(F.col("_cnt")))
        .withColumn("_cum", F.sum("_cnt").over(upto))
        .withColumn("_reset_mark", F.when(
            F.col("_edge_reset") | F.col("_inner").isNotNull(),
            F.struct(F.col("_tail").alias("tail"), F.col("_cum").alias("cum"))))
        .withColumn("_last_mark", F.last("_reset_mark", ignorenulls=True).over(upto))
        # run length carried out of this range: the tail of the latest range
        # with a reset plus every row of the ranges after it
        .withColumn("_run_end", F.col("_last_mark.tail") + F.col("_cum") - F.col("_last_mark.cum"))
        .withColumn("_carry", F.when(F.col("_edge_reset"), F.lit(0)).otherwise(
            F.lag("_run_end").over(wk)))
        .select(*keys, BUCKET, "_carry")
    )
    joined = local.join(s, [*keys, BUCKET], "left")
    n = F.when(F.col("_last_inner").isNull(), F.col("_carry") + F.col("_rn")).otherwise(
        F.col("_rn") - F.col("_last_inner") + F.lit(1))
    return joined.withColumn(out, n.cast("long")).drop(
        BUCKET, "_rn", "_inner_reset", "_last_inner", "_carry")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """Last write wins: per key, the ``values`` of the row latest in ``order``.

    Keys are never deleted.  One aggregate with partial ``max_by`` before the
    shuffle, so a key written very often costs one partial row per task.
    Returns ``keys``, ``values`` and ``order``.
    """
    winner = F.max_by(F.struct(*values, *order), F.struct(*order))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in [*values, *order]])

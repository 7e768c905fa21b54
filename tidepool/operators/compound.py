"""Running folds of compound values, such as (purchase seen, views since).

The caller's function merges whole columns at once: it gets the values of
earlier and of later stretches of records as arrays and returns the merged
ones.  Within a batch a fold is a scan by doubling, so the function runs about
log2(rows) times a batch, never once per record.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tidepool.operators.scans import BUCKET, Buckets

Values = dict[str, np.ndarray]
Merge = Callable[[Values, Values], Values]


def running_merge(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column],
                  buckets: Buckets, merge: Merge) -> DataFrame:
    """Replace ``values`` by their fold over the key's records up to this one.

    The columns ``values`` hold each record's own value (numbers or booleans,
    never null); a key's first record gives its own value back.
    ``merge(earlier, later)`` must be associative, row by row; it need not be
    commutative.  ``order`` must be a total order within a key and ascend with
    the range column.  A null key is a key like any other.  The result doesn't
    depend on the number of ranges, and no task holds more than one range of a
    key's records.
    """
    keys, values = list(keys), list(values)
    groups = [*keys, BUCKET]
    rows = df.withColumns({BUCKET: buckets.expr(), "_carried": F.lit(False)})
    if buckets.count > 1:
        parts = _merge_sorted(rows, groups, order, values, merge, last_only=True).select(*groups, *values)
        so_far = _merge_sorted(parts, keys, [F.col(BUCKET)], values, merge)
        earlier = F.lag(F.struct(*values)).over(Window.partitionBy(*keys).orderBy(BUCKET))
        carried = so_far.select(*groups, earlier.alias("_earlier")).where("_earlier IS NOT NULL")
        rows = rows.unionByName(carried.select(*groups, "_earlier.*", F.lit(True).alias("_carried")), allowMissingColumns=True)
    merged = _merge_sorted(rows, groups, [F.col("_carried").desc(), *order], values, merge)
    return merged.where(~F.col("_carried")).drop(BUCKET, "_carried")


def _merge_sorted(df: DataFrame, groups: Sequence[str], order: Sequence[Column], values: Sequence[str],
                  merge: Merge, last_only: bool = False) -> DataFrame:
    """Fold ``values`` within each group; ``last_only`` keeps each group's last row."""
    schema = df.schema
    arrow = to_arrow_schema(schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before the batch, with its fold so far
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if last is None else pa.Table.from_batches([last, batch.cast(last.schema)]).combine_chunks().to_batches()[0]
            begins = _group_begins(rows, groups)
            folded = scan({name: _array(rows, name) for name in values}, begins, merge)
            for name in values:
                at = rows.schema.get_field_index(name)
                rows = rows.set_column(at, rows.schema.field(at), pa.array(folded[name], arrow.field(name).type))
            if last_only:
                yield rows.take(pa.array(np.flatnonzero(begins[1:])))
            else:
                yield rows if last is None else rows.slice(1)
            last = rows.slice(rows.num_rows - 1)
        if last_only and last is not None:
            yield last

    return df.repartition(*groups).sortWithinPartitions(*groups, *order).mapInArrow(fold, schema)


def _array(rows: pa.RecordBatch, name: str) -> np.ndarray:
    if rows.column(name).null_count:
        raise ValueError(f"null in {name}: values to merge must not be null")
    return rows.column(name).to_numpy(zero_copy_only=False)


def _group_begins(rows: pa.RecordBatch, groups: Sequence[str]) -> np.ndarray:
    """Whether each row has another key than the row before; nulls are equal, and so are NaNs."""
    begins = np.ones(rows.num_rows, dtype=bool)
    begins[1:] = False
    for name in groups:
        before, here = rows.column(name).slice(0, rows.num_rows - 1), rows.column(name).slice(1)
        differ = pc.or_(pc.fill_null(pc.not_equal(before, here), False), pc.xor(pc.is_null(before), pc.is_null(here)))
        if pa.types.is_floating(here.type):
            same = pc.fill_null(pc.and_(pc.is_nan(before), pc.is_nan(here)), False)
            differ = pc.and_not(differ, same)
        begins[1:] |= differ.to_numpy(zero_copy_only=False)
    return begins


def scan(values: Values, begins: np.ndarray, merge: Merge) -> Values:
    """Fold of each row's group up to the row; ``begins`` marks the first row of every group."""
    values = {name: column.copy() for name, column in values.items()}
    place = np.arange(len(begins))
    place -= np.maximum.accumulate(np.where(begins, place, 0))
    step = 1
    # before each round a row holds the fold of the `step` rows that end with it
    while len(rows := np.flatnonzero(place >= step)):
        merged = merge({name: column[rows - step] for name, column in values.items()},
                       {name: column[rows] for name, column in values.items()})
        for name, column in values.items():
            column[rows] = merged[name]
        step *= 2
    return values

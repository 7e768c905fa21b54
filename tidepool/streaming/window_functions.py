"""Callers' own functions over keyed tumbling windows of a stream.

Three kinds of functions can be given, by result name:

- :class:`Reduce` joins a window's values pairwise;
- :class:`Aggregate` folds them into an accumulator and finishes it;
- :class:`Process` sees all values of the window at once.

A window's accumulators are one small value in Spark's state store. Only if a
:class:`Process` function is there to see them, the window's values are kept
instead, by Spark's own aggregation, and every function runs over them: many
windows then pass to Python at once, without a call to the store for each. Each (key, window) pair is a state key of its own, so that a frequent key
spreads over as many tasks as it has windows. Results are sent after every
micro-batch that touched the window; no row is too late, so the state of old
windows stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tidepool.functions.timecols import floor_to
from tidepool.streaming.runner import batch_writer


@dataclass(frozen=True)
class Aggregate:
    """``zero()`` makes an accumulator (a tuple of ``state``), ``add`` folds in a value (None for null)."""

    zero: Callable[[], tuple]
    add: Callable[[tuple, object], tuple]
    finish: Callable[[tuple], object]
    state: T.StructType
    result: T.DataType


def Reduce(fn: Callable[[object, object], object], result: T.DataType) -> Aggregate:
    """Join the non-null values pairwise with ``fn``, seeded by the first; null if there is none."""

    def add(acc: tuple, value: object) -> tuple:
        if value is None:
            return acc
        return (value if acc[0] is None else fn(acc[0], value),)

    return Aggregate(lambda: (None,), add, lambda acc: acc[0], T.StructType([T.StructField("value", result)]), result)


@dataclass(frozen=True)
class Process:
    """``fn`` gets the list of all values of the window, None for null, in order of arrival time."""

    fn: Callable[[list], object]
    result: T.DataType


class _FoldProcessor(StatefulProcessor):
    def __init__(self, folds: Mapping[str, Aggregate], columns: Sequence[str]):
        self.folds = dict(folds)
        self.columns = list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = [T.StructField("rows", T.LongType())]
        fields += [T.StructField(f"{name}_{part.name}", part.dataType) for name, f in self.folds.items() for part in f.state]
        self.accs = handle.getValueState("accumulators", T.StructType(fields))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        seen, *saved = self.accs.get() if self.accs.exists() else (0,)
        accs = {}
        for name, fold in self.folds.items():
            size = len(fold.state)
            accs[name], saved = (tuple(saved[:size]), saved[size:]) if seen else (fold.zero(), saved)
        for row in rows:
            seen += 1
            for name, fold in self.folds.items():
                accs[name] = fold.add(accs[name], row["_value"])
        self.accs.update((seen, *(part for acc in accs.values() for part in acc)))
        found = {name: fold.finish(accs[name]) for name, fold in self.folds.items()}
        found |= dict(zip(self.columns, (*key, seen)))
        yield Row(**{name: found[name] for name in self.columns})

    def close(self) -> None:
        pass


def _over_values(functions: Mapping[str, Aggregate | Process], group: Sequence[str], schema: pa.Schema):
    """Runs every function over the kept ``_rows`` (time and value) of each window."""

    def result(f: Aggregate | Process, values: list) -> object:
        return f.fn(values) if isinstance(f, Process) else f.finish(reduce(f.add, values, f.zero()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.column("_rows")
            sizes = pc.list_value_length(kept).cast(pa.int64())
            times, values = (column.to_pylist() for column in kept.flatten().flatten())
            found: dict[str, list] = {name: [] for name in functions}
            start = 0
            for size in sizes.to_pylist():
                places = sorted(range(start, start + size), key=times.__getitem__)
                for name, f in functions.items():
                    found[name].append(result(f, [values[at] for at in places]))
                start += size
            columns = [*(batch.column(name) for name in group), sizes]
            columns += [pa.array(found[name], schema.field(name).type) for name in functions]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return run


def window_functions(stream: DataFrame, keys: Sequence[str], time_ms: str, size_ms: int, value: str,
                     functions: Mapping[str, Aggregate | Process]) -> DataFrame:
    """Rows ``keys, window_start_ms, rows`` and a column per function, for each window that a micro-batch touched."""
    staged = stream.select(
        *keys, floor_to(F.col(time_ms), size_ms).alias("window_start_ms"),
        F.col(time_ms).alias("_time"), F.col(value).alias("_value"))
    group = [*keys, "window_start_ms"]
    schema = T.StructType([
        *(staged.schema[name] for name in group), T.StructField("rows", T.LongType()),
        *(T.StructField(name, f.result) for name, f in functions.items())])
    if any(isinstance(f, Process) for f in functions.values()):
        kept = staged.groupBy(*group).agg(F.collect_list(F.struct("_time", "_value")).alias("_rows"))
        return kept.mapInArrow(_over_values(functions, group, to_arrow_schema(schema)), schema)
    return staged.groupBy(*group).transformWithState(
        statefulProcessor=_FoldProcessor(functions, schema.names),
        outputStructType=schema, outputMode="Update", timeMode="None")


def window_functions_writer(stream: DataFrame, sink: str, checkpoint: str, keys: Sequence[str], time_ms: str,
                            size_ms: int, value: str, functions: Mapping[str, Aggregate | Process]) -> DataStreamWriter:
    """Write the touched windows of every micro-batch under ``batch_id=<id>``, replaced when it is replayed."""
    results = window_functions(stream, keys, time_ms, size_ms, value, functions)
    return results.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_writer(sink))


def read_windows(spark: SparkSession, sink: str, keys: Sequence[str], size_ms: int) -> DataFrame:
    """Every window as it stands after the last micro-batch."""
    log = spark.read.parquet(sink)
    group = [*keys, "window_start_ms"]
    results = [name for name in log.columns if name not in (*group, "batch_id")]
    latest = log.groupBy(*group).agg(F.max_by(F.struct(*results), "batch_id").alias("last"))
    return latest.select(*group, (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "last.*")

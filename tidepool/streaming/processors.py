"""Stateful processors for per-record running state on streams.

Each processor keeps one small state value per key in Spark's checkpointed
state store; the counting ones emit one result per input row.  Within a micro-batch a
key's rows may arrive in several pandas chunks and in any order, so every
processor first sorts all of the key's rows of the batch by the arrival
order it is given.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import (
    StatefulProcessor,
    StatefulProcessorHandle,
)
from pyspark.sql.types import LongType, StructField, StructType


def _batch_rows(rows: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    frames = list(rows)
    pdf = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
    return pdf.sort_values(list(order), kind="stable").reset_index(drop=True)


class RunningCountProcessor(StatefulProcessor):
    """Per key, the number of rows so far; adds column ``n`` to every row.

    State ``state_name`` holds ``(n, last_<order[0]>)`` so that outside
    readers can see each key's count and where it was last updated.
    """

    def __init__(self, order: Sequence[str], out_columns: Sequence[str],
                 state_name: str = "running_count"):
        self.order = list(order)
        self.out_columns = list(out_columns)
        self.state_name = state_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([StructField("n", LongType()), StructField("last", LongType())])
        self.state = handle.getValueState(self.state_name, schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch_rows(rows, self.order)
        before = self.state.get()[0] if self.state.exists() else 0
        pdf["n"] = np.arange(before + 1, before + len(pdf) + 1, dtype=np.int64)
        self.state.update((int(before + len(pdf)), int(pdf[self.order[0]].iloc[-1])))
        yield pdf[self.out_columns]

    def close(self) -> None:
        pass


class RunningSumProcessor(StatefulProcessor):
    """Per key, the sum of ``value`` so far; adds column ``total`` to every row.

    Null values add nothing; ``total`` stays null until the key's first
    non-null value.  State holds the sum.  ``value`` comes as text, since
    pandas would turn integers beside nulls into floats and lose digits.
    """

    def __init__(self, value: str, order: Sequence[str], out_columns: Sequence[str]):
        self.value = value
        self.order = list(order)
        self.out_columns = list(out_columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([StructField("total", LongType())])
        self.state = handle.getValueState("running_sum", schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        exact = (pdf.assign(**{self.value: pd.array([None if pd.isna(v) else int(v) for v in pdf[self.value]], "Int64")})
                 for pdf in rows)
        pdf = _batch_rows(exact, self.order)
        known = pdf[self.value].notna()
        sums = pdf[self.value].fillna(0).cumsum()
        if self.state.exists():
            sums += self.state.get()[0]
        else:
            sums = sums.where(known.cummax())
        if pd.notna(sums.iloc[-1]):
            self.state.update((int(sums.iloc[-1]),))
        pdf["total"] = sums
        yield pdf[self.out_columns]

    def close(self) -> None:
        pass


class ExpiringCountProcessor(StatefulProcessor):
    """Per key, a running count that restarts at 1 after ``ttl_ms`` idle.

    State holds ``(n, last_time)``; a row whose time is ``ttl_ms`` or more
    after ``last_time`` starts again at 1.  Every row writes the state, which
    renews it.  An event-time timer at ``last_time + ttl_ms`` clears state
    that has expired, so idle keys do not stay in the store.
    """

    def __init__(self, time_col: str, order: Sequence[str], ttl_ms: int,
                 out_columns: Sequence[str]):
        self.time_col = time_col
        self.order = list(order)
        self.ttl_ms = ttl_ms
        self.out_columns = list(out_columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([StructField("n", LongType()), StructField("last", LongType())])
        self.handle = handle
        self.state = handle.getValueState("expiring_count", schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch_rows(rows, self.order)
        times = pdf[self.time_col].to_numpy(dtype=np.int64)
        n, last = self.state.get() if self.state.exists() else (0, None)
        out = np.empty(len(pdf), dtype=np.int64)
        for i, t in enumerate(times):
            n = n + 1 if last is not None and t - last < self.ttl_ms else 1
            last = int(t)
            out[i] = n
        for old in self.handle.listTimers():
            self.handle.deleteTimer(old)
        self.state.update((int(n), int(last)))
        self.handle.registerTimer(int(last) + self.ttl_ms)
        pdf["n"] = out
        yield pdf[self.out_columns]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.state.clear()
        return iter([])

    def close(self) -> None:
        pass


class WallClockExpiringCountProcessor(StatefulProcessor):
    """Per key, a running count whose state lives ``ttl_ms`` on the engine clock.

    Uses the state store's own time-to-live, renewed by every write; the
    clock is the processing time of the micro-batch, not a column.
    """

    def __init__(self, order: Sequence[str], ttl_ms: int, out_columns: Sequence[str]):
        self.order = list(order)
        self.ttl_ms = ttl_ms
        self.out_columns = list(out_columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = StructType([StructField("n", LongType())])
        self.state = handle.getValueState("expiring_count", schema, self.ttl_ms)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch_rows(rows, self.order)
        before = self.state.get()[0] if self.state.exists() else 0
        pdf["n"] = np.arange(before + 1, before + len(pdf) + 1, dtype=np.int64)
        self.state.update((int(before + len(pdf)),))
        yield pdf[self.out_columns]

    def close(self) -> None:
        pass


class LatestValueProcessor(StatefulProcessor):
    """Per key, the value of the latest write by ``order``; keys never deleted.

    State ``state_name`` holds the winning row's ``values`` and ``order``
    columns.  A batch's rows are compared with the stored winner, so writes
    may arrive in any order across batches.  Emits the key's winner after
    every batch that wrote it.
    """

    def __init__(self, key: str, order: Sequence[str], values: Sequence[str], schema: StructType,
                 state_name: str):
        self.key = key
        self.order = list(order)
        self.values = list(values)
        self.schema = schema
        self.state_name = state_name

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = [f for f in self.schema.fields if f.name in (*self.values, *self.order)]
        self.state = handle.getValueState(self.state_name, StructType(fields))
        self.names = [f.name for f in fields]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch_rows(rows, self.order)
        last = pdf.iloc[-1]
        candidate = tuple(last[c].item() if hasattr(last[c], "item") else last[c] for c in self.names)
        if self.state.exists():
            stored = self.state.get()
            pick = [self.names.index(c) for c in self.order]
            if tuple(stored[i] for i in pick) > tuple(candidate[i] for i in pick):
                candidate = tuple(stored)
        self.state.update(candidate)
        row = {self.key: [key[0]]}
        row.update({c: [v] for c, v in zip(self.names, candidate)})
        yield pd.DataFrame(row)[[f.name for f in self.schema.fields]]

    def close(self) -> None:
        pass

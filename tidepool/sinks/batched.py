"""Grouped delivery of records to an external writer.

Each task hands its records to a writer in groups of at most ``size``: all
groups but the last are full, and the short last group is delivered at the
end of the micro-batch instead of being held back, so no buffer has to
survive a restart.  Delivery is at least once: a replayed micro-batch
delivers the same groups again under the same ``group_id``
(``<batch>-<partition>-<chunk>``, stable because the partitioning and the
sort inside each partition are deterministic), so the writer can drop
repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class GroupWriter:
    """Receives the groups of one task: ``write`` once per group, then ``close``."""

    def write(self, group_id: str, records: pd.DataFrame) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class _CallableWriter(GroupWriter):
    def __init__(self, fn: Callable[[str, pd.DataFrame], None]):
        self.fn = fn

    def write(self, group_id: str, records: pd.DataFrame) -> None:
        self.fn(group_id, records)


# A writer factory opens one writer per (batch, task).
WriterFactory = Callable[[int, int], GroupWriter]

ACK_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("records", T.LongType()),
])


def per_group(fn: Callable[[str, pd.DataFrame], None]) -> WriterFactory:
    """A factory for a plain function called once per group."""
    return lambda batch_id, partition: _CallableWriter(fn)


def _dealt(df: DataFrame, size: int, order: Sequence[str], partition_by: Sequence[str]) -> DataFrame:
    """The records as tasks cut them into groups: each task's rows in order."""
    if size < 1:
        raise ValueError("group size must be at least 1")
    return (df.repartition(*partition_by) if partition_by else df).sortWithinPartitions(*order)


def deliver_in_groups(df: DataFrame, batch_id: int, size: int, writer: WriterFactory,
                      order: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Deliver ``df`` in groups of ``size``; returns one acknowledgement row per group.

    ``order`` must be a unique order of the records; ``partition_by``, if
    given, routes all records of a key to one task first.  The returned
    DataFrame is lazy: an action on it (for example writing the
    acknowledgements) performs the delivery.
    """
    staged = _dealt(df, size, order, partition_by)

    def deliver(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        sink = writer(batch_id, part)
        chunk = 0
        carry = None
        acks = []
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            full = len(pdf) - len(pdf) % size
            for start in range(0, full, size):
                gid = f"{batch_id}-{part}-{chunk}"
                sink.write(gid, pdf.iloc[start:start + size].reset_index(drop=True))
                acks.append((gid, size))
                chunk += 1
            carry = pdf.iloc[full:].reset_index(drop=True)
        if carry is not None and len(carry):
            gid = f"{batch_id}-{part}-{chunk}"
            sink.write(gid, carry)
            acks.append((gid, len(carry)))
        sink.close()
        yield pd.DataFrame(acks, columns=["group_id", "records"])

    return staged.mapInPandas(deliver, ACK_SCHEMA)


def store_in_groups(df: DataFrame, batch_id: int, size: int, folder: str,
                    order: Sequence[str], partition_by: Sequence[str] = ()) -> None:
    """Store ``df`` in ``folder``, every record with the ``group_id`` it would be delivered in.

    Spark writes the records and commits each task's files as a whole, so a
    failed task leaves no half group, and any storage that Spark can write
    serves.  A replayed batch replaces what it stored before.
    """
    place = F.monotonically_increasing_id()  # the task above the low 33 bits, the row in it below
    rows = _dealt(df, size, order, partition_by).withColumn("_place", place)
    group = F.concat_ws("-", F.lit(batch_id), F.shiftright("_place", 33),
                        F.floor(F.col("_place").bitwiseAND((1 << 33) - 1) / size))
    rows.withColumn("group_id", group).drop("_place").write.mode("overwrite").parquet(
        f"{folder.rstrip('/')}/batch_id={batch_id}")

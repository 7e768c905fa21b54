"""Running streaming queries to completion and idempotent batch sinks."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (needed by the stateful processors)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def run_available(writer: DataStreamWriter, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop.  A later run with the same checkpoint resumes
    after the last committed batch."""
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if timeout_s and not finished:
        query.stop()
        raise TimeoutError(f"streaming query did not finish within {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
    return query


def batch_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=<id>``.

    A replayed batch overwrites its own folder, so delivery is idempotent
    even though ``foreachBatch`` runs at least once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def read_saved(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was saved there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def run_until_rows(writer: DataStreamWriter, input_rows: int, interval: str = "500 milliseconds",
                   timeout_s: float | None = None) -> StreamingQuery:
    """Run on a processing-time trigger until ``input_rows`` rows have been
    read, then stop.  For queries whose clock is the engine's own (timers or
    time-to-live on processing time): they keep running batches to expire
    state, so they never end by themselves."""
    import time

    query = writer.trigger(processingTime=interval).start()
    deadline = time.monotonic() + timeout_s if timeout_s else float("inf")
    # recent progress keeps only the last batches; tally rows by batch id
    rows_by_batch: dict[int, int] = {}
    while time.monotonic() < deadline and query.exception() is None:
        for p in query.recentProgress:
            rows_by_batch[p["batchId"]] = p["numInputRows"]
        if sum(rows_by_batch.values()) >= input_rows:
            break
        time.sleep(0.2)
    error = query.exception()
    query.stop()
    if error is not None:
        raise RuntimeError(str(error))
    if time.monotonic() >= deadline:
        raise TimeoutError(f"streaming query did not read {input_rows} rows within {timeout_s} s")
    return query

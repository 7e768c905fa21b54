"""Reading a running job's keyed state from outside the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_state(spark: SparkSession, checkpoint: str, state_var: str | None = None,
               operator_id: int = 0) -> DataFrame:
    """The keyed state of a streaming query as of its last committed batch.

    Columns ``key`` and ``value`` are structs in the schema the job stored,
    read from the checkpoint, so the job need not stop or serve requests.
    ``state_var`` names a variable of a stateful processor; leave it out for
    the state of a streaming aggregation.
    """
    reader = spark.read.format("statestore").option("operatorId", operator_id)
    if state_var:
        reader = reader.option("stateVarName", state_var)
    return reader.load(checkpoint)


def state_lookup(spark: SparkSession, checkpoint: str, keys: DataFrame,
                 state_var: str | None = None) -> DataFrame:
    """Current state for each requested key: requests left-joined to the state.

    ``keys`` holds the key columns under the names the job stored them;
    keys without state get nulls.
    """
    state = read_state(spark, checkpoint, state_var).select("key.*", "value")
    names = [c for c in keys.columns if c in state.columns]
    return keys.join(state, names, "left")

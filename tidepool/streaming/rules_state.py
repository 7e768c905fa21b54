"""The current rule table kept as named state of a stream job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.operators.rules import parse_rules
from tidepool.streaming.processors import LatestValueProcessor
from tidepool.streaming.state import read_state

RULE_STATE = "rules"
RULE_SCHEMA = T.StructType([
    T.StructField("rule_key", T.StringType()),
    T.StructField("factor", T.DoubleType()),
    T.StructField("version_ms", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
])


def rule_table_updates(rule_lines: DataFrame) -> DataFrame:
    """Stream of rule-table updates from a stream of rule-file lines.

    Each rule key's last write (by ``version_ms, line_no``) is kept in state
    named ``rules``; keys are never deleted.  Emits a key's current rule
    after every micro-batch that wrote it.
    """
    rules = parse_rules(rule_lines).select("rule_key", "factor", "version_ms", "line_no")
    proc = LatestValueProcessor("rule_key", ["version_ms", "line_no"], ["factor"], RULE_SCHEMA, RULE_STATE)
    return rules.groupBy("rule_key").transformWithStateInPandas(
        statefulProcessor=proc, outputStructType=RULE_SCHEMA, outputMode="Append", timeMode="None")


def read_rule_table(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The published rule table, read from the job's checkpoint."""
    state = read_state(spark, checkpoint, RULE_STATE)
    return state.select("key.rule_key", "value.factor", "value.version_ms", "value.line_no")

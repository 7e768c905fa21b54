"""Jobs over message-topic records: decode, filter, tokenize, count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.running import running_count, running_reduce
from tidepool.operators.scans import DEFAULT_ROWS_PER_BUCKET, plan_buckets
from tidepool.operators.transforms import filter_non_empty, keyed_increment, tokenize
from tidepool.sources.topic import decode_messages, topic_table

TOPIC = "test"


def arrival() -> list:
    return [F.col("timestamp"), F.col("partition"), F.col("offset"), F.col("pos")]


def topic_read(spark: SparkSession, folder: str) -> DataFrame:
    """Topic ``test`` as text messages, each record once; bad UTF-8 flagged."""
    return decode_messages(topic_table(spark, folder), TOPIC).select(
        "partition", "offset", "timestamp", "key_text", "text", "bad_utf8")


def non_empty_messages(spark: SparkSession, folder: str) -> DataFrame:
    msgs = decode_messages(topic_table(spark, folder), TOPIC)
    return filter_non_empty(msgs, "text")


def topic_non_empty_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that are neither null nor empty; blank-only ones stay."""
    return non_empty_messages(spark, folder).select("partition", "offset", "text")


def message_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each kept message, with the message's timestamp."""
    return tokenize(non_empty_messages(spark, folder), "text",
                    keep=["timestamp", "partition", "offset"])


def _ordered(toks: DataFrame) -> DataFrame:
    # Integer arrival time for cutting the arrival order into ranges.
    return toks.withColumn("_ts_us", F.unix_micros("timestamp"))


def topic_word_running_totals(spark: SparkSession, folder: str,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running per-word totals, one per token, in record arrival order."""
    toks = _ordered(message_tokens(spark, folder))
    buckets = plan_buckets(toks, "_ts_us", rows_per_bucket)
    return running_count(toks, ["word"], arrival(), buckets, "total").select(
        "partition", "offset", "pos", "word", "total")


def topic_word_running_reduce(spark: SparkSession, folder: str,
                              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The keyed reduce over ``(word, 1)`` pairs, each step emitted."""
    toks = _ordered(message_tokens(spark, folder)).withColumn("one", F.lit(1).cast("long"))
    buckets = plan_buckets(toks, "_ts_us", rows_per_bucket)
    return running_reduce(toks, ["word"], "one", arrival(), buckets, "sum", "total").select(
        "partition", "offset", "pos", "word", "total")


def topic_keyed_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Each ``(word, 1)`` pair passed through a stateless +1: always ``(word, 2)``."""
    pairs = message_tokens(spark, folder).withColumn("n", F.lit(1).cast("long"))
    return keyed_increment(pairs, "n").select("partition", "offset", "pos", "word", "n")


def topic_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final word totals over the kept messages."""
    return message_tokens(spark, folder).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


# Expected-result SQL (DuckDB) for the jobs above; tests compare the jobs with it.
TOPIC_READ_SQL = """
WITH d AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = 'test'
)
SELECT "partition", "offset", "timestamp",
       try(decode("key")) AS key_text, try(decode("value")) AS text,
       ("value" IS NOT NULL AND try(decode("value")) IS NULL) AS bad_utf8
FROM d
"""

_MESSAGES_SQL = f"""
WITH m AS ({TOPIC_READ_SQL}), k AS (SELECT * FROM m WHERE length(text) > 0)
"""

TOPIC_NON_EMPTY_MESSAGES_SQL = _MESSAGES_SQL + 'SELECT "partition", "offset", text FROM k'

_MESSAGE_TOKENS_SQL = _MESSAGES_SQL + r"""
, l AS (
  SELECT "timestamp", "partition", "offset",
         CASE WHEN regexp_matches(text, '^\W+\w')
              THEN list_prepend('', regexp_extract_all(text, '\w+'))
              ELSE regexp_extract_all(text, '\w+') END AS toks
  FROM k
), t AS (
  SELECT "timestamp", "partition", "offset",
         CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS word
  FROM l
)
"""

TOPIC_WORD_RUNNING_TOTALS_SQL = _MESSAGE_TOKENS_SQL + """
SELECT "partition", "offset", pos, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY "timestamp", "partition", "offset", pos)
            AS BIGINT) AS total
FROM t
"""

TOPIC_KEYED_INCREMENT_SQL = _MESSAGE_TOKENS_SQL + """
SELECT "partition", "offset", pos, word, CAST(2 AS BIGINT) AS n FROM t
"""

TOPIC_WORD_COUNT_SQL = _MESSAGE_TOKENS_SQL + "SELECT word, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY word"

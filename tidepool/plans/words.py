"""Word counts over typed text lines.

Lines are split into tokens at non-word characters (see
:func:`tidepool.functions.text.word_tokens`).  Counts come in three forms:
final totals per word, a running count emitted once per token in arrival
order ``(line_id, pos)``, and a running count whose state expires after one
second without a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import tuple_line
from tidepool.operators.running import expiring_count, running_count
from tidepool.operators.scans import DEFAULT_ROWS_PER_BUCKET, keyed_running, plan_buckets
from tidepool.operators.transforms import filter_non_empty, tokenize
from tidepool.sources.tables import read_table

TTL_MS = 1000


def arrival() -> list:
    return [F.col("line_id"), F.col("pos")]


# Words of at most this many requests are copied to every task; more are joined with a shuffle.
MAX_BROADCAST_REQUESTS = 200_000


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def tokens(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``line_id, pos, word`` plus ``keep`` columns."""
    return tokenize(lines, "value", keep=["line_id", *(keep or [])])


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every line split into ``(word, 1)`` records, position kept."""
    return tokens(text_lines(spark, folder)).select(
        "line_id", "pos", "word", F.lit(1).cast("int").alias("one")
    )


def count_words(toks: DataFrame) -> DataFrame:
    """Final count per word; partial counts are combined before the shuffle."""
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total count of every word over all lines."""
    return count_words(tokens(text_lines(spark, folder)))


def running_word_counts(toks: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per token, the count of its word so far in ``(line_id, pos)`` order."""
    buckets = plan_buckets(toks, "line_id", rows_per_bucket)
    return running_count(toks, ["word"], arrival(), buckets, "n")


def word_count_running(spark: SparkSession, folder: str,
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The running word count, one result per token."""
    toks = tokens(text_lines(spark, folder))
    return running_word_counts(toks, rows_per_bucket).select("line_id", "pos", "word", "n")


def expiring_word_counts(toks: DataFrame, ttl_ms: int = TTL_MS,
                         rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per token, its word's count since the word was last idle ``ttl_ms`` or more."""
    buckets = plan_buckets(toks, "line_id", rows_per_bucket)
    return expiring_count(toks, ["word"], "arrival_ms", arrival(), ttl_ms, buckets, "n")


def expiring_word_count(spark: SparkSession, folder: str,
                        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Running word count whose state expires 1 s after the word's last token."""
    toks = tokens(text_lines(spark, folder), keep=["arrival_ms"])
    return expiring_word_counts(toks, TTL_MS, rows_per_bucket).select("line_id", "pos", "word", "n")


def non_empty_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are neither null nor empty; blank-only lines stay."""
    return filter_non_empty(text_lines(spark, folder), "value").select("line_id", "value")


def count_lines(counts: DataFrame) -> DataFrame:
    """Word counts rendered as printed tuples, ``(word,n)``."""
    return counts.select(tuple_line(F.col("word"), F.col("n")).alias("line"))


def lookup_word_counts(requests: DataFrame, toks: DataFrame, key: str = "key",
                       time_ms: str = "asked_ms", out: str = "n",
                       rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Answer requests for a word's count over tokens that arrived by ``time_ms``.

    Only tokens of requested words go on.  They are first counted per (word,
    arrival time).  Those counts and the
    requests are put in one time-ordered stream per word, a token count
    sorting before a request at the same time, and a running sum (split by
    time range for hot words) gives each request its word's count.  A count
    of zero, or a null key, answers null.
    """
    asked = requests.where(F.col(key).isNotNull()).select(F.col(key).alias("word")).distinct()
    asked = F.broadcast(asked) if requests.count() <= MAX_BROADCAST_REQUESTS else asked
    per_time = toks.join(asked, "word", "left_semi").groupBy("word", "arrival_ms").agg(F.count(F.lit(1)).alias("_c"))
    stream = per_time.select(
        "word", F.col("arrival_ms").alias("_t"), F.lit(0).alias("_kind"), "_c",
        F.lit(None).cast("long").alias("_rid"),
    ).unionByName(requests.where(F.col(key).isNotNull()).select(
        F.col(key).alias("word"), F.col(time_ms).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_c"), F.col("request_id").alias("_rid"),
    ))
    buckets = plan_buckets(stream, "_t", rows_per_bucket)
    summed = keyed_running(
        stream, ["word"], [F.col("_t"), F.col("_kind"), F.col("_rid")], F.col("_c"), "_cum", buckets
    )
    answers = summed.where(F.col("_kind") == 1).select(
        F.col("_rid").alias("request_id"),
        F.col("word").alias(key),
        F.when(F.col("_cum") > 0, F.col("_cum")).cast("long").alias(out),
    )
    unanswerable = requests.where(F.col(key).isNull()).select(
        "request_id", key, F.lit(None).cast("long").alias(out)
    )
    return answers.unionByName(unanswerable)


def word_state_lookup(spark: SparkSession, folder: str,
                      rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Requests for a word's running count answered as of the time asked."""
    requests = read_table(spark, folder, "lookup_requests").where(F.col("state_name") == "word_counts")
    toks = tokens(text_lines(spark, folder), keep=["arrival_ms"])
    return lookup_word_counts(requests, toks, rows_per_bucket=rows_per_bucket).select(
        "request_id", "key", "n"
    )


# Expected-result SQL (DuckDB) for the jobs above; tests compare the jobs with it.
_TOKENS_SQL = r"""
WITH l AS (
  SELECT line_id, arrival_ms,
         CASE WHEN value = '' OR regexp_matches(value, '^\W+\w')
              THEN list_prepend('', regexp_extract_all(value, '\w+'))
              ELSE regexp_extract_all(value, '\w+') END AS toks
  FROM text_lines WHERE value IS NOT NULL
), t AS (
  SELECT line_id, arrival_ms, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos,
         unnest(toks) AS word
  FROM l
)
"""

WORD_TOKENS_SQL = _TOKENS_SQL + "SELECT line_id, pos, word, CAST(1 AS INTEGER) AS one FROM t"

WORD_COUNT_SQL = _TOKENS_SQL + "SELECT word, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY word"

WORD_COUNT_RUNNING_SQL = _TOKENS_SQL + """
SELECT line_id, pos, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS BIGINT) AS n
FROM t
"""

EXPIRING_WORD_COUNT_SQL = _TOKENS_SQL + """
, g AS (
  SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY word ORDER BY line_id, pos) AS gap FROM t
), s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap >= 1000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS seg
  FROM g
)
SELECT line_id, pos, word,
       CAST(row_number() OVER (PARTITION BY word, seg ORDER BY line_id, pos) AS BIGINT) AS n
FROM s
"""

NON_EMPTY_LINES_SQL = "SELECT line_id, value FROM text_lines WHERE length(value) > 0"

WORD_COUNT_TEXT_LINES_SQL = _TOKENS_SQL + """
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM t GROUP BY word
"""

WORD_STATE_LOOKUP_SQL = _TOKENS_SQL + """
, c AS (SELECT word, arrival_ms, count(*) AS c FROM t GROUP BY 1, 2)
SELECT r.request_id, r.key,
       CAST(NULLIF((SELECT coalesce(sum(c.c), 0) FROM c
                    WHERE c.word = r.key AND c.arrival_ms <= r.asked_ms), 0) AS BIGINT) AS n
FROM lookup_requests r WHERE r.state_name = 'word_counts'
"""

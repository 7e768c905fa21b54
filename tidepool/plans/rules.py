"""Rule-file jobs: parsing, the current table, its history and enrichment.

A small ``key factor`` rule file is saved in versions while a job runs
(``rule_files``: one row per line of every saved version).  Counter values
are scaled by their parity rule, and outside requests ask for a rule's
factor at a given time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.rules import (
    apply_live_rules as enrich_live,
    apply_rules as enrich,
    latest_rules as current_rules,
    lookup_rules,
    parse_rules,
    rejected_rules,
    rule_history,
    version_index,
)
from tidepool.session import fresh_folder
from tidepool.sources.tables import read_table


def rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rule_files")


def parse_rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rule lines parsed to ``(rule_key, factor)``; wrong shapes dropped, bad numbers 0.0."""
    return parse_rules(rule_lines(spark, folder)).select("version_ms", "line_no", "rule_key", "factor")


def rejected_rule_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rule lines that do not split into exactly two fields, written raw to a
    quarantine table (under the checkpoint folder) and read back from it."""
    quarantine = fresh_folder(spark, "rule-quarantine")
    rejected_rules(rule_lines(spark, folder)).select("version_ms", "line_no", "value").write.mode(
        "errorifexists").parquet(quarantine)
    return spark.read.parquet(quarantine)


def latest_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The current rule table: last written factor per key, keys never deleted."""
    return current_rules(parse_rules(rule_lines(spark, folder))).select(
        "rule_key", "factor", "version_ms", "line_no")


def rule_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """The rules in force after every saved version of the file."""
    lines = rule_lines(spark, folder)
    return rule_history(parse_rules(lines), version_index(lines))


def counter_values(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "counter_values")


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each counter value scaled by its parity rule from the current rule table."""
    current = current_rules(parse_rules(rule_lines(spark, folder)))
    return enrich(counter_values(spark, folder), current).select("n", "arrival_ms", "result")


def apply_live_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each counter value scaled by the parity rule in force when it arrived."""
    out = enrich_live(counter_values(spark, folder), rule_lines(spark, folder))
    return out.select("n", "arrival_ms", "rule_version_ms", "result")


def rule_state_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for a rule key's factor answered as of the time asked."""
    requests = read_table(spark, folder, "lookup_requests").where(F.col("state_name") == "rules")
    return lookup_rules(requests, rule_lines(spark, folder)).select("request_id", "key", "factor")


# Expected-result SQL (DuckDB) for the jobs above; tests compare the jobs with it.
_PARSED_SQL = r"""
WITH f AS (
  SELECT version_ms, line_no, value, string_split(rtrim(value, ' '), ' ') AS parts,
         CASE WHEN rtrim(value, ' ') = '' THEN 0
              ELSE len(string_split(rtrim(value, ' '), ' ')) END AS n_fields
  FROM rule_files
), p AS (
  SELECT version_ms, line_no, parts[1] AS rule_key,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM f WHERE n_fields = 2
), parsed AS (
  SELECT version_ms, line_no, rule_key,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?')
                THEN coalesce(TRY_CAST(regexp_replace(t, '[fFdD]$', '') AS DOUBLE), 0.0)
              WHEN regexp_full_match(t, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(t, '-Infinity') THEN CAST('-Infinity' AS DOUBLE)
              WHEN regexp_full_match(t, '\+?Infinity') THEN CAST('Infinity' AS DOUBLE)
              ELSE 0.0 END AS factor
  FROM p
)
"""

PARSE_RULE_LINES_SQL = _PARSED_SQL + "SELECT version_ms, line_no, rule_key, factor FROM parsed"

REJECTED_RULE_LINES_SQL = """
SELECT version_ms, line_no, value FROM rule_files
WHERE CASE WHEN rtrim(value, ' ') = '' THEN 0
           ELSE len(string_split(rtrim(value, ' '), ' ')) END <> 2
"""

LATEST_RULES_SQL = _PARSED_SQL + """
SELECT rule_key, arg_max(factor, (version_ms, line_no)) AS factor,
       max(version_ms) AS version_ms, CAST(arg_max(line_no, (version_ms, line_no)) AS INTEGER) AS line_no
FROM parsed GROUP BY rule_key
"""

_HISTORY_SQL = _PARSED_SQL + """
, versions AS (SELECT DISTINCT version_ms FROM rule_files)
, history AS (
  SELECT v.version_ms, p.rule_key, arg_max(p.factor, (p.version_ms, p.line_no)) AS factor
  FROM versions v JOIN parsed p ON p.version_ms <= v.version_ms
  GROUP BY 1, 2
)
"""

RULE_STATE_HISTORY_SQL = _HISTORY_SQL + "SELECT version_ms, rule_key, factor FROM history"

APPLY_RULES_SQL = _PARSED_SQL + """
, cur AS (SELECT rule_key, arg_max(factor, (version_ms, line_no)) AS factor FROM parsed GROUP BY 1)
SELECT c.n, c.arrival_ms, CAST(c.n AS DOUBLE) * coalesce(cur.factor, 1.0) AS result
FROM counter_values c
LEFT JOIN cur ON cur.rule_key = CASE WHEN c.n % 2 = 0 THEN 'even' ELSE 'odd' END
"""

APPLY_LIVE_RULES_SQL = _HISTORY_SQL + """
, stamped AS (
  SELECT c.n, c.arrival_ms,
         (SELECT max(v.version_ms) FROM versions v WHERE v.version_ms <= c.arrival_ms) AS rule_version_ms
  FROM counter_values c
)
SELECT s.n, s.arrival_ms, s.rule_version_ms, CAST(s.n AS DOUBLE) * coalesce(h.factor, 1.0) AS result
FROM stamped s
LEFT JOIN history h ON h.version_ms = s.rule_version_ms
  AND h.rule_key = CASE WHEN s.n % 2 = 0 THEN 'even' ELSE 'odd' END
"""

RULE_STATE_LOOKUP_SQL = _HISTORY_SQL + """
, stamped AS (
  SELECT r.request_id, r.key,
         (SELECT max(v.version_ms) FROM versions v WHERE v.version_ms <= r.asked_ms) AS at_version
  FROM lookup_requests r WHERE r.state_name = 'rules'
)
SELECT s.request_id, s.key, h.factor
FROM stamped s LEFT JOIN history h ON h.version_ms = s.at_version AND h.rule_key = s.key
"""

# A watch that looks every 300 s sees the version that is there at each look.
_SEEN_SQL = """
SELECT (version_ms + 299999) // 300000 * 300000 AS polled_ms, max(version_ms) AS version_ms
FROM rule_files GROUP BY 1
"""

RULE_FILE_POLLS_SQL = f"""
SELECT polled_ms, version_ms, line_no, value FROM rule_files JOIN ({_SEEN_SQL}) USING (version_ms)
"""

WATCHED_RULE_SCALING_SQL = _PARSED_SQL + f"""
, seen AS ({_SEEN_SQL})
, history AS (
  SELECT v.version_ms, p.rule_key, arg_max(p.factor, (p.version_ms, p.line_no)) AS factor
  FROM seen v JOIN parsed p ON p.version_ms <= v.version_ms
  WHERE p.version_ms IN (SELECT version_ms FROM seen) GROUP BY 1, 2
), stamped AS (
  SELECT c.n, c.arrival_ms, (SELECT max(v.version_ms) FROM seen v WHERE v.polled_ms <= c.arrival_ms) AS rule_version_ms
  FROM counter_values c
)
SELECT s.n, s.arrival_ms, s.rule_version_ms, CAST(s.n AS DOUBLE) * coalesce(h.factor, 1.0) AS result
FROM stamped s
LEFT JOIN history h ON h.version_ms = s.rule_version_ms
  AND h.rule_key = CASE WHEN s.n % 2 = 0 THEN 'even' ELSE 'odd' END
"""

"""Live rule enrichment on a stream.

Each micro-batch uses the rules present when it starts: the rule log is read
again at the start of every batch, the versions saved by then are folded
into the current table (last write per key wins, keys never deleted), and
the batch's records are scaled by their parity rule.  The version applied is
recorded on every output row.  The rule lines that a batch uses are saved under
its batch id before its output, and a replay reads those, so it gives the same
result even if a version was logged late in between.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.rules import apply_live_rules, apply_rules, latest_rules, parse_rules
from tidepool.streaming.runner import read_saved


def _lines_used(batch: DataFrame, batch_id: int, sink: str, rule_log: Callable[[], DataFrame],
                until: int, since: str = "version_ms") -> DataFrame:
    """Rule lines in force up to ``until``, as they were when the batch first ran."""
    path = f"{sink.rstrip('/')}-rules/batch_id={batch_id}"
    saved = read_saved(batch.sparkSession, path)
    if saved is None:
        # rules are few; a single file is either there as a whole or not at all
        rule_log().where(F.col(since) <= until).coalesce(1).write.mode("overwrite").parquet(path)
        saved = batch.sparkSession.read.parquet(path)
    return saved


def live_rules_batch_fn(rule_log: Callable[[], DataFrame], sink: str, time_ms: str = "arrival_ms",
                        n: str = "n"):
    """``foreachBatch`` function scaling ``n`` by the rules present at batch start.

    ``rule_log()`` returns the rule lines saved so far (``version_ms,
    line_no, value``); it is called once per batch so new versions are
    seen.  A batch starts at the earliest ``time_ms`` among its records.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        start = batch.agg(F.min(time_ms)).first()[0]
        if start is None:
            return
        lines = _lines_used(batch, batch_id, sink, rule_log, start)
        rules = parse_rules(lines)
        current = latest_rules(rules)
        version = lines.agg(F.max("version_ms")).first()[0]
        out = apply_rules(batch, current, n).withColumn(
            "rule_version_ms", F.lit(version).cast("long"))
        out.select(n, time_ms, "rule_version_ms", "result").write.mode("overwrite").parquet(
            f"{sink.rstrip('/')}/batch_id={batch_id}")

    return process


def live_rules_asof_batch_fn(rule_log: Callable[[], DataFrame], sink: str,
                             time_ms: str = "arrival_ms", n: str = "n", since: str = "version_ms"):
    """``foreachBatch`` function scaling each record by the rule in force at
    its own arrival time.

    The rule log is read again for every micro-batch, so versions saved
    while the job runs are seen; each row records the version applied.  A
    replayed batch uses the same lines and replaces its own output.

    ``since`` names the log's column with the time from which a version is in
    force: ``version_ms``, when it was saved, or ``polled_ms``, when the
    watch read it.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        end = batch.agg(F.max(time_ms)).first()[0]
        if end is None:
            return
        lines = _lines_used(batch, batch_id, sink, rule_log, end, since)
        out = apply_live_rules(batch, lines.select(F.col(since).alias("version_ms"), "line_no", "value"), n, time_ms)
        if since != "version_ms":
            # one row per version read
            versions = lines.select(F.col(since).alias("_since"), F.col("version_ms").alias("_version")).distinct()
            out = out.join(versions, F.col("rule_version_ms") == F.col("_since"), "left").withColumn("rule_version_ms", F.col("_version"))
        out.select(n, time_ms, "rule_version_ms", "result").write.mode("overwrite").parquet(
            f"{sink.rstrip('/')}/batch_id={batch_id}")

    return process

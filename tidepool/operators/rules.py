"""Rule tables that change while a job runs, and enrichment from them.

A rule file holds ``key factor`` lines.  Each saved version of the file is a
set of writes: a line puts its key's factor, in ``(version, line)`` order,
and keys are never deleted, so a key that vanishes from a later version keeps
its last factor.  Data records are enriched with the factor of their parity
rule (``even`` / ``odd``) in force when they arrived.

Rule tables are small next to the data: the history has one row per
(version, key).  Its size is counted before it is broadcast; above the limit
the joins fall back to shuffle joins on a time bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.numbers import parse_double
from tidepool.functions.timecols import floor_to
from tidepool.operators.running import latest_by_key

# Largest rule history (rows) copied to every task.
MAX_BROADCAST_RULE_ROWS = 1_000_000
# Parity rule keys, matched exactly.
EVEN_KEY = "even"
ODD_KEY = "odd"


def _fields(value: Column) -> Column:
    """Split at every single space and drop trailing empty fields."""
    return F.split(F.rtrim(value), " ")


def _field_count(value: Column) -> Column:
    # rtrim leaves '' for an empty or all-space line: no fields at all.
    trimmed = F.rtrim(value)
    return F.when(trimmed == F.lit(""), F.lit(0)).otherwise(F.size(F.split(trimmed, " ")))


def parse_rules(df: DataFrame, value: str = "value", default: float = 0.0) -> DataFrame:
    """Rule lines to ``rule_key, factor``; lines of the wrong shape are dropped.

    A line counts only when splitting it at every single space, trailing
    empty fields removed, leaves exactly two fields.  The key is the first
    field as written; the factor is the second read as a double, ``default``
    when it is not a number (see :func:`tidepool.functions.numbers.parse_double`).
    Other columns are kept.
    """
    fields = _fields(F.col(value))
    return (
        df.where(_field_count(F.col(value)) == 2)
        .withColumn("rule_key", F.get(fields, 0))
        .withColumn("factor", parse_double(F.get(fields, 1), default))
    )


def rejected_rules(df: DataFrame, value: str = "value") -> DataFrame:
    """The lines :func:`parse_rules` drops: not exactly two fields."""
    return df.where(_field_count(F.col(value)) != 2)


def latest_rules(rules: DataFrame) -> DataFrame:
    """Current rule table: per key, the last write by ``(version_ms, line_no)``.

    One aggregate; partial ``max_by`` before the shuffle, so a key written
    very often costs one partial row per task.
    """
    return latest_by_key(rules, ["rule_key"], ["version_ms", "line_no"], ["factor"])


def version_index(rule_lines: DataFrame) -> DataFrame:
    """Distinct versions ``version_ms`` numbered ``idx`` 0, 1, ... in time order.

    One row per saved version of the file: a short table (one row per poll
    that found a change), numbered with a single ordered window.
    """
    versions = rule_lines.select("version_ms").distinct()
    return versions.withColumn(
        "idx", (F.row_number().over(Window.orderBy("version_ms")) - 1).cast("long")
    )


def version_stats(versions: DataFrame):
    """First and last version and the number of versions, in one small job."""
    return versions.agg(
        F.min("version_ms").alias("lo"), F.max("version_ms").alias("hi"), F.count("*").alias("n")
    ).first()


def rule_history(rules: DataFrame, versions: DataFrame, n_versions: int | None = None) -> DataFrame:
    """Rules in force after each version: ``version_ms, rule_key, factor``.

    ``versions`` comes from :func:`version_index`.  Per key, each write is
    in force from its version up to the key's next write; those intervals of
    version numbers are expanded to one row per version they cover, so the
    work is proportional to the output, with no pairing of versions and keys.
    """
    if n_versions is None:
        n_versions = versions.count()
    per_version = (
        rules.groupBy("rule_key", "version_ms")
        .agg(F.max_by("factor", "line_no").alias("factor"))
        .join(_small(versions, n_versions), "version_ms")
    )
    w = Window.partitionBy("rule_key").orderBy("idx")
    spans = per_version.withColumn(
        "_until", F.coalesce(F.lead("idx").over(w), F.lit(n_versions).cast("long"))
    )
    expanded = spans.select(
        "rule_key", "factor",
        F.explode(F.sequence(F.col("idx"), F.col("_until") - F.lit(1))).alias("idx"),
    )
    return expanded.join(_small(versions, n_versions), "idx").select(
        "version_ms", "rule_key", "factor"
    )


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_RULE_ROWS else df


def parity_key(n: Column) -> Column:
    """``even`` for even ``n``, else ``odd`` (``pmod`` keeps negatives right)."""
    return F.when(F.pmod(n, F.lit(2)) == 0, F.lit(EVEN_KEY)).otherwise(F.lit(ODD_KEY))


def scale(n: Column, factor: Column) -> Column:
    """``n * factor``, or ``n`` as a double when there is no rule (null factor)."""
    return n.cast("double") * F.coalesce(factor, F.lit(1.0))


def apply_rules(df: DataFrame, current: DataFrame, n: str = "n", out: str = "result") -> DataFrame:
    """Scale ``n`` by its parity rule from the current rule table.

    Only the two parity keys are kept from the rule table before the join,
    so the broadcast side has at most two rows whatever the table's size.
    """
    parity = current.where(F.col("rule_key").isin(EVEN_KEY, ODD_KEY)).select(
        F.col("rule_key").alias("_rk"), F.col("factor").alias("_factor")
    )
    joined = df.join(F.broadcast(parity), parity_key(F.col(n)) == F.col("_rk"), "left")
    return joined.withColumn(out, scale(F.col(n), F.col("_factor"))).drop("_rk", "_factor")


def asof_version(df: DataFrame, time_ms: str, versions: DataFrame,
                 out: str = "rule_version_ms", stats=None) -> DataFrame:
    """Add ``out``: the latest ``version_ms`` at or before ``time_ms`` (null if none).

    A range join done as an equi-join on a time bucket: each version's
    validity interval ``[version, next version)`` is listed under every bucket
    it overlaps, each row looks in its own bucket, and times after the last
    version look in the last version's bucket.  The interval table has about
    two rows per version and is broadcast when its size allows.
    """
    stats = stats if stats is not None else version_stats(versions)
    if not stats["n"]:
        return df.withColumn(out, F.lit(None).cast("long"))
    bucket_ms = max(60_000, (int(stats["hi"]) - int(stats["lo"])) // max(1, int(stats["n"])))
    last_bucket = int(stats["hi"]) - int(stats["hi"]) % bucket_ms
    w = Window.orderBy("version_ms")
    spans = versions.select("version_ms").withColumn("_next", F.lead("version_ms").over(w))
    first_b = floor_to(F.col("version_ms"), bucket_ms)
    last_b = F.coalesce(floor_to(F.col("_next") - F.lit(1), bucket_ms), first_b)
    intervals = spans.select(
        F.col("version_ms").alias("_v"), F.col("_next").alias("_vnext"),
        F.explode(F.sequence(first_b, last_b, F.lit(bucket_ms).cast("long"))).alias("_b"),
    )
    if stats["n"] * 2 <= MAX_BROADCAST_RULE_ROWS:
        intervals = F.broadcast(intervals)
    row_b = F.least(floor_to(F.col(time_ms), bucket_ms), F.lit(last_bucket).cast("long"))
    staged = df.withColumn("_b", row_b)
    cond = (
        (staged["_b"] == intervals["_b"])
        & (staged[time_ms] >= intervals["_v"])
        & (intervals["_vnext"].isNull() | (staged[time_ms] < intervals["_vnext"]))
    )
    joined = staged.join(intervals, cond, "left")
    return joined.withColumn(out, F.col("_v")).drop("_b", "_v", "_vnext")


def apply_live_rules(df: DataFrame, rule_lines: DataFrame, n: str = "n", time_ms: str = "arrival_ms",
                     out: str = "result") -> DataFrame:
    """Scale ``n`` by the parity rule in force at ``time_ms``.

    A version is in force from its ``version_ms`` on.  Adds
    ``rule_version_ms`` (the version applied, null before the first) and
    ``out``.  Earlier rows never change when later versions arrive.
    """
    versions = version_index(rule_lines)
    stats = version_stats(versions)
    history = rule_history(parse_rules(rule_lines), versions, stats["n"]).where(
        F.col("rule_key").isin(EVEN_KEY, ODD_KEY)
    )
    hist = history.select(
        F.col("version_ms").alias("_hv"), F.col("rule_key").alias("_rk"), F.col("factor").alias("_factor")
    )
    # two parity keys per version at most: the size bound needs no count
    hist = _small(hist, 2 * stats["n"])
    stamped = asof_version(df, time_ms, versions, stats=stats)
    cond = (stamped["rule_version_ms"] == hist["_hv"]) & (parity_key(stamped[n]) == hist["_rk"])
    joined = stamped.join(hist, cond, "left")
    return joined.withColumn(out, scale(F.col(n), F.col("_factor"))).drop("_hv", "_rk", "_factor")


def lookup_rules(requests: DataFrame, rule_lines: DataFrame, key: str = "key",
                 time_ms: str = "asked_ms", out: str = "factor") -> DataFrame:
    """Answer requests for a rule key's factor as of ``time_ms``.

    The key matches exactly; a null key, a key not yet written, or a time
    before the first version gives null.
    """
    versions = version_index(rule_lines)
    stats = version_stats(versions)
    history = rule_history(parse_rules(rule_lines), versions, stats["n"])
    h_rows = history.count()
    hist = _small(history.select(
        F.col("version_ms").alias("_hv"), F.col("rule_key").alias("_rk"), F.col("factor").alias(out)
    ), h_rows)
    stamped = asof_version(requests, time_ms, versions, "_asof", stats=stats)
    cond = (stamped["_asof"] == hist["_hv"]) & (stamped[key] == hist["_rk"])
    return stamped.join(hist, cond, "left").drop("_asof", "_hv", "_rk")

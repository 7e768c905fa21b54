"""The restartable counter source, read so each value counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import read_table


def distinct_values(counter: DataFrame) -> DataFrame:
    """One row per counter value: first arrival and how often it came.

    After a restart the source may send a short run of values again; those
    replays collapse into ``copies``.  A plain aggregate, combined before the
    shuffle.
    """
    return counter.groupBy("n").agg(
        F.min("arrival_ms").alias("arrival_ms"), F.count(F.lit(1)).alias("copies"))


def counter_exactly_once(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_values(read_table(spark, folder, "counter_values")).select("n", "arrival_ms", "copies")


# Expected-result SQL (DuckDB) for the job above; tests compare the job with it.
COUNTER_EXACTLY_ONCE_SQL = """
SELECT n, min(arrival_ms) AS arrival_ms, CAST(count(*) AS BIGINT) AS copies
FROM counter_values GROUP BY n
"""

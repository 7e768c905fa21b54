"""Helpers shared by the operators here: stored intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import fresh_folder

#: Rows of at most a few dozen bytes that may be broadcast; beyond it joins shuffle both sides.
BROADCAST_ROWS = 1_000_000


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    This cuts its lineage, survives lost executors and gives the planner true sizes.
    """
    path = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def small_side(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow frame for broadcast if its row count allows it."""
    return F.broadcast(frame) if frame.count() <= rows else frame


def numbered(frame: DataFrame, group: Column, order: Sequence[Column]) -> DataFrame:
    """Add `tree`, `at` and `size`: the row's group, its place in it from 0 and the group's number of rows.

    Group numbers ascend as the groups do, null first. The rows are sorted in ranges, so that a group of any
    size is dealt out to many tasks; only one row per range and group is needed to carry the places on.
    """
    sorted_rows = frame.withColumn("_group", group).repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    rows = stored(sorted_rows.withColumn("_row", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_row", 33)
    alike = Window.partitionBy("_of")
    parts = rows.groupBy(F.col("_group").alias("_of"), part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    parts = stored(parts.select(
        "_of", "_part", "_first", F.min("_first").over(alike).alias("tree"), F.sum("_rows").over(alike).alias("size"),
        F.coalesce(F.sum("_rows").over(alike.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    ), "parts")
    return rows.join(small_side(parts), F.col("_group").eqNullSafe(F.col("_of")) & (part == F.col("_part"))).select(
        "tree", (F.col("_row") - F.col("_first") + F.col("_before")).alias("at"), "size", *frame.columns)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): rows (node, component), component the smallest node.

    Alternates large-star and small-star steps, which need about log(nodes) rounds. Nodes without an
    edge to another node don't appear.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        around = Window.partitionBy("a")
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.withColumn("low", F.least("a", F.min("b").over(around)))
            .where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        small = large.withColumn("low", F.min("b").over(around))
        edges = stored(
            small.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct(), "edges",
        )
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

"""Top-k rankings: the final list and the running list after every input.

The ranking keeps the k highest-scoring rows ever seen (not per window).
Among equal scores the earlier arrival ranks first, so a newcomer displaces
an entry only when it is strictly greater.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.scans import BUCKET, Buckets, exclusive_prefix, plan_buckets
from tidepool.session import fresh_folder

# Rows per arrival range in the running top-k scan; one range is scanned by
# one task, so this bounds that task's input.
SNAPSHOT_ROWS_PER_RANGE = 250_000
# Values of the first arrival column whose row counts one task holds at most.
MAX_COUNTED_VALUES = 1_000_000


def top_k(df: DataFrame, k: int, ranking: Sequence[Column], rank_col: str = "rnk") -> DataFrame:
    """The first ``k`` rows by ``ranking``, numbered 1..k in ``rank_col``.

    Planned as ``TakeOrderedAndProject``: every task keeps only its own k best
    rows, so nothing larger than k rows per task is ever moved.
    """
    best = df.orderBy(*ranking).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*ranking)).cast("int"))


def _next_above(scores: np.ndarray, start: int, least) -> int:
    """Place of the first score above ``least`` from ``start`` on; without ``least`` any score will do."""
    if least is None:
        return start
    size = 256
    while start < len(scores):
        ahead = scores[start:start + size] > least
        if ahead.any():
            return start + int(ahead.argmax())
        start, size = start + size, 2 * size
    return len(scores)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and read from a new folder under the checkpoint root."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def running_top_k(df: DataFrame, k: int, score: str, arrival: Sequence[str],
                  rows_per_range: int = SNAPSHOT_ROWS_PER_RANGE) -> DataFrame:
    """The top-``k`` list after every input row, one output row per (row, rank).

    ``arrival`` is a unique, ascending arrival order; the first column must be
    integer-valued.  Ranking is by ``score`` descending, then arrival.

    Top-k lists merge associatively, so no task has to scan all rows: the
    arrival order is cut into ranges, each range's own top k is found, a
    parallel prefix over those k-row summaries gives every range the list it
    starts from.  Where no score of a range exceeds that list, it holds for all
    rows of the range, which a plain join then gives; only the other ranges are
    scanned, each on its own from its seed.

    The input is read several times; store it first if it is costly to compute.

    Output columns: ``as_of_<arrival...>``, ``rnk`` and the ranked row's
    ``arrival`` columns and ``score``.
    """
    arrival = list(arrival)
    cols = [*arrival, score]
    base = df.select(*cols)
    # a range holds all rows of a value of the first column, so it is looked up by that value; nulls come first
    value = F.coalesce(F.col(arrival[0]).cast("long"), F.lit(-(1 << 63)))
    values = stored(base.groupBy(value.alias("_at")).agg(F.count(F.lit(1)).alias("_n"), F.max(score).alias(score)), "values")
    if values.count() <= MAX_COUNTED_VALUES:
        buckets = plan_buckets(values.withColumnRenamed("_at", arrival[0]), arrival[0], rows_per_range, weight="_n")
    else:
        buckets = plan_buckets(base, arrival[0], rows_per_range)
    places = stored(values.select("_at", score, Buckets("_at", buckets.bounds).expr().alias(BUCKET)), "ranges")
    rank_order = [F.col(score).desc(), *[F.col(c).asc() for c in arrival]]

    def keep_best(frame: DataFrame) -> DataFrame:
        w = Window.partitionBy(BUCKET).orderBy(*rank_order)
        return frame.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")

    def to_beat(lists: DataFrame) -> DataFrame:
        full = lists.groupBy(BUCKET).agg(F.min(score).alias("_least"), F.count(F.lit(1)).alias("_held"))
        return full.where(F.col("_held") == k).select(BUCKET, "_least")

    def looked_up(table: DataFrame, purpose: str) -> DataFrame:
        """The input's rows whose value of the first column is in ``table``, with its columns."""
        return base.withColumn("_value", value).join(stored(table, purpose), F.col("_value") == F.col("_at")).drop("_value", "_at")

    peaks = places.groupBy(BUCKET).agg(F.max(score).alias(score))
    # a row that doesn't exceed k earlier ranges' highest scores is on no list
    nameless = peaks.select(*[F.lit(None).cast(base.schema[c].dataType).alias(c) for c in arrival], score, BUCKET)
    hurdles = to_beat(exclusive_prefix(nameless, BUCKET, buckets.count, keep_best))
    hopeful = places.join(hurdles, BUCKET, "left").where(F.col("_least").isNull() | (F.col(score) > F.col("_least")))
    able = looked_up(hopeful.select("_at", BUCKET, "_least"), "hurdles").where(
        F.col("_least").isNull() | (F.col(score) > F.col("_least"))).select(*cols, BUCKET)
    seeds = stored(exclusive_prefix(keep_best(able), BUCKET, buckets.count, keep_best), "seeds")
    calm = stored(to_beat(seeds).join(peaks, BUCKET).where(F.col(score) <= F.col("_least")).select(BUCKET), "calm")
    ranked = F.row_number().over(Window.partitionBy(BUCKET).orderBy(*rank_order)).cast("int")
    held = seeds.join(calm, BUCKET).select(BUCKET, ranked.alias("rnk"), *[F.col(c).alias(f"_held_{c}") for c in cols])
    unchanged = looked_up(places.select("_at", BUCKET).join(held, BUCKET).drop(BUCKET), "held").select(
        *[F.col(c).alias(f"as_of_{c}") for c in arrival], "rnk", *[F.col(f"_held_{c}").alias(c) for c in cols])
    busy = looked_up(places.select("_at", BUCKET).join(calm, BUCKET, "left_anti"), "busy")
    staged = busy.withColumn("_seed", F.lit(False)).unionByName(
        seeds.join(F.broadcast(calm), BUCKET, "left_anti").withColumn("_seed", F.lit(True)))
    fields = [staged.schema[c] for c in cols]
    out_schema = T.StructType(
        [T.StructField(f"as_of_{f.name}", f.dataType) for f in fields[:-1]]
        + [T.StructField("rnk", T.IntegerType())]
        + [T.StructField(f.name, f.dataType) for f in fields]
    )

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        seed = pdf[pdf["_seed"]].sort_values([score, *arrival], ascending=[False] + [True] * len(arrival))
        body = pdf[~pdf["_seed"]].sort_values(arrival)
        if body.empty:
            return pd.DataFrame({f.name: [] for f in out_schema.fields})
        table = pd.concat([seed[cols], body[cols]], ignore_index=True)
        scores = table[score].to_numpy()
        n_seed = len(seed)
        current = list(range(n_seed))[:k]
        # the lists that held one after the other, and the place of the row each began with
        versions: list[list[int]] = [current]
        begins = [0]
        at = _next_above(scores, n_seed, scores[current[-1]] if len(current) == k else None)
        while at < len(scores):
            pos = len(current)
            while pos > 0 and scores[current[pos - 1]] < scores[at]:
                pos -= 1
            current = (current[:pos] + [at] + current[pos:])[:k]
            versions.append(current)
            begins.append(at - n_seed)
            at = _next_above(scores, at + 1, scores[current[-1]] if len(current) == k else None)
        version_of_row = np.searchsorted(begins, np.arange(len(body)), "right") - 1
        lengths = np.array([len(v) for v in versions])
        flat = np.concatenate([np.array(v, dtype=np.int64) for v in versions])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        reps = lengths[version_of_row]
        row_pos = np.repeat(np.arange(len(body)), reps)
        rank = np.arange(reps.sum()) - np.repeat(np.cumsum(reps) - reps, reps) + 1
        entry = flat[np.repeat(starts[version_of_row], reps) + rank - 1]
        out = {}
        for c in arrival:
            out[f"as_of_{c}"] = body[c].to_numpy()[row_pos]
        out["rnk"] = rank.astype(np.int32)
        for c in cols:
            out[c] = table[c].to_numpy()[entry]
        return pd.DataFrame(out)

    return staged.groupBy(BUCKET).applyInPandas(scan, out_schema).unionByName(unchanged)

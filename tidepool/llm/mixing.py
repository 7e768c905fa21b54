"""Mixing sources to target weights by repeating or thinning their documents.

Each source gets a share of the words to take, by weight. No source gives more than `most` times its own
size; what it can't give goes to the others by weight. A source's rate is its target over its size. Every
document is taken floor(rate) times, and once more if a hash of it falls below the rate's fraction. The
hash depends on the document and a seed only, so reruns agree. Of a few seeds, each source uses the one
whose draw comes nearest to its target, which matters where long documents make a draw uneven.

Odd input: null and empty texts have size 0; a null source is a source of its own, sorted last; repeated
rows share one draw; an empty table gives an empty mix. Other columns are carried along untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import stored
from tidepool.sources.tables import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words to take, as a multiple of all words.
SHARE = 1.5
#: Most times a source may be repeated on average.
MOST = 2.0
#: Seeds tried for each source.
SEEDS = 16


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _copies(rate: Column, key: Column, seed: Column) -> Column:
    chance = F.pmod(F.xxhash64(key, seed), F.lit(1 << 53)) / float(1 << 53)
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Targets per source from rows (source, source_size), one row a source.

    With sources ordered by how soon they reach their limit, the words per unit of weight left for the
    others rise as long as sources are held at their limit and fall afterwards; the peak is the level
    that all other sources get.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    weighed = weighed.withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighed.withColumn("level", (share * F.sum("source_size").over(everything) - held) / left)
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", target.alias("target"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """One row a source (source, source_size, target, rate, seed) from rows (key, source, size)."""
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.lit(most), F.col("target") / F.col("source_size"))).otherwise(0.0)
    targets = targets.withColumn("rate", rate)
    by_source = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    drawn = by_source.groupBy("of").agg(*[
        F.sum(F.col("size") * _copies(F.col("rate"), F.col("key"), F.lit(seed))).alias(f"taken_{seed}") for seed in range(SEEDS)])
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{seed}") - F.col("target")).alias("off"), F.lit(seed).alias("seed")) for seed in range(SEEDS)])).seed
    seeds = drawn.join(targets, F.col("of").eqNullSafe(F.col("source"))).select("source", "source_size", "target", "rate", nearest.alias("seed"))
    return stored(seeds, "mix")


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def mix_counts(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target, copies and taken (size times copies)."""
    sized = stored(docs.select("doc_id", "source", _key().alias("key"), word_count("text").alias("size")), "sizes")
    plan = plan_mix(sized, weights, share, most).withColumnRenamed("source", "of")
    mixed = sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", _copies(F.col("rate"), F.col("key"), F.col("seed")))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The documents of the mix with all their columns, each as many times as the mix takes it."""
    sized = stored(docs.select("source", _key().alias("key"), word_count("text").alias("size")), "sizes")
    plan = plan_mix(sized, weights, share, most).select(F.struct("*").alias("plan"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _key().alias("key"))
    taken = rows.join(plan, F.col("doc.source").eqNullSafe(F.col("plan.source")))
    copies = _copies(F.col("plan.rate"), F.col("key"), F.col("plan.seed"))
    taken = taken.withColumn("copies", copies.cast("int")).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    return mix_counts(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")

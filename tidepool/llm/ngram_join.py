"""Near-duplicate groups: documents joined on the Jaccard similarity of their word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least 0.8.
Each distinct set is handled once, whatever the number of its copies. Its shingles are ordered
rare-first, and only the first ones (the prefix) are shuffled: two similar sets always share one of
them. Sets that share a prefix shingle meet in a bucket.

- Small buckets give pairs. Length filter: sizes must be close enough. Positional filter: with what is
  left behind the shared place, the overlap must still be reachable. Suffix filter: shared prefix
  shingles plus everything behind the prefixes must reach the overlap. Pairs left are verified once.
- Large buckets hold families of many variants, whose pairs would be too many to list. Each member is
  first compared with one member of its bucket, and what links is merged. Families are then compared
  block by block, and a block pair returns only the links that join two of its members' groups.

No link that joins two groups is missed. Links within a group that is joined already aren't listed.

Odd input: null and empty texts have no shingles, link with nothing and keep their own id. Texts under
five words count as one shingle. Repeated rows get the same result. Rows with a null id take part; a
group's id is its smallest id that isn't null. Columns other than id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import components, small_side, stored
from tidepool.llm.words import mix, shingle_hashes, slices, text_bytes, word_hashes
from tidepool.sources.tables import read_table

#: Least similarity in percent.
SIMILARITY = 80
#: Cells of the frequency sketch that orders shingles (4 bytes each, whatever the input's size).
SKETCH_CELLS = 1 << 22
#: Members up to which a bucket lists its pairs.
SMALL_BUCKET = 32
#: Sets that a block of a family holds.
BLOCK_SETS = 256
_BLOCK = 1 << 16


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; only a slice of the column is hashed at a time."""
    for part in slices(texts):
        words, bounds = word_hashes(*text_bytes(part))
        for begin, end in zip(bounds[:-1], bounds[1:]):
            yield np.unique(shingle_hashes(words[begin:end]))


def _fingerprint(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    total = np.bitwise_xor.reduce(mix(shingles * np.uint64(3) + np.uint64(len(shingles)))) if len(shingles) else np.uint64(0)
    return int(total.astype(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set's fingerprint and size; at the end the task's sketch in blocks."""
    cells = np.zeros(SKETCH_CELLS, dtype=np.uint32)
    for batch in batches:
        ids, sizes, pending, held = [], [], [], 0
        for shingles in _sets(batch.column("text")):
            ids.append(_fingerprint(shingles))
            sizes.append(len(shingles))
            pending.append(shingles)
            held += len(shingles)
            if held > SKETCH_CELLS // 4:
                np.add.at(cells, np.concatenate(pending) & np.uint64(SKETCH_CELLS - 1), 1)
                pending, held = [], 0
        if pending:
            np.add.at(cells, np.concatenate(pending) & np.uint64(SKETCH_CELLS - 1), 1)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_hash"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
            pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary()),
        ], names=_DESCRIBED)
    blocks = [b for b in range(SKETCH_CELLS // _BLOCK) if cells[b * _BLOCK : (b + 1) * _BLOCK].any()]
    for b in blocks:
        yield pa.RecordBatch.from_arrays([
            *[pa.nulls(1, pa.int64())] * 4,
            pa.array([b], pa.int32()), pa.array([cells[b * _BLOCK : (b + 1) * _BLOCK].tobytes()], pa.binary()),
        ], names=_DESCRIBED)


_DESCRIBED = ["doc_id", "text_hash", "set_id", "size", "block", "cells"]


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the sketch blocks of one partition, one running total per block number."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells")):
            got = np.frombuffer(cells.as_buffer(), dtype=np.uint32).astype(np.uint64)
            totals[block] = totals[block] + got if block in totals else got
    for block, total in totals.items():
        yield pa.RecordBatch.from_arrays([
            pa.array([block], pa.int32()), pa.array([np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()], pa.binary()),
        ], names=["block", "cells"])


def _frequencies(sketch: DataFrame) -> np.ndarray:
    """The summed sketch: SKETCH_CELLS counts, a fixed 16 MB."""
    total = np.zeros(SKETCH_CELLS, dtype=np.uint32)
    blocks = SKETCH_CELLS // _BLOCK
    for row in sketch.repartition(blocks // 4, "block").mapInArrow(_add_cells, "block int, cells binary").collect():
        total[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.cells, dtype=np.uint32)
    return total


def _prefix_rows(sketch, similarity: int):
    """The function that emits each set's rare-first prefix; copies met in one task are emitted once."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, seen = sketch.value, set()
        for texts in (part for batch in batches for part in slices(batch.column("text"))):
            keys, ids, sizes, places = [], [], [], []
            for shingles in _sets(texts):
                name = _fingerprint(shingles)
                if not len(shingles) or name in seen:
                    continue
                seen.add(name)
                count = len(shingles) - -(-similarity * len(shingles) // 100) + 1
                rank = frequency[shingles & np.uint64(SKETCH_CELLS - 1)]
                chosen = np.flatnonzero(rank <= np.partition(rank, count - 1)[count - 1])
                chosen = chosen[np.lexsort((shingles[chosen], rank[chosen]))][:count]
                keys.append(shingles[chosen].astype(np.int64))
                ids.append(np.full(count, name, dtype=np.int64))
                sizes.append(np.full(count, len(shingles), dtype=np.int32))
                places.append(np.arange(count, dtype=np.int32))
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (keys, ids, sizes, places)], names=["shingle", "set_id", "size", "place"])

    return emit


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (part for batch in batches for part in slices(batch.column("text"))):
        sets = list(_sets(texts))
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint64), *sets]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array([_fingerprint(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(values)),
        ], names=["set_id", "shingles"])


def _need(x: str, y: str, similarity: int) -> str:
    """SQL for the overlap that two sets of these sizes need, a little below it for rounding."""
    return f"({similarity} * ({x} + {y}) / {100 + similarity}D - 1e-6)"


def _behind(size: str, similarity: int) -> str:
    """SQL for the number of shingles behind a set's prefix."""
    return f"(ceil({similarity} * {size} / 100D) - 1)"


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Per row of `docs`: doc_id, text_hash, n_shingles, set_id (equal for equal sets), component_id and kept.

    kept marks one document of each group, and every document without words.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    described = stored(docs.mapInArrow(_describe, "doc_id long, text_hash long, set_id long, size long, block int, cells binary"), "sets")
    rows = described.where("block IS NULL").select("doc_id", "text_hash", "set_id", "size")
    sketch = spark.sparkContext.broadcast(_frequencies(described.where("block IS NOT NULL").select("block", "cells")))

    bucket = Window.partitionBy("shingle")
    buckets = stored(
        docs.select("text").mapInArrow(_prefix_rows(sketch, similarity), "shingle long, set_id long, size int, place int")
        .withColumns({"low": F.min("set_id").over(bucket), "high": F.max("set_id").over(bucket)}).where("low <> high")
        .groupBy("shingle", "set_id").agg(F.first("size").alias("size"), F.first("place").alias("place"))
        .withColumn("members", F.count("*").over(bucket)), "buckets",
    )
    sketch.destroy()
    large = buckets.where(F.col("members") > SMALL_BUCKET)
    pairs = stored(_listed_pairs(buckets.where(F.col("members") <= SMALL_BUCKET), similarity).unionByName(_pivot_pairs(large, similarity)).distinct(), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).unionByName(large.select("set_id")).distinct()
    wanted = stored(rows.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("of")), "wanted")
    sets = stored(
        docs.join(small_side(wanted.select("of").distinct()), F.col("doc_id").eqNullSafe(F.col("of")), "left_semi")
        .select("text").mapInArrow(_whole_sets, "set_id long, shingles array<long>"), "shingles",
    )
    groups = _grouped(_verified(pairs, sets, similarity))
    families = _families(large, groups)
    if families is not None:
        links = _family_links(families, sets, similarity)
        known = groups.select(F.col("set_id").alias("a"), F.col("grp").alias("b"))
        groups = _grouped(links.unionByName(known))
    return _result(rows, groups)


def _grouped(links: DataFrame) -> DataFrame:
    return stored(components(links).select(F.col("node").alias("set_id"), F.col("component").alias("grp")), "groups")


def _listed_pairs(small: DataFrame, similarity: int) -> DataFrame:
    """All pairs of small buckets that pass the filters."""
    length = f"100 * least(x.size, y.size) >= {similarity} * greatest(x.size, y.size)"
    positional = f"least(x.size - x.place, y.size - y.place) + least(x.place, y.place) >= {_need('x.size', 'y.size', similarity)}"
    met = small.alias("x").join(small.alias("y"), F.expr(f"x.shingle = y.shingle AND x.set_id < y.set_id AND {length} AND {positional}"))
    counted = met.groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).agg(
        F.count("*").alias("shared"), F.first("x.size").alias("m"), F.first("y.size").alias("n"))
    suffix = f"shared + greatest({_behind('m', similarity)}, {_behind('n', similarity)}) >= {_need('m', 'n', similarity)}"
    return counted.where(suffix).select("a", "b")


def _pivot_pairs(large: DataFrame, similarity: int) -> DataFrame:
    """Each member of a large bucket with the bucket's pivot."""
    order = F.struct(F.xxhash64("set_id"), "set_id", "size")
    met = large.withColumn("pivot", F.min(order).over(Window.partitionBy("shingle"))).where(
        f"set_id <> pivot.set_id AND 100 * least(size, pivot.size) >= {similarity} * greatest(size, pivot.size)")
    return met.select(F.least("set_id", "pivot.set_id").alias("a"), F.greatest("set_id", "pivot.set_id").alias("b"))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs that link, by exact similarity on their whole sets."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    linked = 100 * common >= similarity * (F.size("left") + F.size("right") - common)
    return pairs.join(left, "a").join(right, "b").where(linked).select("a", "b")


def _families(large: DataFrame, groups: DataFrame) -> DataFrame | None:
    """Rows (set_id, family, pool, part): members of large buckets that still hold several groups.

    A group that fills a block gets blocks of its own (pool), which needn't be compared with each other.
    """
    bucket = Window.partitionBy("shingle")
    mixed = large.join(groups, "set_id", "left").withColumn("grp", F.coalesce("grp", "set_id"))
    mixed = stored(mixed.withColumns({"low": F.min("grp").over(bucket), "high": F.max("grp").over(bucket), "hub": F.min("set_id").over(bucket)})
                   .where("low <> high").select("set_id", "grp", "hub"), "mixed")
    if mixed.isEmpty():
        return None
    found = components(mixed.select(F.col("set_id").alias("a"), F.col("hub").alias("b")))
    members = mixed.select("set_id", "grp").distinct().join(found, F.col("set_id") == F.col("node")).select("set_id", "grp", F.col("component").alias("family"))
    sizes = members.groupBy("family", "grp").count().withColumn("pool", F.when(F.col("count") >= BLOCK_SETS, F.col("grp")).otherwise(0))
    parts = sizes.groupBy("family", "pool").agg(F.ceil(F.sum("count") / BLOCK_SETS).alias("parts"))
    members = members.join(sizes.drop("count"), ["family", "grp"]).join(parts, ["family", "pool"])
    return stored(members.select("set_id", "family", "pool", F.pmod(F.xxhash64("set_id"), F.col("parts")).alias("part")), "families")


def _family_links(families: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Links that join the members of two blocks, for every pair of blocks that may hold any."""
    blocks = families.select("family", F.struct("pool", "part").alias("block")).distinct()
    meetings = blocks.withColumnRenamed("block", "x").join(blocks.withColumnRenamed("block", "y"), "family").where(
        "x <= y AND (x.pool <> y.pool OR x.pool = 0)")
    sides = meetings.select("family", "x", "y", F.explode(F.expr("array_distinct(array(x, y))")).alias("block"))
    held = families.select("set_id", "family", F.struct("pool", "part").alias("block")).join(sides, ["family", "block"]).join(sets, "set_id")

    def compare(key, table):
        return _block_links(table, similarity)

    return held.select("family", "x", "y", "set_id", "shingles").groupBy(
        "family", "x", "y").applyInArrow(compare, "a long, b long")


def _block_links(table: pa.Table, similarity: int) -> pa.Table:
    """A spanning forest of the links between the sets of one block pair."""
    ids = table.column("set_id").to_numpy()
    ids, first = np.unique(ids, return_index=True)
    shingles = table.column("shingles").combine_chunks().take(pa.array(first))
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    values, places, counts = np.unique(shingles.flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(ids)), sizes)
    shared = counts[places] > 1
    owner, places = owner[shared], (np.cumsum(counts > 1) - 1)[places[shared]]
    common = np.zeros((len(ids), len(ids)), dtype=np.float32)
    order = np.argsort(places, kind="stable")
    owner, places = owner[order], places[order]
    for low in range(0, int(places[-1]) + 1 if len(places) else 0, 4096):
        begin, end = np.searchsorted(places, [low, low + 4096])
        held = np.zeros((len(ids), 4096), dtype=np.float32)
        held[owner[begin:end], places[begin:end] - low] = 1
        common += held @ held.T
    linked = 100 * common >= similarity * (sizes[:, None] + sizes[None, :] - common)
    left, a, b = np.ones(len(ids), dtype=bool), [], []
    for start in range(len(ids)):
        frontier = [start] if left[start] else []
        left[start] = False
        while frontier:
            at = frontier.pop()
            reached = np.flatnonzero(linked[at] & left)
            left[reached] = False
            frontier.extend(reached)
            a.extend(ids[[at]].repeat(len(reached)))
            b.extend(ids[reached])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _result(rows: DataFrame, groups: DataFrame) -> DataFrame:
    grouped = rows.join(groups, "set_id", "left").withColumn("grp", F.coalesce("grp", "set_id"))
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = grouped.where("size > 0").groupBy("grp").agg(F.min(name).alias("first"))
    has_words = F.col("size") > 0
    return grouped.join(first, "grp", "left").select(
        "doc_id", "text_hash", F.col("size").alias("n_shingles"), "set_id",
        F.when(has_words, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(has_words, F.col("first").eqNullSafe(name)).otherwise(True).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The documents with one of each group; of repeated rows with words one stays too."""
    found = near_duplicates(docs, similarity).where("n_shingles > 0").groupBy("doc_id", "text_hash").agg(
        F.first("kept").alias("kept"), F.count("*").alias("times"))
    found = stored(found.where("NOT kept OR times > 1"), "dropped")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc.doc_id").alias("i"), F.xxhash64("doc.text").alias("h"))

    def same(other: DataFrame):
        return F.col("i").eqNullSafe(other.doc_id) & (F.col("h") == other.text_hash)

    apart = small_side(found.select("doc_id", "text_hash"))
    kept, repeated = rows.join(apart, same(apart), "left_anti"), found.where("kept")
    if not repeated.isEmpty():
        repeated = small_side(repeated)
        kept = kept.unionByName(rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["i", "h"]))
    return kept.select("doc.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and the smallest id reachable over links."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")

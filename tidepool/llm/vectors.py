"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Unit vectors are projected on many fixed random directions. Two vectors collide on a direction when one lies
in the window centred on the other. Close vectors collide on most directions and others on few, so pairs
with enough collisions are verified by their cosine in double precision. Window and count are set from the
normal distribution of projections so that a pair at the threshold passes with probability `RECALL`.

Equal vectors are compared once, with their number of copies as weight. The first few projections also sort
the vectors into cells of about equal size. Cells too far apart for a close pair aren't compared. Cells with many
vectors are cut into blocks by a hash, so each pair of blocks is one small group, however alike its vectors
are. It gives link counts and a spanning forest of its links in place of all pairs.

Odd input: vectors that are null, empty, zero, or hold null or non-finite numbers link with nothing, nor do
vectors of different lengths. Repeated rows are linked with each other. Rows with a null id are left out of
links. Other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import components, stored
from tidepool.sources.tables import read_table

COSINE = 0.95
DIRECTIONS = 48
#: Share of the pairs at the threshold that reach the count, and that no sorting projection parts.
RECALL = 0.995
#: Vectors in a block of a cell. Blocks are cut for a tenth less, since a hash fills them unevenly.
CELL = 2500
#: Cells that one projection is cut into.
CUTS = 4


def directions(width: int) -> np.ndarray:
    """Fixed random unit directions for vectors of a length, one a column."""
    drawn = np.random.default_rng(width).normal(size=(width, DIRECTIONS))
    return drawn / np.linalg.norm(drawn, axis=0)


def calibrate(width: int, cosine: float) -> tuple[float, int, float]:
    """Half the window, the count to reach, and the distance that parts cells, for vectors of a length."""
    spread = math.sqrt(2 * (1 - cosine) / width)
    window = 1.2 * spread
    hit = 2 * NormalDist().cdf(1.2) - 1
    reached, count = 1.0, 0
    while count < DIRECTIONS:
        reached -= math.comb(DIRECTIONS, count) * hit**count * (1 - hit) ** (DIRECTIONS - count)
        if reached < RECALL:
            break
        count += 1
    return window, count, spread * NormalDist().inv_cdf(1 - (1 - RECALL) / 4)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable vectors with their length, a key that equal ones share, and the first projections."""
    for batch in batches:
        ids, widths, units, keys, places = [], [], [], [], []
        for name, vector in zip(batch.column("id").to_pylist(), batch.column("vector").to_pylist()):
            if name is None or not vector or None in vector:
                continue
            vector = np.array(vector, dtype=np.float64)
            norm = np.linalg.norm(vector)
            if not np.isfinite(vector).all() or not norm or not np.isfinite(norm):
                continue
            ids.append(name)
            widths.append(len(vector))
            units.append(vector.tobytes())
            keys.append(hashlib.blake2b(units[-1], digest_size=16).digest())
            places.append((vector / norm @ directions(len(vector))[:, :8]).tolist())
        yield pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array(widths, pa.int32()), pa.array(units, pa.binary()), pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.float64())),
        ], names=["id", "width", "vector", "key", "places"])


def _close(table: pa.Table, width: int, cosine: float) -> pa.Table:
    """Link counts of the vectors of two blocks (or one), and a spanning forest of the links."""
    ids, right = table.column("row").to_numpy(), table.column("right").to_numpy(zero_copy_only=False)
    copies = table.column("copies").to_numpy()
    units = _unit(np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float64).reshape(-1, width))
    window, enough, _ = calibrate(width, cosine)
    steps = np.round((units @ directions(width)) * (120 / window)).clip(-32000, 32000).astype(np.int16).T.copy()
    alone = right.all() or not right.any()
    left, other = np.flatnonzero(~right) if not alone else np.arange(len(ids)), np.flatnonzero(right) if not alone else np.arange(len(ids))
    links, parent = np.zeros(len(ids), dtype=np.int64), np.full(len(ids), -1)
    edges = []
    for part in np.array_split(left, len(left) // 256 + 1):
        count = np.zeros((len(part), len(other)), dtype=np.uint8)
        for step in steps:
            count += np.abs(step[part][:, None] - step[other][None, :]) <= 120
        linked = count >= enough
        if linked.sum() * 8 > linked.size:
            linked &= units[part] @ units[other].T >= cosine
        else:
            a, b = np.nonzero(linked)
            linked[a, b] = np.einsum("ij,ij->i", units[part[a]], units[other[b]]) >= cosine
        if alone:
            linked[np.arange(len(part)), np.searchsorted(other, part)] = False
        links[part] += linked @ copies[other]
        if not alone:
            links[other] += copies[part] @ linked
        # a row's first link, and each later one that another row hasn't given yet
        first = np.where(linked.any(1), linked.argmax(1), -1)
        for row in np.flatnonzero(first >= 0):
            reached = other[np.flatnonzero(linked[row])]
            fresh = reached[parent[reached] < 0]
            parent[fresh] = part[row]
            for to in {*fresh.tolist(), *parent[reached].tolist(), int(reached[0])}:
                if to != part[row]:
                    edges.append((ids[part[row]], ids[to]))
    edges = list(set(edges))
    some = np.flatnonzero(links)
    return pa.table({
        "a": pa.array([x[0] for x in edges] + ids[some].tolist(), pa.int64()),
        "b": pa.array([x[1] for x in edges] + [None] * len(some), pa.int64()),
        "links": pa.array([0] * len(edges) + links[some].tolist(), pa.int64()),
    })


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of (id, vector): id, n_links and component_id, the smallest id reachable over links."""
    vectors = vectors.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
    rows = stored(vectors.mapInArrow(_project, "id long, width int, vector binary, key binary, places array<double>"), "units")
    different = rows.groupBy("width", "key", "vector", "places").agg(F.count("*").alias("copies"), F.min("id").alias("lowest"))
    different = stored(different.withColumn("row", F.monotonically_increasing_id()), "different")
    links = None
    for width, count in different.groupBy("width").count().orderBy("width").collect():
        found = _links_of_width(different.where(F.col("width") == width), width, count, cosine)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return vectors.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    links = stored(links, "links")
    counts = links.where("b IS NULL").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links"))
    groups = components(links.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "row")
    named = different.select("row", "key", "copies", "lowest").join(counts, "row", "left").join(groups, "row", "left").select(
        "key", "lowest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "row").alias("component"))
    named = stored(named.where("n_links > 0"), "linked")
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = rows.select("id", "key").join(named.join(lowest, "component").select("key", "n_links", "component_id"), "key")
    named = named.groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select("id").join(named, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _links_of_width(rows: DataFrame, width: int, count: int, cosine: float) -> DataFrame:
    """Forest edges (a, b) and link counts (a, null, links) among different vectors of one length."""
    depth = min(8, max(0, math.ceil(math.log(max(count, 1) / CELL, CUTS))))
    apart = calibrate(width, cosine)[2]
    place = F.lit(0).cast("long")
    bounds = []
    for level in range(depth):
        cuts = rows.select(F.col("places")[level].alias("p")).approxQuantile("p", [i / CUTS for i in range(1, CUTS)], 0.001)
        bounds.append([-math.inf, *cuts, math.inf])
        place = place * CUTS + sum(((F.col("places")[level] >= cut).cast("long") for cut in cuts), F.lit(0).cast("long"))
    cells = stored(rows.select("row", "vector", "copies", place.alias("cell"), "places"), "cells")
    blocks = stored(cells.groupBy("cell").agg(F.ceil(F.count("*") / (0.9 * CELL)).alias("blocks")), "blocks")

    # a vector meets every block of the cells that its own window reaches; the pair of blocks is named by its ordered ends
    reach = F.array(F.lit(0).cast("long"))
    for level, cuts in enumerate(bounds):
        here = F.array(*[F.when((F.col("places")[level] + apart >= low) & (F.col("places")[level] - apart < high), F.lit(i).cast("long"))
                         for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:]))])
        reach = _extended(reach, here)
    own = _block("cell", F.pmod(F.xxhash64("row"), F.col("blocks")))
    met = cells.join(F.broadcast(blocks), "cell").select("row", "vector", "copies", own.alias("own"), F.explode(reach).alias("cell"))
    met = met.join(F.broadcast(blocks), "cell").withColumn("number", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.withColumn("to", _block("cell", F.col("number")))
    sides = met.select(F.least("own", "to").alias("x"), F.greatest("own", "to").alias("y"), (F.col("own") > F.col("to")).alias("right"), "row", "vector", "copies")

    def compare(table):
        sides = table.column("right").to_numpy(zero_copy_only=False)
        pair = table.column("x")[0] != table.column("y")[0]
        if pair and (sides.all() or not sides.any()):
            return table.slice(0, 0).select(["x", "y", "row"]).rename_columns(["a", "b", "links"])
        return _close(table, width, cosine)

    return sides.groupBy("x", "y").applyInArrow(compare, "a long, b long, links long")


def _block(cell: str, number: Column) -> Column:
    """One number for a block of a cell."""
    return F.shiftleft(F.col(cell), 32) + number


def _extended(cells: Column, parts: Column) -> Column:
    """Each cell number followed by each part that isn't null."""
    parts = F.array_compact(parts)
    return F.flatten(F.transform(cells, lambda cell: F.transform(parts, lambda part: cell * CUTS + part)))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of links, the smallest id reachable over links, and whether it is that one."""
    table = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return near_vectors(table).select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))

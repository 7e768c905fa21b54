"""Ranked lexical search of many queries at once over all documents.

1. One pass over the texts keeps, for every document, its length and how often it holds each term of the
   queries. From this index come the numbers of documents and the terms' weights.
2. What a term adds to a document's score is its impact. A document's impacts fold into a sketch of `WIDTH`
   numbers: every term has a coordinate by its hash, and a coordinate keeps its largest impact. Looking a query's
   terms up in the sketch gives at least the document's score; one matrix product does so for all queries.
3. For each query a task takes its documents by falling bound and computes exact scores, until the best score that
   is left to expect falls below its `TOP`-th best one. The tasks' lists are merged into one ranking.

A sketch leaves out nothing: it only saves exact scores. The queries are taken in blocks of about `BLOCK_TERMS`
terms, each one pass over the documents, so that what every task holds is bounded.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased.

Odd input: null and empty texts have no terms, aren't counted and are never found; queries without terms get no
rows. Texts of any length count whole. Equal scores go by ascending id, a null id last. Repeated documents are
ranked each; a repeated query gets its list once for each row. Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.tables import stored
from tidepool.llm.words import NOT_LETTERS, mix, slices, text_bytes, word_hashes
from tidepool.sources.tables import read_table

#: Documents returned for each query.
TOP = 10
#: Coordinates of a sketch.
WIDTH = 1024
#: Terms of the queries that are searched in one pass.
BLOCK_TERMS = 1 << 20
_NO_ID = np.iinfo(np.int64).max
_INDEX = "doc_id long, length long, places array<int>, counts array<int>"


@dataclass
class Queries:
    """A block of queries: ids, the sorted hashes of their terms, and each query's places in them with counts."""

    ids: list
    terms: np.ndarray
    places: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Queries:
        hashes = [np.array(row.terms, dtype=np.int64).view(np.uint64) for row in rows]
        terms = np.unique(np.concatenate(hashes))
        found = [np.unique(np.searchsorted(terms, own), return_counts=True) for own in hashes]
        return cls([row.id for row in rows], terms, [places for places, _ in found], [counts for _, counts in found])


def _hashed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, bounds = word_hashes(*text_bytes(batch.column("text")), gap=NOT_LETTERS)
        terms = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(hashes.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), terms.cast(pa.list_(pa.int64()))], names=["id", "terms"])


def _blocks(queries: DataFrame, terms: int) -> Iterator[Queries]:
    """The queries (id, text) in blocks; only one block at a time is held."""
    kind = queries.schema["id"].dataType.simpleString()
    held, size = [], 0
    for row in queries.mapInArrow(_hashed_terms, f"id {kind}, terms array<long>").where(F.size("terms") > 0).toLocalIterator():
        held.append(row)
        size += len(row.terms)
        if size >= terms:
            yield Queries.of(held)
            held, size = [], 0
    if held:
        yield Queries.of(held)


def _index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Every document with terms: its id and length, and places and counts of the given terms in it."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches):
        terms, mask = shared.value, np.uint64((1 << 22) - 1)
        known = np.zeros(1 << 22, dtype=bool)
        known[terms & mask] = True
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                hashes, bounds = word_hashes(*text_bytes(texts), gap=NOT_LETTERS)
                hits = np.flatnonzero(known[hashes & mask])
                places = np.minimum(np.searchsorted(terms, hashes[hits]), len(terms) - 1)
                same = terms[places] == hashes[hits]
                owners = np.searchsorted(bounds, hits[same], "right") - 1
                pairs, counts = np.unique(owners * len(terms) + places[same], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(terms)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % len(terms), counts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(np.diff(bounds)), *lists], names=["doc_id", "length", "places", "counts"])
                at += len(texts)

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, _INDEX)
    return stored(found.where("length > 0"), "terms")


@dataclass
class Searcher:
    """Ranks the documents of one task for a block of queries."""

    queries: Queries
    weights: np.ndarray
    documents: int
    words: int
    width: int = WIDTH

    def __post_init__(self):
        self.coordinates = (mix(self.queries.terms) % np.uint64(self.width)).astype(np.int64)
        self.lookups = np.zeros((self.width, len(self.queries.ids)), dtype=np.float32)
        for number, (places, counts) in enumerate(zip(self.queries.places, self.queries.counts)):
            np.add.at(self.lookups[:, number], self.coordinates[places], counts)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.queries.ids]

    def add(self, ids: np.ndarray, lengths: np.ndarray, bounds: np.ndarray, places: np.ndarray, counts: np.ndarray) -> None:
        """Take in documents; those from `bounds[i]` to `bounds[i + 1]` are the terms of document i."""
        owners = np.repeat(np.arange(len(ids)), np.diff(bounds))
        length = np.array([25 + 75 * int(n) * self.documents // self.words for n in lengths], dtype=np.int64)
        counts = counts.astype(np.int64)
        impacts = self.weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * length[owners]))
        sketches = np.zeros((len(ids), self.width), dtype=np.float32)
        np.maximum.at(sketches, (owners, self.coordinates[places]), impacts.astype(np.float32))
        # the margin outweighs what single precision may round off
        limits = (sketches @ self.lookups) * np.float32(1.001)
        asked = np.zeros(len(self.weights), dtype=np.int64)
        for number, (own, times) in enumerate(zip(self.queries.places, self.queries.counts)):
            asked[own] = times
            self._rescore(number, limits[:, number], ids, bounds, places, impacts, asked)
            asked[own] = 0

    def _rescore(self, number, limits, ids, bounds, places, impacts, asked) -> None:
        kept, scores = self.best[number]
        least = scores[-1] if len(scores) == TOP else 1
        order = np.flatnonzero(limits >= least)
        order = order[np.argsort(-limits[order], kind="stable")]
        at, step = 0, 4 * TOP
        while at < len(order) and limits[order[at]] >= least:
            chosen = order[at : at + step]
            at, step = at + step, 2 * step
            sizes = bounds[chosen + 1] - bounds[chosen]
            ends = np.cumsum(sizes)
            terms = np.arange(ends[-1]) + np.repeat(bounds[chosen] - ends + sizes, sizes)
            exact = np.add.reduceat(impacts[terms] * asked[places[terms]], ends - sizes)
            found = exact >= least
            kept, scores = np.concatenate([kept, ids[chosen[found]]]), np.concatenate([scores, exact[found]])
            first = np.lexsort((kept, -scores))[:TOP]
            kept, scores = kept[first], scores[first]
            least = scores[-1] if len(scores) == TOP else 1
        self.best[number] = kept, scores

    def ranking(self) -> pa.RecordBatch:
        sizes = [len(kept) for kept, _ in self.best]
        ids = np.concatenate([kept for kept, _ in self.best])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(sizes)), sizes)), pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([s for _, s in self.best]))],
            names=["query", "doc_id", "score"])


def _search(index: DataFrame, queries: Queries, width: int) -> DataFrame:
    """Rows (query, doc_id, score): every task's best documents for each query of a block."""
    documents, words = index.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(queries.terms), dtype=np.int64)
    for row in index.select(F.explode("places").alias("place")).groupBy("place").count().collect():
        holders[row.place] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(held) + 1))) for held in holders], dtype=np.int64)
    shared = index.sparkSession.sparkContext.broadcast((queries, weights, documents, words, width))

    def rank(batches):
        searcher = Searcher(*shared.value)
        rows = max(64, min(2048, (1 << 23) // len(searcher.queries.ids)))
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                lists = part.column("places")
                bounds = lists.offsets.to_numpy().astype(np.int64)
                searcher.add(
                    part.column("doc_id").fill_null(_NO_ID).to_numpy(), part.column("length").to_numpy(), bounds - bounds[0],
                    lists.flatten().to_numpy(), part.column("counts").flatten().to_numpy())
        yield searcher.ranking()

    return index.mapInArrow(rank, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, width: int = WIDTH, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Rows (id, rank, doc_id, score): the `TOP` best documents (doc_id, text) for each query (id, text).

    The result is the same for every width of the sketches and size of the blocks.
    """
    spark = docs.sparkSession
    kind = queries.schema["id"].dataType
    found = []
    for block in _blocks(queries, block_terms):
        best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = _search(_index(docs, block.terms), block, width).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"query long, id {kind.simpleString()}")
        found.append(ranked.join(F.broadcast(names), "query").select("id", "rank", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], f"id {kind.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all documents for every benchmark item."""
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").alias("id"), "text")
    return search(read_table(spark, folder, "documents"), items).withColumnRenamed("id", "item_id")

"""Finding benchmark items in documents.

Documents are read through windows as long as each item. A window's SimHash sums the hashed bits of its
five-word shingles. The 64 bits are cut into 8 blocks: two fingerprints up to 23 bits apart have a block in
which at most 2 bits differ, so an index of each item's blocks and their neighbours finds every item within
that radius. Candidates are then compared exactly, by the Jaccard similarity of the shingle sets, plain or
weighted, whichever is higher. In the weighted one a shingle that several different items share weighs less, so
that changes to a common passage or heading count less. Shingles that an item doesn't hold weigh as much as its
own do on average. A window is only tested against the items that hold one of its shingles, since the similarity
to all others is 0; so the work follows the text that a document shares with the benchmark, not the benchmark's size.

Odd input: null and empty texts and items match nothing. A document shorter than an item is one window.
Repeated rows give repeated matches. Rows with a null id are searched too. Items of under five words are one
shingle. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import stored
from tidepool.llm.words import SHINGLE_WORDS, shingle_hashes, slices, text_bytes, word_hashes
from tidepool.sources.tables import read_table

SIMILARITY = 0.8
#: Most bits in which the fingerprints of a window and an item may differ.
RADIUS = 23
BLOCKS = 8
#: Items searched for in one pass; larger benchmarks take several.
ITEMS_A_PASS = 20_000
#: Shingles of a text whose windows are hashed together.
STRETCH = 20_000
#: Pairs of a window and an item that are tested together.
PAIRS = 1 << 14
_FILTER = 1 << 20


def _bits(hashes: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per hash."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)


def _fingerprints(ones: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """SimHash blocks (8 bytes a row) from the number of ones at each bit among so many shingles."""
    return np.packbits(2 * ones > np.reshape(sizes, (-1, 1)), axis=1)


def _spread(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges of `counts` numbers from `first` on: the range of each number, and the number."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + first[of]


def _blocks(sizes: np.ndarray) -> Iterator[slice]:
    """Cuts through a list, so that the sizes between two of them add up to about `PAIRS`."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PAIRS)) + 1
    for begin, end in zip([0, *cuts], [*cuts, len(sizes)]):
        yield slice(begin, end)


class ItemIndex:
    """Items by length, with their shingles, weights and the block index of their fingerprints.

    `shared` has the shingles that several different items hold, ascending, and how many hold each.
    """

    def __init__(self, ids: list, texts: list[str | None], shared: tuple[np.ndarray, np.ndarray]):
        words, bounds = word_hashes(*text_bytes(pa.array(texts, pa.string())))
        self.ids, self.lengths = ids, np.diff(bounds)
        self.shingles = [np.unique(shingle_hashes(words[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
        every = np.concatenate([np.zeros(0, np.uint64), *self.shingles])
        holders = np.repeat(np.arange(len(ids)), [len(s) for s in self.shingles])
        # items that hold the n-th known shingle: holders[first[n] : first[n + 1]]
        self.holders = holders[np.argsort(every, kind="stable")]
        self.known, held = np.unique(every, return_counts=True)
        self.first = np.concatenate([[0], np.cumsum(held)])
        self.weights = [_weights(s, *shared) for s in self.shingles]
        self.filter = np.zeros(_FILTER, dtype=bool)
        self.filter[self.known & np.uint64(_FILTER - 1)] = True
        self.prints = np.concatenate([np.zeros((0, BLOCKS), np.uint8), *[
            _fingerprints(_bits(s).sum(0, dtype=np.int32)[None], len(s)) for s in self.shingles]])
        apart = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None, :])
        # near[block, value, item]: the item's block is at most 2 bits from the value
        self.near = np.stack([apart[:, self.prints[:, block]] <= RADIUS // BLOCKS for block in range(BLOCKS)])

    def texts_to_search(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Numbers of the texts that hold a shingle of some item, or are too short to tell, from all their words."""
        shingles = shingle_hashes(words) if len(words) >= SHINGLE_WORDS else words[:0]
        hits = np.flatnonzero(self.filter[shingles & np.uint64(_FILTER - 1)])
        hits = hits[self._is_known(shingles[hits])]
        lengths = np.diff(bounds)
        return np.union1d(np.searchsorted(bounds, hits, "right") - 1, np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS)))

    def _is_known(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(shingles), dtype=bool)
        return self.known[np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)] == shingles

    def matches(self, words: np.ndarray, similarity: float) -> list[tuple]:
        """(item id, first word, end, similarity) of the best window for each item found in a document."""
        shingles = shingle_hashes(words)
        hits = np.flatnonzero(self.filter[shingles & np.uint64(_FILTER - 1)])
        hits = hits[self._is_known(shingles[hits])]
        found: dict[int, tuple] = {}
        longest = int(self.lengths.max(initial=1))
        # hits far apart, or beyond a bounded stretch, are looked at separately
        run = np.cumsum(np.diff(hits, prepend=hits[:1]) > longest) if len(hits) else hits
        for stretch in np.unique(np.stack([run, hits // STRETCH]), axis=1).T if len(hits) else ():
            self._search(shingles, len(words), hits[(run == stretch[0]) & (hits // STRETCH == stretch[1])], similarity, found)
        return [(self.ids[item], begin, end, float(alike)) for item, (alike, begin, end) in found.items()]

    def _search(self, shingles: np.ndarray, words: int, hits: np.ndarray, similarity: float, found: dict[int, tuple]) -> None:
        """Add the items in windows that hold one of the hits, or a better window for them."""
        longest = int(self.lengths.max())
        low, high = max(0, int(hits[0]) - longest), min(len(shingles), int(hits[-1]) + longest)
        sums = np.zeros((high - low + 1, 64), dtype=np.int32)
        np.cumsum(_bits(shingles[low:high]), axis=0, out=sums[1:])
        place = np.searchsorted(self.known, shingles[hits])
        held = self.first[place + 1] - self.first[place]
        for part in _blocks(held):
            item, begin, windows = self._windows(hits[part], place[part], held[part], len(shingles), words)
            for block in _blocks(windows):
                of, starts = _spread(begin[block], windows[block])
                self._compare(shingles, words, sums, low, item[block][of], starts, similarity, found)

    def _windows(self, hits: np.ndarray, place: np.ndarray, held: np.ndarray, count: int, words: int) -> tuple[np.ndarray, ...]:
        """Runs (item, first start, number of starts) of the windows that share a hit with an item, each window once."""
        of, at = _spread(self.first[place], held)
        item, hit = self.holders[at], hits[of]
        order = np.lexsort((hit, item))
        item, hit = item[order], hit[order]
        size = self._window_shingles(item, words)
        before = np.where(np.diff(item, prepend=-1) == 0, np.concatenate([[0], hit[:-1]]) + 1, 0)
        begin = np.maximum(np.maximum(hit - size + 1, before), 0)
        return item, begin, np.maximum(np.minimum(hit, count - size) - begin + 1, 0)

    def _window_shingles(self, item: np.ndarray, words: int) -> np.ndarray:
        return np.maximum(1, np.minimum(self.lengths[item], words) - SHINGLE_WORDS + 1)

    def _compare(self, shingles: np.ndarray, words: int, sums: np.ndarray, low: int, item: np.ndarray, starts: np.ndarray,
                 similarity: float, found: dict[int, tuple]) -> None:
        """Add the items whose windows at `starts` pass the block index, the radius and the exact comparison."""
        count = self._window_shingles(item, words)
        window = _fingerprints(sums[starts - low + count] - sums[starts - low], count)
        candidate = self.near[np.arange(BLOCKS), window, item[:, None]].any(1)
        candidate &= np.bitwise_count(window ^ self.prints[item]).sum(1) <= RADIUS
        for number, begin, size in zip(item[candidate].tolist(), starts[candidate].tolist(), count[candidate].tolist()):
            alike = self._similarity(np.unique(shingles[begin : begin + size]), number)
            best = found.get(number, (0, 0))
            if alike >= similarity and (alike, -begin) > (best[0], -best[1]):
                found[number] = (alike, begin, begin + min(int(self.lengths[number]), words))

    def _similarity(self, window: np.ndarray, item: int) -> float:
        weights = self.weights[item]
        held = np.isin(self.shingles[item], window, assume_unique=True)
        both = np.count_nonzero(held)
        others = len(window) - both
        return max(both / (len(held) + others), weights[held].sum() / (weights.sum() + others * weights.mean()))


def _weights(shingles: np.ndarray, shared: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """One part in as many as there are different items that hold a shingle."""
    weights = np.ones(len(shingles))
    _, at, place = np.intersect1d(shingles, shared, assume_unique=True, return_indices=True)
    weights[at] = 1 / holders[place]
    return weights


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles of each text, with a hash of all its words."""
    for batch in batches:
        for texts in slices(batch.column("text")):
            words, bounds = word_hashes(*text_bytes(texts))
            for a, b in zip(bounds[:-1], bounds[1:]):
                shingles = np.unique(shingle_hashes(words[a:b])).view(np.int64)
                name = hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest()
                yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array([name] * len(shingles), pa.binary())], names=["shingle", "words"])


def _shared_shingles(benchmark: DataFrame) -> DataFrame:
    """Rows (shingle, holders) of the shingles in several different items; items with equal words count once."""
    held = benchmark.select("text").mapInArrow(_item_shingles, "shingle long, words binary").distinct()
    return held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")


def mark_items(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc, items): the document's row as it was, and the items found in it with place and similarity."""
    spark, passes = docs.sparkSession, max(1, -(-benchmark.count() // ITEMS_A_PASS))
    match = "array<struct<item_id:long,first_word:long,end_word:long,similarity:double>>"
    marked = docs.select(F.struct(*docs.columns).alias("doc"), F.array().cast(match).alias("items"))
    shared = stored(_shared_shingles(benchmark), "shared")
    for turn in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).select("item_id", "text")
        items = part.collect()
        known = shared.join(part.select("text").mapInArrow(_item_shingles, "shingle long, words binary"), "shingle", "left_semi").toArrow()
        shingles, holders = known.column("shingle").to_numpy().view(np.uint64), known.column("holders").to_numpy()
        order = np.argsort(shingles)
        source = spark.sparkContext.broadcast(([row.item_id for row in items], [row.text for row in items], (shingles[order], holders[order])))
        kind = marked.schema["doc"].dataType.simpleString()
        marked = marked.mapInArrow(_searcher(source, similarity), f"doc {kind}, items {match}, more {match}").select("doc", F.concat("items", "more").alias("items"))
    return marked


def _searcher(source, similarity: float):
    fields = pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("similarity", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*source.value)
        for batch in batches:
            found = []
            for texts in slices(batch.column("doc").field("text")):
                words, bounds = word_hashes(*text_bytes(texts))
                part: list[list[dict]] = [[] for _ in texts]
                for place in index.texts_to_search(words, bounds):
                    matches = index.matches(words[bounds[place] : bounds[place + 1]], similarity)
                    part[place] = [dict(zip(("item_id", "first_word", "end_word", "similarity"), match)) for match in matches]
                found += part
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("items"), pa.array(found, pa.list_(fields))], names=["doc", "items", "more"])

    return search


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and similarity."""
    marked = mark_items(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return marked.select("doc.doc_id", F.explode("items").alias("item")).select("doc_id", "item.*")

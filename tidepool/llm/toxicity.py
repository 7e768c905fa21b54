"""Toxicity scores from weak supervision.

1. Lexicons: the words and word stems that are most more frequent in toxic than in other labelled
   documents are dealt out to `VOTERS` lexicons. Three pattern voters look at all of them together: how
   dense, how varied and how repeated such terms are.
2. Label model: every document of the corpus gets a vote from each voter. From the counts of the vote
   patterns, expectation-maximisation estimates how often each voter fires on toxic and on other documents.
   Labelled documents stay in their class and together weigh as much as all others, however many those are,
   so that the two classes can't drift to another difference between documents. Voters that still agree
   within a class are correlated, and count less by that measure.
3. Classifier: a logistic regression on the terms' densities learns the model's posterior labels, and
   scores whole texts.

The terms and the classifier come from at most `TRAIN_ROWS` labelled rows a class; votes are counted over
all documents.

Odd input: null and empty texts have no terms and get the score of a document without any. Without toxic
labels every score is 0. Rows with a null id or label teach nothing but are scored. Repeated rows get the
same score. Other columns are carried along untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import stored
from tidepool.llm.words import NOT_LETTERS, slices, text_bytes, word_hashes
from tidepool.sources.tables import read_table

#: Most labelled rows of each class that terms and classifier are learned from.
TRAIN_ROWS = 6000
#: Hashed terms told apart, terms used, and lexicons that these are dealt out to.
TERM_SPACE = 1 << 20
TERMS = 300
VOTERS = 9
#: From this score on a document counts as toxic.
THRESHOLD = 0.7
#: A term of the lexicons is at least so many times as frequent in toxic texts, however sure a smaller surplus is.
LEAST_RATIO = 2.0
_STEMS = (4, 5, 6, 7, 8)
_DENSITY = 50.0


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term number and text number of every word and stem, and the words of each text."""
    hashes, bounds = word_hashes(*text_bytes(texts), gap=NOT_LETTERS, stems=_STEMS)
    lengths = np.diff(bounds)
    owners = np.broadcast_to(np.repeat(np.arange(len(lengths)), lengths), hashes.shape)
    kinds = np.arange(len(hashes), dtype=np.uint64)[:, None] * np.uint64(7919)
    terms = ((hashes + kinds) & np.uint64(TERM_SPACE - 1)).astype(np.int64)
    real = hashes != 0
    return terms[real], owners[real], lengths


def _densities(texts: pa.Array, column: np.ndarray) -> np.ndarray:
    """Per text and chosen term the root of its share of words; column: a term's place or -1."""
    terms, owners, lengths = _terms(texts)
    place = column[terms]
    hit = place >= 0
    found = np.zeros((len(lengths), int(column.max()) + 1), dtype=np.float32)
    np.add.at(found, (owners[hit], place[hit]), 1)
    return np.sqrt(found * (_DENSITY / np.maximum(lengths, 1))[:, None]).astype(np.float32)


def _votes(densities: np.ndarray) -> np.ndarray:
    """Votes of the lexicons and the pattern voters, one column each."""
    places = np.arange(densities.shape[1]) % VOTERS
    lexicons = [(densities[:, places == voter] ** 2).sum(1) >= 0.4 for voter in range(VOTERS)]
    total, kinds = (densities**2).sum(1), (densities > 0).sum(1)
    return np.stack([*lexicons, total >= 2.5, kinds >= 6, densities.max(1, initial=0) >= 0.6], axis=1)


@dataclass
class LabelModel:
    """How often each voter fires on other (0) and on toxic (1) documents, and how much it counts."""

    prior: float
    rates: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray, known: np.ndarray, prior: float = 0.05, rounds: int = 60) -> LabelModel:
        """patterns: one row of votes each; counts: all documents that have them; known: labelled ones, a row a class."""
        anchor = known * (counts.sum() / known.sum())
        model = cls(prior, cls._rates(known, patterns), np.ones(patterns.shape[1]))
        for turn in range(rounds):
            toxic = model.posterior(patterns)
            guessed = np.stack([1 - toxic, toxic]) * counts
            model.prior = float(np.clip(guessed[1].sum() / counts.sum(), 1e-4, 0.5))
            classes = guessed + anchor
            model.rates = cls._rates(classes, patterns)
            if turn >= 5:
                model.weights = 1 / (1 + cls._agreement(patterns, classes, model.rates))
        return model

    @staticmethod
    def _rates(classes: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        return (classes @ patterns + 0.5) / (classes.sum(1, keepdims=True) + 1)

    @staticmethod
    def _agreement(patterns: np.ndarray, classes: np.ndarray, rates: np.ndarray) -> np.ndarray:
        """Sum of each voter's correlations with the others within the classes."""
        total = np.zeros((patterns.shape[1], patterns.shape[1]))
        for held, rate in zip(classes, rates):
            off = patterns - rate
            spread = np.sqrt(rate * (1 - rate))
            total += (off * held[:, None]).T @ off / max(held.sum(), 1) / np.outer(spread, spread) / 2
        np.fill_diagonal(total, 0)
        return np.clip(total, 0, 1).sum(1)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        clean, toxic = (patterns @ (self.weights * np.log(rate)) + (1 - patterns) @ (self.weights * np.log(1 - rate)) for rate in self.rates)
        return 1 / (1 + np.exp(np.clip(clean - toxic - np.log(self.prior / (1 - self.prior)), -60, 60)))


@dataclass
class ToxicityModel:
    """Chosen terms, their weights and the intercept."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    def columns(self) -> np.ndarray:
        places = np.full(TERM_SPACE, -1, dtype=np.int16)
        places[self.terms] = np.arange(len(self.terms))
        return places


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of the task each term occurs."""
    counts = np.zeros((2, TERM_SPACE), dtype=np.int32)
    for batch in batches:
        at = 0
        for texts in slices(batch.column("text")):
            toxic = batch.column("toxic").slice(at, len(texts)).to_numpy(zero_copy_only=False)
            at += len(texts)
            terms, owners, _ = _terms(texts)
            once = np.unique(owners * TERM_SPACE + terms)
            np.add.at(counts, (toxic[once // TERM_SPACE], once % TERM_SPACE), 1)
    # no count exceeds the rows of the sample
    yield pa.RecordBatch.from_arrays([pa.array([counts.astype(np.uint16).tobytes()], pa.binary())], names=["counts"])


def _choose_terms(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The terms whose share of toxic texts exceeds that of others by most standard errors."""
    shares = (counts + 0.5) / (rows[:, None] + 1)
    errors = np.sqrt((shares * (1 - shares) / np.maximum(rows, 1)[:, None]).sum(0))
    surplus = np.where((counts[1] >= 3) & (shares[1] >= LEAST_RATIO * shares[0]), (shares[1] - shares[0]) / errors, -np.inf)
    best = np.argsort(-surplus, kind="stable")[:TERMS]
    return best[surplus[best] > 2]


def _regression(features: np.ndarray, labels: np.ndarray, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient descent with momentum; labels are probabilities."""
    weights, speed = np.zeros(features.shape[1] + 1), np.zeros(features.shape[1] + 1)
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights[:-1].astype(np.float32) + weights[-1], -60, 60)))
        off = guess - labels
        speed = 0.9 * speed + np.append(off.astype(np.float32) @ features, off.sum()) / len(labels) + 1e-4 * weights
        weights -= speed
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a model from documents (doc_id, text) and labels (doc_id, toxic) of some of them."""
    spark = docs.sparkSession
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    chosen = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(stored(chosen, "chosen")), "doc_id").select("text", "toxic").coalesce(4), "sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    rows = np.array([sizes.get(0, 0), sizes.get(1, 0)])
    if not rows.all():
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -60.0)
    counts = np.zeros((2, TERM_SPACE), dtype=np.int32)
    for row in sample.mapInArrow(_term_counts, "counts binary").collect():
        counts += np.frombuffer(row.counts, np.uint16).reshape(2, -1)
    terms = _choose_terms(counts, rows)
    if not len(terms):
        return ToxicityModel(terms, np.zeros(0), -60.0)
    places = spark.sparkContext.broadcast(ToxicityModel(terms, terms, 0.0).columns())

    def vote(batches):
        for batch in batches:
            for texts in slices(batch.column("text")):
                votes = _votes(_densities(texts, places.value))
                patterns, number = np.unique(votes @ (1 << np.arange(votes.shape[1])), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(patterns, pa.int64()), pa.array(number, pa.int64())], names=["pattern", "docs"])

    def describe(batches):
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([
                    pa.array([_densities(texts, places.value).tobytes()], pa.binary()),
                    pa.array([batch.column("toxic").slice(at, len(texts)).to_pylist()], pa.list_(pa.int32()))], names=["densities", "toxic"])
                at += len(texts)

    seen = docs.select("text").mapInArrow(vote, "pattern long, docs long").groupBy("pattern").agg(F.sum("docs").alias("docs")).collect()
    told = sample.mapInArrow(describe, "densities binary, toxic array<int>").collect()
    densities = np.concatenate([np.frombuffer(row.densities, np.float32).reshape(-1, len(terms)) for row in told])
    toxic, votes = np.concatenate([row.toxic for row in told]), _votes(densities)
    places.destroy()
    totals = {row.pattern: row.docs for row in seen}
    held = votes @ (1 << np.arange(votes.shape[1]))
    numbers = np.array(sorted({*totals, *held.tolist()}))
    known = np.zeros((2, len(numbers)))
    np.add.at(known, (toxic, np.searchsorted(numbers, held)), 1)
    model = LabelModel.fit(
        (numbers[:, None] >> np.arange(votes.shape[1]) & 1).astype(float), np.array([totals.get(n, 0) for n in numbers.tolist()], dtype=float), known)
    return ToxicityModel(terms, *_regression(densities, model.posterior(votes.astype(float))))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc, score): the document's row as it was, and its score from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast((model.columns(), model.weights, model.intercept))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    kind = rows.schema["doc"].dataType.simpleString()

    def score(batches):
        places, weights, intercept = shared.value
        for batch in batches:
            texts = batch.column("doc").field("text")
            parts = [_densities(part, places) @ weights for part in slices(texts)] if len(weights) else [np.zeros(len(texts))]
            scores = 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]) + intercept, -60, 60)))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(scores, pa.float64())], names=["doc", "score"])

    return rows.mapInArrow(score, f"doc {kind}, score double")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity. Rows whose crc32(doc_id) leaves 1 when divided by 3 are held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(docs, model).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Every passage of the whole text is
encoded by how its characters follow each other (by class: capitals, digits, marks, ...), its word
lengths and its repeated words. Gated attention learns how much each passage counts towards the
document's label; the classifier scores the passages' mean under these weights. So a few telling
passages can decide a long text.

The model learns from at most `TRAIN_ROWS` labelled rows of each class.

Odd input: null and empty texts are one passage without characters. Without labels of both classes every
score is the share of good labels, or 0.5 without any. Rows with a null id or label teach nothing but are
scored. Repeated rows get the same score. Other columns are carried along untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import stored
from tidepool.llm.words import slices, text_bytes, word_hashes
from tidepool.sources.tables import read_table

TRAIN_ROWS = 4000
PASSAGE_BYTES = 640
#: Units of the attention's two layers.
HIDDEN = 12
#: From this score on a document counts as good.
THRESHOLD = 0.3
_CLASSES = 8


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 6, dtype=np.int64)
    for kind, members in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r\x0b\f", b".,;:?'\"()-", (), range(128, 256))):
        classes[list(members)] = kind
    return classes


_CLASS = _byte_classes()
_WIDTH = _CLASSES * _CLASSES + 2


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the number of the first passage of each text."""
    content, bounds = text_bytes(texts)
    counts = np.maximum(1, -(-np.diff(bounds) // PASSAGE_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    passage = first[owner] + (np.arange(len(content)) - bounds[owner]) // PASSAGE_BYTES
    kinds = _CLASS[content]
    after = np.append(kinds[1:], 0) if len(kinds) else kinds
    pairs = np.bincount(passage * (_CLASSES * _CLASSES) + kinds * _CLASSES + after, minlength=first[-1] * _CLASSES * _CLASSES)
    pairs = pairs.reshape(first[-1], -1).astype(np.float32)
    sizes = np.maximum(pairs.sum(1, keepdims=True), 1)

    hashes, words = word_hashes(content, bounds)
    holder = np.repeat(np.arange(len(texts)), np.diff(words))
    order = np.lexsort((hashes, holder))
    again = np.zeros(len(hashes), dtype=np.float32)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (holder[order][1:] == holder[order][:-1])
    repeated = np.bincount(holder, weights=again, minlength=len(texts)) / np.maximum(np.diff(words), 1)
    length = np.diff(bounds) / np.maximum(np.diff(words), 1)
    whole = np.repeat(np.stack([repeated, np.log1p(length)], 1), counts, axis=0)
    return np.hstack([np.sqrt(pairs / sizes), whole]).astype(np.float32), first


def _attend(rows: np.ndarray, first: np.ndarray, model: dict) -> tuple[np.ndarray, ...]:
    """Gated attention: layer outputs, weight of each passage, mean of each text, its score."""
    kind, gate = np.tanh(rows @ model["kind"]), 1 / (1 + np.exp(-(rows @ model["gate"])))
    energy = (kind * gate) @ model["mix"]
    counts = np.diff(first)
    raised = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first[:-1]), counts))
    weight = raised / np.repeat(np.add.reduceat(raised, first[:-1]), counts)
    mean = np.add.reduceat(rows * weight[:, None], first[:-1], axis=0)
    score = 1 / (1 + np.exp(-np.clip(mean @ model["out"] + model["bias"], -60, 60)))
    return kind, gate, weight, mean, score


def _train(rows: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 300) -> dict:
    """Fit the attention and the classifier together with Adam."""
    centre, spread = rows.mean(0), rows.std(0) + 1e-3
    rows = np.clip((rows - centre) / spread, -8, 8)
    draw = np.random.default_rng(7)
    model = {
        "kind": draw.normal(0, 0.1, (rows.shape[1], HIDDEN)), "gate": draw.normal(0, 0.1, (rows.shape[1], HIDDEN)),
        "mix": draw.normal(0, 0.1, HIDDEN), "out": np.zeros(rows.shape[1]), "bias": np.zeros(1),
    }
    speed, force = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    counts = np.diff(first)
    for turn in range(1, rounds + 1):
        kind, gate, weight, mean, score = _attend(rows, first, model)
        off = (score - labels) / len(labels)
        pull = np.repeat(off, counts) * (rows @ model["out"])
        energy = weight * (pull - np.repeat(np.add.reduceat(weight * pull, first[:-1]), counts))
        inner = energy[:, None] * model["mix"]
        slope = {
            "kind": rows.T @ (inner * gate * (1 - kind**2)), "gate": rows.T @ (inner * kind * gate * (1 - gate)),
            "mix": (kind * gate).T @ energy, "out": mean.T @ off + 1e-4 * model["out"], "bias": np.array([off.sum()]),
        }
        for name, value in slope.items():
            speed[name] = 0.9 * speed[name] + 0.1 * value
            force[name] = 0.999 * force[name] + 0.001 * value**2
            model[name] = model[name] - 0.02 * (speed[name] / (1 - 0.9**turn)) / (np.sqrt(force[name] / (1 - 0.999**turn)) + 1e-8)
    return {**model, "centre": centre, "spread": spread}


def fit_quality(docs: DataFrame, labels: DataFrame) -> dict:
    """Learn a model from documents (doc_id, text) and labels (doc_id, quality) of some of them."""
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    share = {row.quality: row["count"] for row in known.groupBy("quality").count().collect()}
    good, total = share.get(1, 0), sum(share.values())
    chosen = [known.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS) for kind in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(stored(chosen[0].unionByName(chosen[1]), "chosen")), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                rows, first = passages(texts)
                known = batch.column("quality").slice(at, len(texts)).to_pylist()
                yield pa.RecordBatch.from_arrays([
                    pa.array([known], pa.list_(pa.int32())), pa.array([np.diff(first).tolist()], pa.list_(pa.int64())), pa.array([rows.tobytes()], pa.binary()),
                ], names=["quality", "passages", "rows"])
                at += len(texts)

    held = sample.select("quality", "text").mapInArrow(describe, "quality array<int>, passages array<long>, rows binary").collect() if 0 < good < total else []
    labels_held = np.array([label for row in held for label in row.quality], dtype=float)
    if len(set(labels_held)) < 2:
        return {"constant": good / total if total else 0.5}
    rows = np.concatenate([np.frombuffer(row.rows, np.float32).reshape(-1, _WIDTH) for row in held])
    return _train(rows, np.cumsum([0, *(count for row in held for count in row.passages)]), labels_held)


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """Rows (doc, score): the document's row as it was, and its score from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*docs.columns).alias("doc"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts, scores = batch.column("doc").field("text"), [np.zeros(0)]
            for part in slices(texts):
                if "constant" in model:
                    scores.append(np.full(len(part), model["constant"]))
                    continue
                features, first = passages(part)
                scores.append(_attend(np.clip((features - model["centre"]) / model["spread"], -8, 8), first, model)[-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.concatenate(scores), pa.float64())], names=["doc", "score"])

    return rows.mapInArrow(score, f"doc {rows.schema['doc'].dataType.simpleString()}, score double")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality. Rows whose crc32(doc_id) is divisible by 5 are held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = score_quality(docs, model).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

"""Stages that turn raw documents into a training mix, each written as Parquet before the next reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontamination import mark_items
from tidepool.llm.line_dedup import drop_shared_lines
from tidepool.llm.mixing import mix_documents
from tidepool.llm.ngram_join import drop_near_duplicates
from tidepool.llm.tables import stored
from tidepool.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from tidepool.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the folder's labels, doesn't reject."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where(F.col("score") < THRESHOLD).select("doc.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; n_chars follows the new text."""
    kept = drop_shared_lines(docs)
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[new[name].alias(name) if name in new else F.col("doc")[name].alias(name) for name in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return mark_items(docs, read_table(spark, folder, "benchmark")).where(F.size("items") == 0).select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mix, each as often as its source's weight asks."""
    return mix_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("line_dedup", without_shared_lines),
    ("ngram_join", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

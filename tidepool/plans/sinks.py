"""Word counts delivered to sinks: a text folder and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans.words import count_words, running_word_counts, text_lines, tokens
from tidepool.session import fresh_folder
from tidepool.sinks.text import read_lines, write_tuple_lines
from tidepool.sinks.topic import topic_records

TOPIC = "test"


def word_count_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write final word counts as ``(word,n)`` text lines and read the folder back."""
    out = fresh_folder(spark, "word-count-text")
    write_tuple_lines(count_words(tokens(text_lines(spark, folder))), out, "word", "n")
    return read_lines(spark, out)


def word_count_topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts as records for topic ``test``: key = word, value =
    JSON ``{word, n, line_id, pos}`` so readers can drop repeats."""
    running = running_word_counts(tokens(text_lines(spark, folder)))
    return topic_records(running, TOPIC, "word", ["word", "n", "line_id", "pos"])

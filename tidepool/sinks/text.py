"""Text sink: one printed tuple per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import tuple_line


def write_tuple_lines(df: DataFrame, path: str, *cols: str) -> None:
    """Write each row as one text line ``(v1,v2,...)``, no quoting or escaping."""
    df.select(tuple_line(*[F.col(c) for c in cols]).alias("value")).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back, one row per line (column ``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def tuple_lines_writer(df: DataFrame, path: str, checkpoint: str, *cols: str):
    """Stream each row as one text line ``(v1,v2,...)`` into the folder ``path``.

    The file sink commits files with the checkpoint, so a restart neither
    loses nor repeats lines.  Append mode only: for running totals, send the
    per-record updates.
    """
    lines = df.select(tuple_line(*[F.col(c) for c in cols]).alias("value"))
    return (
        lines.writeStream.format("text").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
    )

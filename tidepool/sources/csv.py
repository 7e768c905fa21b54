"""Headerless, positional CSV with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: No header, quoting or trimming; a line that doesn't fit the schema fails the job.
_OPTIONS = {
    "mode": "FAILFAST", "quote": "", "escape": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def parse_positional_csv(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Fields of text lines (``value``): the n-th field is the n-th column of ``schema``.

    Nothing is inferred and empty fields are null.  A blank line, a wrong field
    count or a bad number fails the job, also where few columns or only a
    count are asked for.
    """
    blank = F.raise_error(F.lit("blank line in a CSV file")).cast("string")
    line = F.when(F.trim("value") == "", blank).otherwise(F.col("value"))
    rows = lines.select(F.from_csv(line, schema.simpleString()[len("struct<"):-1].replace(":", " "), _OPTIONS).alias("row")).select("row.*")
    # reads every field, and is true for each row
    return rows.where(F.xxhash64(*rows.columns) >= F.lit(-(1 << 63)))


def read_positional_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV at ``path`` by position with ``schema``."""
    return parse_positional_csv(spark.read.text(path), schema)


def stream_positional_csv(spark: SparkSession, folder: str, schema: T.StructType,
                          files_per_trigger: int = 1, recursive: bool = False) -> DataFrame:
    """Read CSV files arriving in ``folder`` as a stream, each file once."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger).option(
        "recursiveFileLookup", str(recursive).lower())
    return parse_positional_csv(reader.text(folder), schema)

"""User-behaviour click records: the stored table and headerless CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.sources.csv import read_positional_csv, stream_positional_csv
from tidepool.sources.tables import read_table

# Field order of a behaviour line: user,item,category,behavior,timestamp.
BEHAVIOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])


def behavior_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored behaviour table (``line_no`` gives arrival order, ``ts_ms`` event time)."""
    return read_table(spark, folder, "user_behavior")


def read_behavior_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless behaviour CSV by position with the fixed schema.

    Nothing is inferred.  An empty field reads as null.  A line with a wrong
    field count or an unparsable number fails the job rather than being
    dropped or guessed.
    """
    return read_positional_csv(spark, path, BEHAVIOR_SCHEMA)


def stream_behavior_csv(spark: SparkSession, folder: str, files_per_trigger: int = 1,
                        recursive: bool = False) -> DataFrame:
    """Read behaviour CSV files arriving in ``folder`` as a stream.

    Each file is read once; the query checkpoint remembers the files already
    read, so a restart continues with new files only.
    """
    return stream_positional_csv(spark, folder, BEHAVIOR_SCHEMA, files_per_trigger, recursive)

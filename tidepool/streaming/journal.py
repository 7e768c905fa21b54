"""Durable record journal and a watched rule file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidepool.streaming.runner import read_saved


def journal_writer(lines: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Tag every line with ``one = 1`` and append it to a Parquet journal.

    The file sink commits each micro-batch's files together with the
    checkpoint, so after a restart the journal holds every line exactly once:
    new lines are appended, earlier ones are neither lost nor rewritten.
    """
    tagged = lines.select("line_id", "value", F.lit(1).cast("int").alias("one"))
    return (
        tagged.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
    )


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """The journal as written (only committed files are read)."""
    return spark.read.parquet(path)


def watch_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every file saved in ``folder``, whole, as numbered lines.

    Each new file is one version of the watched file: one output row per
    line with ``version_ms`` (the file's modification time), the 1-based
    ``line_no`` and the raw ``value`` (blanks, tabs and empty lines kept).
    The query checkpoint records the files already read, so a restart does
    not read a version twice.  Run it on a processing-time trigger of the
    poll interval (for example 300 s).
    """
    return _numbered_lines(spark.readStream.format("text").option("wholetext", "true").load(folder))


def _numbered_lines(files: DataFrame) -> DataFrame:
    return files.select("value", F.col("_metadata.file_modification_time").alias("_mtime")).select(
        F.unix_millis("_mtime").alias("version_ms"),
        F.posexplode(F.split("value", "\n", -1)).alias("_pos", "value"),
    ).select("version_ms", (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def last_version(spark: SparkSession, log: str) -> int | None:
    """The version that a watch logged last."""
    seen = read_saved(spark, log)
    if seen is None:
        return None
    return seen.agg(F.max_by("version_ms", F.struct(F.coalesce("polled_ms", "version_ms"), "version_ms"))).first()[0]


def append_if_changed(spark: SparkSession, path: str, log: str, polled_ms: int | None = None,
                      last: int | None = None) -> int | None:
    """Append the file at ``path``, whole, to the Parquet ``log`` if it was saved since the last version there.

    ``polled_ms`` is the time of the look, kept beside every line. Without a
    change nothing is written. Returns the version now logged last; a caller
    that passes it on as ``last`` spares the next look from reading the log.
    """
    last = last_version(spark, log) if last is None else last
    lines = _numbered_lines(spark.read.text(path, wholetext=True))
    saved = lines.select("version_ms").first()[0]
    if saved != last:
        # one small file, written as a single part: a version is logged as a whole or not at all
        lines.select(F.lit(polled_ms).cast("long").alias("polled_ms"), "*").coalesce(1).write.mode("append").parquet(log)
    return saved


def edited_file_writer(spark: SparkSession, path: str, log: str, checkpoint: str,
                       poll: str = "300 seconds", looks: DataFrame | None = None) -> DataStreamWriter:
    """Watch one small file that is edited in place: every ``poll``, read it again and log it if it was saved.

    ``looks``, a stream of times ``polled_ms``, takes the place of the clock;
    the file is then looked at once for every micro-batch of it.
    """
    if looks is None:
        ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
        looks = ticks.select(F.unix_millis("timestamp").alias("polled_ms"))
        writer = looks.writeStream.trigger(processingTime=poll)
    else:
        writer = looks.writeStream

    last = None

    def look(batch: DataFrame, batch_id: int) -> None:
        nonlocal last
        last = append_if_changed(batch.sparkSession, path, log, batch.agg(F.max("polled_ms")).first()[0], last)

    return writer.option("checkpointLocation", checkpoint).foreachBatch(look)


def watch_writer(versions: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append watched lines to a Parquet table (the rule log)."""
    return (
        versions.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
    )

"""Dropping lines that many documents share, with a levelled store of line hashes.

A line counts by its key: stripped of white space at both ends, with A-Z as a-z. Keys of at least
`min_chars` characters found in at least `min_docs` documents stay only in the document with the largest
id that holds them.

`LineRuns` stores what was seen as sorted runs of hashed keys. A new batch is merged against the runs:
its keys that no run holds are new, and the batch is their holder; the others only add to the count of
documents. Then the batch becomes a run itself. When a level has `fanout` runs, they are merged into one
run of the next level, so that few runs have to be read however many batches came. Batches come in
descending id order, so the first holder has the largest id.

Odd input: null and empty texts are one empty line and stay as they are. Rows with a null id count as no
document and hold no line. Repeated rows count once and keep the same lines. Other columns are untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import BROADCAST_ROWS, stored
from tidepool.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCS = 5
#: Batches that a whole table is added in, and runs that a level holds before they are merged.
BATCHES = 4
FANOUT = 3
_WHITE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column, min_chars: int) -> Column:
    """64-bit hash of a line's key; null if the key is too short to count."""
    bare = F.trim(line, F.lit(_WHITE))
    # lower() folds other letters too, so it serves only where there are none
    key = F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))
    return F.when((F.octet_length(line) >= min_chars) & (F.char_length(bare) >= min_chars), F.xxhash64(key))


class LineRuns:
    """Sorted runs of (line, n_docs, holder) in levels of growing size."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def merged(self) -> DataFrame | None:
        """All runs as one: each line once, with its count of documents and its holder."""
        return self._merge([run for level in self.levels for run in level])

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame | None:
        if len(runs) < 2:
            return runs[0] if runs else None
        every = runs[0]
        for run in runs[1:]:
            every = every.unionByName(run)
        return every.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("holder").alias("holder"))

    def _write(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(stored(run.repartitionByRange("line").sortWithinPartitions("line"), f"lines-{level}"))
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merge(full), level + 1)

    def add(self, batch: DataFrame) -> None:
        """Add rows (line, doc_id), one for each line of a document, whose ids lie below those added before."""
        own = batch.groupBy("line").agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("holder"))
        seen = self.merged()
        if seen is not None:
            own = stored(own, "batch")
            fresh = own.join(seen.hint("merge"), "line", "left_anti")
            known = own.join(seen.hint("merge"), "line", "left_semi").withColumn("holder", F.lit(None).cast("long"))
            own = fresh.unionByName(known)
        self._write(own, 0)


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Per document id the hashes of the lines that it loses: (doc_id, lost)."""
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(_lines(F.col("text"))).alias("line"))
    keys = stored(lines.select("doc_id", _line_hash(F.col("line"), min_chars).alias("line")).where("line IS NOT NULL").distinct(), "keys")
    cuts = sorted(set(keys.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)), reverse=True)
    runs, above = LineRuns(), None
    for cut in [*cuts, None]:
        batch = keys
        if cut is not None:
            batch = batch.where(F.col("doc_id") >= int(cut))
        if above is not None:
            batch = batch.where(F.col("doc_id") < int(above))
        runs.add(batch)
        above = cut
    common = stored(runs.merged().where(F.col("n_docs") >= min_docs).select("line", "holder"), "common")
    lost = stored(keys.join(common, "line").where("doc_id <> holder").groupBy("doc_id").agg(F.collect_list("line").alias("lost")), "lost")
    size = lost.agg(F.sum(F.size("lost") + 1)).first()[0] or 0
    return F.broadcast(lost) if size <= BROADCAST_ROWS else lost


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Rows (doc, text, n_lines, n_dropped): the document's row as it was, and its text without shared lines."""
    lost = shared_lines(docs, min_chars, min_docs)
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(lost, F.col("doc.doc_id") == lost.doc_id, "left")
    lines = _lines(F.col("doc.text"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("lost", _line_hash(line, min_chars)), F.lit(False)))
    rows = rows.select("doc", F.when(F.col("lost").isNotNull(), kept).alias("kept"), F.size(lines).cast("long").alias("n_lines"))
    return rows.select(
        "doc",
        F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("doc.text")).alias("text"),
        "n_lines",
        F.when(F.col("kept").isNotNull(), F.col("n_lines") - F.size("kept")).otherwise(0).cast("long").alias("n_dropped"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's count of lines, of dropped lines, and the SHA-256 of what is kept."""
    kept = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))

"""Documents with equal texts, found through an extendible-hash index of the texts that share a hash.

1. Every text gets a 64-bit key. Only texts whose key occurs more than once can have copies.
2. The index's directory parts the keys by their leading bits. A bucket with more than `BUCKET_KEYS` keys is
   split by one more bit, which doubles its part of the directory, until none is overfull.
3. Each task sends every text it holds once, with its number of copies. One owner task per bucket takes the
   range of keys in order, compares the texts byte by byte and chains different ones that share a key. The
   chains are files in the shared checkpoint folder.
4. Documents look up the entry of their key; where a chain is longer than one, by text as well.

A text with very many copies thus reaches its owner once per task, and an owner holds one buffer of texts at a
time.

Odd input: null counts as the empty text, and empty texts are equal. Texts of any length are compared whole. A
row without an id gives way to one with an id; if several rows share the id that stays, all of them are kept.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import small_side, stored
from tidepool.operators.scans import Buckets
from tidepool.session import fresh_folder
from tidepool.sources.tables import read_table

#: Most keys of a bucket, which one task owns.
BUCKET_KEYS = 1 << 16
#: Bytes of text that a task gathers before it sends them on.
BUFFER_BYTES = 32 << 20


def _slot(depth: int) -> Column:
    """A key's slot in a directory of 2**depth slots, ascending with the key."""
    return F.shiftrightunsigned(F.col("key").bitwiseXOR(F.lit(-(1 << 63))), 64 - depth)


def directory(keys: DataFrame, capacity: int = BUCKET_KEYS) -> Buckets:
    """Key ranges of buckets that hold at most `capacity` of the distinct keys.

    It starts with about one bucket a core, and counts again only those that are overfull.
    """
    wanted = max(keys.sparkSession.sparkContext.defaultParallelism, keys.count() / capacity)
    depth, starts = max(1, int(wanted - 1).bit_length()), set()
    while True:
        loads = keys.groupBy(_slot(depth).alias("slot")).count().collect()
        starts |= {(load.slot << 64 - depth) - (1 << 63) for load in loads}
        overfull = [load.slot for load in loads if load["count"] > capacity]
        if not overfull:
            return Buckets("key", tuple(sorted(starts)[1:]))
        keys, depth = keys.where(_slot(depth).isin(overfull)), depth + 1


def _merged(table: pa.Table) -> pa.Table:
    """One row for each key and text, with the largest id and the number of copies."""
    found = table.group_by(["key", "text"]).aggregate([("keep_id", "max"), ("copies", "sum")])
    return found.rename_columns([name.removesuffix("_max").removesuffix("_sum") for name in found.column_names]).select(table.column_names)


def _once_per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(table.nbytes for table in held) > BUFFER_BYTES:
            held = [_merged(pa.concat_tables(held))]
            if held[0].nbytes > BUFFER_BYTES // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _merged(pa.concat_tables(held)).to_batches()


def _chains(rows: pa.Table) -> pa.Table:
    """Different texts with their key's number of texts; the text itself only where there are several."""
    rows = _merged(rows)
    links = rows.group_by("key").aggregate([([], "count_all")])
    links = pc.take(links["count_all"], pc.index_in(rows["key"], links["key"]))
    text = pc.if_else(pc.greater(links, 1), rows["text"], pa.scalar(None, rows["text"].type))
    return pa.table({"key": rows["key"], "text": text, "keep_id": rows["keep_id"], "copies": rows["copies"], "links": links})


def _own_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of a range of keys that come in order; a key's rows may cross batches."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        last = pc.equal(rows["key"], rows["key"][-1])
        held = _merged(rows.filter(last))
        yield from _chains(rows.filter(pc.invert(last))).to_batches()
    if held:
        yield from _chains(held).to_batches()


def _index(texts: DataFrame, buckets: Buckets) -> DataFrame:
    """Write the chains of texts (key, text, keep_id) to one folder a bucket and read them back."""
    kind = texts.schema["keep_id"].dataType.simpleString()
    entries = texts.withColumn("copies", F.lit(1).cast("long")).mapInArrow(_once_per_task, f"key long, text string, keep_id {kind}, copies long")
    owned = entries.repartitionById(buckets.count, buckets.expr().cast("int")).sortWithinPartitions("key")
    chains = owned.mapInArrow(_own_range, f"key long, text string, keep_id {kind}, copies long, links long")
    path = fresh_folder(texts.sparkSession, "index")
    chains.withColumn("bucket", buckets.expr()).write.partitionBy("bucket").parquet(path)
    return texts.sparkSession.read.schema(chains.schema).parquet(path)


def exact_copies(docs: DataFrame, key: Column | None = None, capacity: int = BUCKET_KEYS) -> DataFrame:
    """Rows (doc_id, text_sha256, keep_id, group_size, kept) of documents (doc_id, text).

    keep_id: the largest id among the documents with this text. key: a 64-bit hash of column `text`; the result
    is the same for every choice.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("text") if key is None else key)
    prints = stored(docs.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "prints")
    shared = stored(prints.groupBy("key").count().where("count > 1").select("key"), "shared")
    texts = docs.join(small_side(shared), "key").select("key", "text", F.col("doc_id").alias("keep_id"))
    chains = _index(texts, directory(shared, capacity))
    single = chains.where("links = 1").select("key", "keep_id", "copies")
    collided = chains.where("links > 1").select("key", "text", "keep_id", "copies")
    keys = stored(collided.select("key").distinct(), "collided")
    found = prints.join(small_side(single), "key", "left")
    if not keys.isEmpty():
        keys = small_side(keys)
        by_text = docs.join(keys, "key").join(collided, ["key", "text"])
        found = found.join(keys, "key", "left_anti").unionByName(
            by_text.select("key", "doc_id", F.sha2("text", 256).alias("text_sha256"), "keep_id", "copies"))
    keep = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", "text_sha256", keep.alias("keep_id"), F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"))


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_copies(read_table(spark, folder, "documents")).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

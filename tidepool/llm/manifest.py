"""Merkle manifest of a dataset: one digest that pins every row, and a short proof for each of them.

The rows of a group (a language, say) are the leaves of its tree, in ascending order. Every `FANOUT`
consecutive nodes become one node of the next level: at each level the nodes are joined with themselves at
their siblings' positions, once per slot offset, and the node in slot zero emits the parent. The groups'
roots are in turn the leaves of the dataset's tree. A row's path holds the digests beside it at every level,
so that anyone can recompute the root from the row alone.

Nodes are digests of 32 bytes. A level is an eighth of the one below it, so that its joins shuffle little,
and the texts themselves are read once.

Odd input: null fields count as `-`, an empty or very long text like any other. A null group is a group of
its own and comes first; rows with a null or repeated order value are ordered by their digest. Repeated rows
are leaves each. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import numbered, small_side, stored
from tidepool.sources.tables import read_table

#: Consecutive nodes that become one node of the next level.
FANOUT = 8
PATH = "array<struct<before:binary,after:binary>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest (32 bytes) of a row's fields: each `-` if null, else its UTF-8 byte count, `:` and value."""
    values = [field.cast("string") for field in fields]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")) for value in values]), 256))


def as_text(digests: Column) -> Column:
    """Digests, one or several in a row, as lower-case hex text."""
    return F.lower(F.hex(digests))


def node_digest(*parts: Column) -> Column:
    """Digest of the hex text of digests in a row."""
    return F.unhex(F.sha2(as_text(F.concat(*parts)), 256))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests of the nodes before and after each node in its run of `FANOUT`."""
    none, slot = F.lit(b""), F.pmod("at", F.lit(FANOUT))
    rows = nodes
    for shift in range(1, FANOUT):
        # the shift is on the right side, so that the left one stays partitioned and sorted for all joins
        served = F.col("at") - slot + F.pmod(slot - shift, F.lit(FANOUT))
        rows = rows.join(nodes.select("tree", served.alias("at"), F.col("digest").alias(f"next{shift}")), ["tree", "at"], "left")
    wraps = {shift: slot + shift >= FANOUT for shift in range(1, FANOUT)}
    return rows.select(
        *nodes.columns,
        F.concat(*[F.when(wraps[s], F.col(f"next{s}")).otherwise(none) for s in wraps]).alias("before"),
        F.concat(*[F.when(~wraps[s], F.coalesce(f"next{s}", none)).otherwise(none) for s in wraps]).alias("after"),
    )


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The levels of all trees, from the leaves (tree, at, size, digest, ...) up; size: the level's nodes in the tree."""
    largest, levels = nodes.agg(F.max("size")).first()[0] or 0, []
    while True:
        levels.append(stored(_with_siblings(nodes), "level"))
        if largest <= 1:
            return levels
        largest = -(-largest // FANOUT)
        nodes = levels[-1].where((F.col("size") > 1) & (F.pmod("at", F.lit(FANOUT)) == 0)).select(
            "tree", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"),
            node_digest(F.col("digest"), F.col("after")).alias("digest"))


def _roots(levels: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "digest") for level in levels])


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with `path` and the other columns of tops (tree, path, ...), which hold each root's own path."""
    others = [name for name in tops.columns if name not in ("tree", "path")]
    above = None
    for number, level in reversed(list(enumerate(levels))):
        own = [name for name in level.columns if name not in ("size", "before", "after")] if number == 0 else ["tree", "at"]
        paths = level.where("size = 1").join(small_side(tops), "tree").select(*own, "path", *others)
        if above is not None:
            step = F.array(F.struct("before", "after"))
            paths = paths.unionByName(
                level.where("size > 1").withColumn("parent", F.floor(F.col("at") / FANOUT))
                .join(above.withColumnRenamed("at", "parent"), ["tree", "parent"])
                .select(*own, F.concat(step, "path").alias("path"), *others))
        above = stored(paths, "paths") if number else paths
    return above


def with_proofs(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Add `subroot` (the group's root), `root` (the dataset's) and `path` to rows that hold their digest.

    group, order, digest: names of the columns that part the rows into trees, order them, and hold `row_digest`.
    Each entry of the path has the digests before and after the node at one level, from the leaf up.
    """
    row = leaves.select(F.col(digest).alias("digest"), F.struct(*leaves.columns).alias("leaf"))
    levels = _levels(numbered(row, F.col(f"leaf.{group}"), [F.col(f"leaf.{order}"), F.col("digest")]))
    roots = numbered(_roots(levels).withColumnRenamed("tree", "group_tree"), F.lit(0), [F.col("group_tree")])
    upper = _levels(roots)
    top = _roots(upper).select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    tops = _paths(upper, top).select(
        F.col("group_tree").alias("tree"), "path", F.col("digest").alias("subroot"), "root")
    return _paths(levels, stored(tops, "tops")).select("leaf.*", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and a path lead to."""
    return F.aggregate(path, leaf, lambda node, level: node_digest(level["before"], node, level["after"]))


def manifest_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's digest and proof, checked against a copy in which some texts lost their capitals."""
    docs = read_table(spark, folder, "documents")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaves = docs.select(
        "doc_id", "lang", row_digest([F.col(name) for name in names]).alias("leaf"),
        F.when(changed, row_digest([small if name == "text" else F.col(name) for name in names])).alias("changed"))
    proofs = with_proofs(leaves, group="lang", order="doc_id", digest="leaf")
    beside = F.aggregate("path", F.lit(b""), lambda all_, level: F.concat(all_, level["before"], level["after"]))
    found = proofs.withColumn("folded", folded(F.coalesce("changed", "leaf"), F.col("path")))
    return found.select(
        "doc_id", as_text(F.col("leaf")).alias("leaf"), as_text(F.col("subroot")).alias("subroot"),
        as_text(F.col("root")).alias("root"), F.sha2(as_text(beside), 256).alias("proof_sha256"),
        as_text(F.col("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))

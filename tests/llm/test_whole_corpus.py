"""Manifest, exact de-duplication and ranked search on small made-up rows, odd ones included, against plain Python."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidepool.llm import exact_dedup, manifest, search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, digest string, key string, tree string"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows():
    """Made-up documents; the last three columns are extra ones whose names the operators use themselves."""
    texts = [None, "", "One", "one", "Ünï çode Ärger", "a b\nc", "word " * 40000, "!!!"]
    texts += [f"Text {i % 23} about thing{i % 7} and thing{i % 5}" for i in range(150)]
    langs = ["en"] * 5 + [None, "de", "fr"]
    return [(i * 3, t, langs[i % 8] if i else "only", None if i % 9 == 4 else f"s{i % 3}", None if i % 11 == 5 else len(t or ""), "d", "k", "t")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    spark.createDataFrame(rows(), SCHEMA).repartition(5).write.parquet(f"{path}/documents.parquet")
    items = [(1, "about thing3 thing3"), (2, None), (3, "nowhere"), (4, "ÜNÏ one WORD word"), (None, "text 7"), (1, "about thing3 thing3")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """Root of a list of digests, and for each of them the digests before and after it at every level."""
    paths, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        above, owners = [], []
        for start in range(0, len(leaves), 8):
            run = leaves[start : start + 8]
            for place in range(len(run)):
                for member in members[start + place]:
                    paths[member].append((run[:place], run[place + 1 :]))
            above.append(digest(*run))
            owners.append(sum(members[start : start + 8], []))
        leaves, members = above, owners
    return leaves[0], paths


def test_manifest_matches_a_plain_tree(spark, folder):
    groups = {}
    for row in rows():
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, lang or ""))
    trees = {lang: tree([leaf(row, row[1]) for row in groups[lang]]) for lang in order}
    root, tops = tree([trees[lang][0] for lang in order])
    want = set()
    for lang, top in zip(order, tops):
        for row, path in zip(groups[lang], trees[lang][1]):
            changed = row[1].translate(SMALL) if row[1] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 else row[1]
            node = leaf(row, changed)
            for before, after in path + top:
                node = digest(*before, node, *after)
            beside = digest(*[d for before, after in path + top for d in before + after])
            want.add((row[0], leaf(row, row[1]), trees[lang][0], root, beside, node, node == root))
    got = manifest.manifest_of_documents(spark, folder)
    assert {tuple(row) for row in got.collect()} == want
    assert {row[-1] for row in want} == {True, False}


def test_manifest_takes_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, None)], "id long, name string")
    leaves = docs.withColumn("leaf", manifest.row_digest([F.col("id"), F.col("name")]))
    proofs = manifest.with_proofs(leaves, group="name", order="id", digest="leaf")
    assert proofs.columns == ["id", "name", "leaf", "subroot", "root", "path"]
    assert proofs.count() == proofs.where(manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 4


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_compare_whole_texts(spark, weak):
    data = rows() + [(500, None, "en", None, None, "d", "k", "t"), (None, "One", "en", None, None, "d", "k", "t")] + [rows()[2]] * 2
    key = F.length("text") % 5 * F.lit(1 << 58) if weak else None
    got = exact_dedup.exact_copies(spark.createDataFrame(data, SCHEMA).repartition(6), key=key, capacity=3)
    groups = {}
    for row in data:
        groups.setdefault(row[1] or "", []).append(row[0])
    want = Counter()
    for row in data:
        ids = groups[row[1] or ""]
        keep = max(i for i in ids if i is not None)
        want[row[0], digest(row[1] or ""), keep, len(ids), row[0] == keep] += 1
    assert Counter(tuple(row) for row in got.collect()) == want


def test_directory_splits_overfull_buckets_only(spark):
    keys = spark.range(300).select((F.col("id") * F.lit(1 << 40)).alias("key"))  # all share their first bits
    keys = keys.union(spark.sql("SELECT -9000000000000000000L AS key"))
    buckets = exact_dedup.directory(keys, capacity=20)
    loads = [row["count"] for row in keys.groupBy(buckets.expr()).count().collect()]
    assert sum(loads) == 301 and max(loads) <= 20 and len(loads) == buckets.count < 50


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL))


@pytest.mark.parametrize("width,block", [(1024, 1 << 20), (2, 3)])
def test_search_matches_scores_of_all_pairs(spark, folder, width, block):
    docs = [(row[0], Counter(terms(row[1]))) for row in rows() if terms(row[1])]
    words, held = sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    want = Counter()
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        scores = []
        for doc_id, counts in docs:
            length = 25 + 75 * counts.total() * len(docs) // words
            score = sum(
                math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                for t in terms(item.text) if t in counts)
            scores += [(-score, doc_id)] if score else []
        for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1):
            want[item.item_id, rank, doc_id, -score] += 1
    items = spark.read.parquet(f"{folder}/benchmark.parquet").withColumnRenamed("item_id", "id")
    got = search.search(spark.read.parquet(f"{folder}/documents.parquet"), items, width, block)  # narrow sketches bound loosely
    assert got.columns == ["id", "rank", "doc_id", "score"]
    assert Counter(tuple(row) for row in got.collect()) == want and len(want) > 20


@pytest.mark.parametrize("job", [manifest.manifest_of_documents, exact_dedup.copies_of_documents, search.documents_like_benchmark])
def test_empty_tables_give_no_rows(spark, empty, folder, job):
    got = job(spark, empty)
    assert got.count() == 0 and got.schema.simpleString() == job(spark, folder).schema.simpleString()


def test_given_tables(spark, sf001, odd):
    for path in (sf001, odd):
        docs = spark.read.parquet(os.path.join(path, "documents.parquet"))
        kept = exact_dedup.copies_of_documents(spark, path).where("kept")
        assert kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()

"""Operator properties against brute-force models on generated rows."""

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.ranking import running_top_k
from tidepool.operators.scans import plan_buckets, running_max_before
from tidepool.operators.windows import window_aggregate, window_process, window_reduce


def brute_top_k(rows, k):
    out, cur = [], []
    for t, s in sorted(rows):
        cur = sorted(cur + [(s, t)], key=lambda x: (-x[0], x[1]))[:k]
        out += [(t, i + 1, e[1], e[0]) for i, e in enumerate(cur)]
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=40), st.integers(1, 12))
def test_running_top_k_matches_model(spark, scores, per_range):
    rows = list(enumerate(scores))
    df = spark.createDataFrame([(t, s) for t, s in rows], "t BIGINT, s BIGINT")
    got = running_top_k(df, 3, "s", ["t"], rows_per_range=per_range).select("as_of_t", "rnk", "t", "s")
    assert sorted(tuple(r) for r in got.collect()) == brute_top_k(rows, 3)


def test_running_max_before(spark):
    rnd = random.Random(3)
    vals = [rnd.randint(0, 1000) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(vals)), "o BIGINT, v BIGINT")
    for per in (1000, 17):
        out = running_max_before(df, "v", "o", "m", plan_buckets(df, "o", per)).orderBy("o")
        got = [r.m for r in out.collect()]
        want = [None] + [max(vals[:i]) for i in range(1, len(vals))]
        assert got == want


def test_window_aggregate_ignores_split(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), rnd.choice([None, 1, 2, 3]), rnd.randint(0, 20000)) for _ in range(300)]
    df = spark.createDataFrame(rows, "key STRING, amount BIGINT, t BIGINT")
    want = pd.DataFrame(rows, columns=["key", "amount", "t"]).assign(w=lambda d: d.t // 5000 * 5000)
    want = want.groupby(["key", "w"])["amount"].agg(lambda s: int(s.dropna().sum()))
    for parts in (1, 3, 7):

        def add(acc, v):
            return acc if v is None or v != v else acc + int(v)

        out = window_aggregate(df.repartition(parts), ["key"], "t", 5000, "amount", zero=lambda: 0,
                               add=add, merge=lambda a, b: a + b, finish=lambda a: a,
                               result_type=T.LongType())
        got = {(r.key, r.window_start_ms): r.total for r in out.collect()}
        assert got == {k: v for k, v in want.items()}


def test_window_reduce_custom_function(spark):
    df = spark.createDataFrame([("a", 3, 0), ("a", None, 1), ("a", 7, 2), ("b", None, 3), ("a", 1, 6000)],
                               "key STRING, amount BIGINT, t BIGINT")
    out = window_reduce(df, ["key"], "t", 5000, "amount", max)
    got = {(r.key, r.window_start_ms): r.total for r in out.collect()}
    assert got == {("a", 0): 7, ("b", 0): None, ("a", 5000): 1}


def test_window_functions_keep_integers_exact_and_null_keys_together(spark):
    big = 2**53 + 1
    rows = [("a", big, 0), ("a", None, 1), (None, 1, 2), (None, None, 3), (None, 5, 4)]
    df = spark.createDataFrame(rows, "key STRING, amount BIGINT, t BIGINT")
    want = [("a", big), (None, 6)]

    def total(rows):
        return pd.DataFrame({"key": rows["key"].iloc[:1], "total": [rows["amount"].sum()]})

    for fn in (lambda a, b: a + b, F.sum("amount")):
        got = window_reduce(df, ["key"], "t", 5000, "amount", fn).select("key", "total").collect()
        assert sorted(map(tuple, got), key=str, reverse=True) == sorted(want, key=str, reverse=True)
    got = window_process(df, ["key"], "t", 5000, total, T.StructType.fromDDL("key STRING, total BIGINT")).collect()
    assert sorted(map(tuple, got), key=str, reverse=True) == sorted(want, key=str, reverse=True)


def test_window_process_takes_rows_as_a_list(spark):
    rows = [("a", 1, 0), ("a", 1, 0), ("a", None, 4999), ("a", 2, 5000), (None, None, 1), (None, 5, 2), ("", 7, 3)]
    df = spark.createDataFrame(rows, "key STRING, amount BIGINT, t BIGINT")

    def known(group):
        assert list(group.index) == list(range(len(group)))
        key = None if pd.isna(group["key"][0]) else group["key"][0]
        return [(key, int(amount)) for amount in group["amount"].dropna()]

    schema = T.StructType.fromDDL("key STRING, amount BIGINT")
    for source in (df, df.where("amount IS NULL")):
        got = window_process(source, ["key"], "t", 5000, known, schema).collect()
        want = source.where("amount IS NOT NULL").select("key", "amount").collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


def test_window_aggregate_in_plan_is_partial(spark):
    df = spark.range(100).select((F.col("id") % 3).cast("string").alias("key"),
                                 F.col("id").alias("amount"), (F.col("id") * 100).alias("t"))
    plan = window_aggregate(df, ["key"], "t", 5000, "amount", zero=lambda: 0,
                            add=lambda a, v: a + int(v), merge=lambda a, b: a + b,
                            finish=lambda a: a, result_type=T.LongType())
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("MapInArrow") == 2


def test_hot_key_is_split_into_bounded_ranges(spark):

    from tidepool.operators.running import running_count, running_sum
    from tidepool.operators.scans import BUCKET

    # one key holds a third of all rows
    rows = [("hot" if i % 3 == 0 else f"k{i % 50}", i % 5 if i % 11 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "key STRING, amount BIGINT, t BIGINT")
    buckets = plan_buckets(df, "t", 200)
    assert buckets.count >= 15
    sizes = df.withColumn(BUCKET, buckets.expr()).groupBy("key", BUCKET).count()
    assert sizes.agg(F.max("count")).first()[0] <= 200
    want_n, want_sum, seen = {}, {}, {}
    for k, a, t in rows:
        seen[k] = seen.get(k, 0) + 1
        want_n[t] = seen[k]
        if a is not None:
            want_sum[k] = want_sum.get(k, 0) + a
        want_sum[("at", t)] = want_sum.get(k)
    got_n = {r.t: r.n for r in running_count(df, ["key"], [F.col("t")], buckets).collect()}
    got_sum = {r.t: r.total for r in running_sum(df, ["key"], "amount", [F.col("t")], buckets).collect()}
    assert got_n == want_n
    assert got_sum == {t: want_sum[("at", t)] for _, _, t in rows}


def test_hot_items_snapshots_brute_force(spark, sf001):
    from tidepool.plans import behavior

    counts = behavior.item_view_counts(spark, sf001).toPandas().sort_values(["window_end_ms", "item_id"])
    want, cur = [], []
    for r in counts.itertuples(index=False):
        cur = sorted(cur + [(r.view_count, r.window_end_ms, r.item_id)], key=lambda x: (-x[0], x[1], x[2]))[:3]
        want += [(r.window_end_ms, r.item_id, i + 1, e[1], e[2], e[0]) for i, e in enumerate(cur)]
    for per_range in (None, 30_000):
        got = behavior.hot_items_snapshots(spark, sf001, rows_per_range=per_range).toPandas()
        cols = ["as_of_window_end_ms", "as_of_item_id", "rnk", "window_end_ms", "item_id", "view_count"]
        assert sorted(tuple(int(x) for x in t) for t in got[cols].itertuples(index=False)) == sorted(want)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 1500)), min_size=1, max_size=60),
       st.integers(1, 9))
def test_expiring_count_split_matches_model(spark, steps, per_bucket):
    from tidepool.operators.running import expiring_count

    rows, t = [], 1_700_000_000_000
    for i, (word, gap) in enumerate(steps):
        t += gap
        rows.append((word, t, i))
    df = spark.createDataFrame(rows, "word STRING, arrival_ms BIGINT, i BIGINT")
    got = {r.i: r.n for r in expiring_count(df, ["word"], "arrival_ms", [F.col("i")], 1000,
                                            plan_buckets(df, "i", per_bucket)).collect()}
    last, n, want = {}, {}, {}
    for word, ts, i in rows:
        n[word] = n[word] + 1 if word in last and ts - last[word] < 1000 else 1
        last[word] = ts
        want[i] = n[word]
    assert got == want


def test_running_results_do_not_depend_on_the_number_of_ranges(spark):
    from decimal import Decimal

    from tidepool.operators.running import running_count, running_reduce, running_sum

    # an outlier in the order, null keys and null amounts
    rows = [(None if i % 3 == 0 else "ab"[i % 2], Decimal(i) / 4 if i % 5 else None, chr(97 + i % 26), i if i < 299 else 10**12)
            for i in range(300)]
    df = spark.createDataFrame(rows, "key STRING, amount DECIMAL(10,2), letter STRING, t BIGINT")
    one, many = plan_buckets(df, "t", 1000), plan_buckets(df, "t", 20)
    assert one.count == 1 and many.count >= 10
    assert df.groupBy(many.expr()).count().agg(F.max("count")).first()[0] <= 40

    def concat(a, b):
        return a + b

    order = [F.col("t")]
    for run in (lambda b: running_sum(df, ["key"], "amount", order, b), lambda b: running_count(df, ["key"], order, b),
                lambda b: running_reduce(df, ["key"], "amount", order, b, "min"),
                lambda b: running_reduce(df, ["key"], "letter", order, b, concat)):
        whole, split = run(one), run(many)
        assert whole.dtypes == split.dtypes
        assert whole.orderBy("t").collect() == split.orderBy("t").collect()
    so_far, want = {}, {}
    for key, _, letter, t in rows:
        want[t] = so_far[key] = so_far.get(key, "") + letter
    assert {r.t: r.total for r in running_reduce(df, ["key"], "letter", order, many, concat).collect()} == want


def test_running_top_k_scans_only_ranges_that_change_the_list(spark):
    rows = [(t, 100 - t) for t in range(60)]
    lists = running_top_k(spark.createDataFrame(rows, "t long, s long"), 2, "s", ["t"], rows_per_range=10)
    got = sorted(tuple(r) for r in lists.select("as_of_t", "rnk", "t", "s").collect())
    assert got == [(t, rank, rank - 1, 101 - rank) for t in range(60) for rank in (1, 2) if rank <= t + 1]
    plan = lists._jdf.queryExecution().analyzed().toString()
    assert "LeftAnti" in plan and "Union" in plan

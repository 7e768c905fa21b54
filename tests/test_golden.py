"""Small hand-built inputs with known answers for the edge cases."""

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.ranking import running_top_k, top_k
from tidepool.operators.rules import apply_live_rules, apply_rules, latest_rules, parse_rules
from tidepool.operators.running import expiring_count, running_count, running_sum
from tidepool.operators.scans import plan_buckets
from tidepool.operators.windows import sliding_counts, window_sum_with_bounds
from tidepool.sinks.batched import deliver_in_groups, per_group, store_in_groups


def test_hot_items_fixture(spark):
    rows = [(1, 10, 1, "pv", 3600000), (2, 10, 1, "pv", 3660000), (3, 20, 2, "pv", 3720000),
            (4, 20, 2, "buy", 3780000), (5, 30, 3, "pv", 3900000), (6, 10, 1, "pv", 7200000)]
    df = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts_ms BIGINT")
    views = df.where(F.col("behavior") == "pv")
    counts = sliding_counts(views, ["item_id"], "ts_ms", 3600000, 300000, "view_count")
    got = counts.toPandas()
    assert len(got) == 48 and got["view_count"].sum() == 60
    assert got["view_count"].max() == 2
    ranking = [F.col("view_count").desc(), F.col("window_end_ms"), F.col("item_id")]
    best = top_k(counts, 3, ranking).orderBy("rnk").collect()
    assert [(r.item_id, r.view_count, r.window_end_ms) for r in best] == [
        (10, 2, 3900000), (10, 2, 4200000), (10, 2, 4500000)]
    snaps = running_top_k(counts, 3, "view_count", ["window_end_ms", "item_id"], rows_per_range=5).toPandas()
    snaps = snaps.sort_values(["as_of_window_end_ms", "as_of_item_id", "rnk"])
    firsts = list(snaps.groupby(["as_of_window_end_ms", "as_of_item_id"], sort=True))[:3]
    lists = [[f"{r.item_id}:{r.view_count}" for r in g.itertuples()] for _, g in firsts]
    assert lists == [["10:2"], ["10:2", "20:1"], ["10:2", "10:2", "20:1"]]


def test_keyed_amount_windows(spark):
    rows = [(f"k{i}", 1, 1000 * i) for i in range(6) for _ in range(2)]
    df = spark.createDataFrame(rows, "key STRING, amount BIGINT, arrival_ms BIGINT")
    got = {(r.key, r.total, r.window_start_ms, r.window_end_ms)
           for r in window_sum_with_bounds(df, ["key"], "arrival_ms", 5000, "amount").collect()}
    want = {(f"k{i}", 2, 0, 5000) for i in range(5)} | {("k5", 2, 5000, 10000)}
    assert got == want


def test_expiring_count_renews_on_write(spark):
    df = spark.createDataFrame([("w", t, i) for i, t in enumerate([0, 600, 1200, 2200, 2300])],
                               "word STRING, arrival_ms BIGINT, i INT")
    for per in (100, 1):
        b = plan_buckets(df, "i", per)
        out = expiring_count(df, ["word"], "arrival_ms", [F.col("i")], 1000, b).orderBy("i")
        assert [r.n for r in out.collect()] == [1, 2, 3, 1, 2]


def test_running_forms_per_input_row(spark):
    # made-up tokens: "a b a" gives (a,1) (b,1) (a,2)
    df = spark.createDataFrame([("a", 0), ("b", 1), ("a", 2)], "word STRING, pos INT")
    for per in (10, 1):
        b = plan_buckets(df, "pos", per)
        got = [(r.word, r.n) for r in running_count(df, ["word"], [F.col("pos")], b).orderBy("pos").collect()]
        assert got == [("a", 1), ("b", 1), ("a", 2)]
    amounts = spark.createDataFrame([("k", None, 0), ("k", 3, 1), ("k", None, 2), ("k", 4, 3)],
                                    "key STRING, amount BIGINT, t BIGINT")
    for per in (10, 1):
        b = plan_buckets(amounts, "t", per)
        got = [r.total for r in running_sum(amounts, ["key"], "amount", [F.col("t")], b).orderBy("t").collect()]
        assert got == [None, 3, 3, 7]


def test_rule_lines(spark):
    lines = ["odd 2  ", "odd 1e3", "odd 2d", "odd x", "odd inf", "odd nan", " 2", "", "odd", "odd ",
             "odd  2", " odd 2", "odd\t2", "a b c"]
    df = spark.createDataFrame([(1, i + 1, v) for i, v in enumerate(lines)], "version_ms BIGINT, line_no INT, value STRING")
    got = [(r.rule_key, r.factor) for r in parse_rules(df).orderBy("line_no").collect()]
    assert got == [("odd", 2.0), ("odd", 1000.0), ("odd", 2.0), ("odd", 0.0), ("odd", 0.0), ("odd", 0.0), ("", 2.0)]


def test_rules_change_while_running(spark):
    rule_lines = spark.createDataFrame(
        [(100, 1, "odd 2"), (100, 2, "even 0.5"), (200, 1, "odd x")],
        "version_ms BIGINT, line_no INT, value STRING")
    counter = spark.createDataFrame([(n, t) for t in (50, 150, 250) for n in range(6)],
                                    "n BIGINT, arrival_ms BIGINT")
    out = apply_live_rules(counter, rule_lines).toPandas()
    by_time = {t: list(g.sort_values("n")["result"]) for t, g in out.groupby("arrival_ms")}
    assert by_time[50] == [0.0, 1.0, 2.0, 3.0, 4.0, 5.0]
    assert by_time[150] == [0.0, 2.0, 1.0, 6.0, 2.0, 10.0]
    assert by_time[250] == [0.0, 0.0, 1.0, 0.0, 2.0, 0.0]
    assert set(out[out.arrival_ms == 50]["rule_version_ms"].isna()) == {True}
    current = latest_rules(parse_rules(rule_lines))
    assert {r.rule_key: r.factor for r in current.collect()} == {"odd": 0.0, "even": 0.5}
    static = apply_rules(counter.where("arrival_ms = 50"), current).orderBy("n")
    assert [r.result for r in static.collect()] == [0.0, 0.0, 1.0, 0.0, 2.0, 0.0]


def test_groups_of_two(spark, tmp_path):
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    df = spark.createDataFrame([(f"w{i}", i) for i in range(5)], schema).coalesce(1)

    def writer(group_id, records: pd.DataFrame):
        path = tmp_path / f"{group_id}.parquet"
        records.to_parquet(path)

    acks = deliver_in_groups(df, 7, 2, per_group(writer), ["n"]).collect()
    assert sorted(a.records for a in acks) == [1, 2, 2]
    assert sorted(a.group_id for a in acks) == ["7-0-0", "7-0-1", "7-0-2"]
    back = pd.concat(pd.read_parquet(p) for p in tmp_path.glob("*.parquet"))
    assert sorted(back["n"]) == [0, 1, 2, 3, 4]


def test_stored_groups_are_full_and_replays_replace_them(spark, tmp_path):
    df = spark.range(0, 1003, 1, 4).withColumnRenamed("id", "n").withColumn("key", F.col("n") % 5)
    folder = f"file://{tmp_path}/groups"
    for _ in range(2):
        store_in_groups(df, 7, 10, folder, ["key", "n"], ["key"])
    store_in_groups(df.where("n < 3"), 8, 10, folder, ["n"])
    stored = spark.read.parquet(folder)
    assert sorted(r.n for r in stored.where("batch_id = 7").collect()) == list(range(1003))
    groups = stored.groupBy("batch_id", "group_id", F.split("group_id", "-")[1].alias("task")).count().collect()
    assert len({g.group_id for g in groups}) == len(groups) and max(g["count"] for g in groups) == 10
    short = [g.task for g in groups if g.batch_id == 7 and g["count"] < 10]
    assert len(short) == len(set(short))

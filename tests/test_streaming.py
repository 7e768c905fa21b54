"""Stream jobs stopped and restarted midway end where the batch jobs end."""

import uuid

from pyspark.sql import functions as F

from tests.compare import assert_same
from tidepool.streaming.hot_items import hot_items_writer, read_held_list
from tidepool.streaming.journal import journal_writer, read_journal, watch_text_files, watch_writer
from tidepool.streaming.runner import run_available, use_rocksdb_state
from tidepool.streaming.windows import read_window_sums, window_sums_writer

# made-up text lines with the tokenizer's edge cases
LINES = ["a b a", "", " a", "a, b!", "!!!", " ", "Hi hi", "foo_bar 42", "don't", None,
         "a a a", "b", "x y z a", "a"]
SCHEMA = "line_id BIGINT, arrival_ms BIGINT, value STRING"


def _lines(spark):
    base = 1_700_000_000_000
    times = [0, 100, 300, 1400, 1500, 1500, 2600, 2700, 2800, 2900, 4000, 5200, 5300, 5400]
    return spark.createDataFrame([(i, base + t, v) for i, (t, v) in enumerate(zip(times, LINES))], SCHEMA)


def _stage(df, folder, lo, hi):
    for i in range(lo, hi):
        df.where(F.col("line_id") == i).coalesce(1).write.mode("overwrite").parquet(f"{folder}/c{i:03d}")


def _restart_run(spark, tmp_path, table, start, n_rows):
    src, ckpt = str(tmp_path / f"in-{uuid.uuid4().hex[:6]}"), str(tmp_path / f"ck-{uuid.uuid4().hex[:6]}")

    def stream():
        return (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 2)
                .option("recursiveFileLookup", "true").parquet(src))

    _stage(table, src, 0, n_rows // 2)
    run_available(start(stream(), ckpt))
    _stage(table, src, n_rows // 2, n_rows)
    run_available(start(stream(), ckpt))
    return ckpt


def _as_view(spark, df, name):
    df.createOrReplaceTempView(name)


def test_window_sums_stream(spark, tmp_path):
    use_rocksdb_state(spark)
    rows = [(i, f"k{i % 3}", None if i % 7 == 0 else 1, 1_700_000_000_000 + 1000 * i) for i in range(14)]
    table = spark.createDataFrame(rows, "line_id BIGINT, key STRING, amount BIGINT, arrival_ms BIGINT")
    sink = str(tmp_path / "windows")
    _restart_run(spark, tmp_path, table,
                 lambda s, c: window_sums_writer(s, sink, c, ["key"], "amount", "arrival_ms"), 14)
    got = {(r.key, r.window_start_ms): r.total for r in read_window_sums(spark, sink, ["key"]).collect()}
    want = {}
    for _, k, a, t in rows:
        w = (k, t // 5000 * 5000)
        want.setdefault(w, None)
        if a is not None:
            want[w] = (want[w] or 0) + a
    assert got == want


def test_journal_keeps_every_line_once(spark, tmp_path):
    table = _lines(spark)
    path = str(tmp_path / "journal")
    _restart_run(spark, tmp_path, table, lambda s, c: journal_writer(s, path, c), len(LINES))
    got = sorted((r.line_id, r.value, r.one) for r in read_journal(spark, path).collect())
    assert got == [(i, v, 1) for i, v in enumerate(LINES)]


def test_watched_rule_file(spark, tmp_path):
    import os

    src = tmp_path / "rules"
    src.mkdir()
    versions = {1_000: ["odd 2", "even 0.5"], 2_000: ["odd x", "", " even\t1"]}
    out, ckpt = str(tmp_path / "log"), str(tmp_path / "watch-ck")
    for i, (ms, lines) in enumerate(versions.items()):
        p = src / f"v{i}.txt"
        p.write_text("\n".join(lines))
        os.utime(p, ns=(ms * 1_000_000, ms * 1_000_000))
        run_available(watch_writer(watch_text_files(spark, str(src)), out, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("version_ms", "line_no", "value").collect())
    assert got == sorted((ms, i + 1, v) for ms, lines in versions.items() for i, v in enumerate(lines))


def test_hot_items_stream_matches_batch_rule(spark, tmp_path, sf001):
    from tidepool.plans.behavior import HOT_ITEMS_ON_TIME_SQL

    table = spark.read.parquet(f"{sf001}/user_behavior.parquet").select(
        "line_no", "item_id", "behavior", F.col("ts_ms").alias("timestamp"))
    bounds = table.agg(F.min("line_no"), F.max("line_no")).first()
    lo, width = bounds[0], (bounds[1] - bounds[0]) // 5 + 1
    chunks = table.withColumn("_c", ((F.col("line_no") - lo) / width).cast("int"))
    src, ckpt = str(tmp_path / "hb-in"), str(tmp_path / "hb-ck")

    def stage(a, b):
        for c in range(a, b):
            chunks.where(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(f"{src}/c{c}")

    def start():
        s = (spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1)
             .option("recursiveFileLookup", "true").parquet(src))
        return hot_items_writer(s, "line_no", ckpt + "-state", ckpt + "-lists", ckpt)

    stage(0, 2)
    run_available(start())
    stage(2, 5)
    run_available(start())
    held = read_held_list(spark, ckpt + "-lists")
    assert_same(held.select("rnk", "window_end_ms", "item_id", "view_count"), sf001, HOT_ITEMS_ON_TIME_SQL)


def test_running_sums_stream_and_text_sink(spark, tmp_path):
    from tidepool.sinks.text import tuple_lines_writer
    from tidepool.streaming.running import running_sums

    use_rocksdb_state(spark)
    # made-up keyed amounts, nulls included; arrival order is line_id
    rows = [(i, ["a", "b", "a"][i % 3], None if i % 4 == 0 else i % 5, 1_700_000_000_000 + i) for i in range(14)]
    table = spark.createDataFrame(rows, "line_id BIGINT, key STRING, amount BIGINT, arrival_ms BIGINT")
    out = str(tmp_path / "sums")
    _restart_run(spark, tmp_path, table, lambda s, c: tuple_lines_writer(
        running_sums(s, "key", "amount", ["line_id"]), out, c, "key", "line_id", "total"), 14)
    got = sorted(r.value for r in spark.read.text(out).collect())
    want, totals = [], {}
    for i, k, a, _ in rows:
        if a is not None:
            totals[k] = totals.get(k, 0) + a
        t = totals.get(k)
        want.append(f"({k},{i}{',' + str(t) if t is not None else ''})")
    assert got == sorted(want)


def test_stream_sums_keep_every_digit_beside_nulls(spark, tmp_path):
    from tidepool.streaming.running import running_sums

    use_rocksdb_state(spark)
    large = 2**53 + 1
    rows = [(0, "a", None), (1, "a", large), (2, "a", None), (3, "a", 2), (4, "b", None), (5, "a", 1)]
    table = spark.createDataFrame(rows, "line_id BIGINT, key STRING, amount BIGINT")
    out = str(tmp_path / "sums")
    _restart_run(spark, tmp_path, table, lambda s, c: running_sums(s, "key", "amount", ["line_id"]).writeStream.format(
        "parquet").option("path", out).option("checkpointLocation", c), 6)
    got = {r.line_id: (r.amount, r.total) for r in spark.read.parquet(out).collect()}
    assert got == {0: (None, None), 1: (large, large), 2: (None, large), 3: (2, large + 2), 4: (None, None), 5: (1, large + 3)}


def test_late_partition_and_late_replay_lose_and_double_nothing(spark, tmp_path):
    import datetime as dt

    from tidepool.streaming.counter import distinct_values_writer, read_distinct_values
    from tidepool.streaming.runner import run_available
    from tidepool.streaming.topic import read_messages, topic_messages_writer, topic_word_totals_writer

    src, day = tmp_path / "topic", dt.datetime(2024, 1, 1)
    kinds = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestamp_type int"
    totals = {}
    for hours in ([(0, 0, 9), (0, 1, 9), (1, 0, 0)], [(1, 1, 1), (0, 0, 9), (0, 2, 10)]):
        rows = [(None, b"word", "test", p, o, day + dt.timedelta(hours=h), 0) for p, o, h in hours]
        spark.createDataFrame(rows, kinds).coalesce(1).write.mode("append").parquet(str(src))
        records = spark.readStream.schema(kinds).parquet(str(src))
        run_available(topic_messages_writer(records, f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/c1"))
        run_available(topic_word_totals_writer(records, f"{tmp_path}/words", f"{tmp_path}/c2"))
    assert read_messages(spark, f"{tmp_path}/out").count() == 5
    totals = {r.word: r.n for r in spark.read.parquet(f"{tmp_path}/words").groupBy("word").agg(F.max("n").alias("n")).collect()}
    assert totals == {"word": 5}

    for numbers in ([(1, 0), (2, 90_000_000)], [(1, 1000), (3, 5)]):
        spark.createDataFrame(numbers, "n long, arrival_ms long").coalesce(1).write.mode("append").parquet(f"{tmp_path}/n")
        run_available(distinct_values_writer(spark.readStream.schema("n long, arrival_ms long").parquet(f"{tmp_path}/n"), f"{tmp_path}/counts", f"{tmp_path}/c3"))
    assert {tuple(r) for r in read_distinct_values(spark, f"{tmp_path}/counts").collect()} == {(1, 0, 2), (2, 90_000_000, 1), (3, 5, 1)}


def test_file_edited_in_place_is_logged_whole_at_each_change(spark, tmp_path):
    import os

    from tidepool.streaming.journal import append_if_changed

    path, log = tmp_path / "rules.txt", str(tmp_path / "edits")
    for ms, text in ((1_000, "odd 2\neven 3"), (1_000, "odd 2\neven 3"), (2_000, "odd 2"), (3_000, "odd 2")):
        path.write_text(text)
        os.utime(path, ns=(ms * 1_000_000, ms * 1_000_000))
        append_if_changed(spark, str(path), log)
    got = sorted(tuple(r) for r in spark.read.parquet(log).select("version_ms", "line_no", "value").collect())
    assert got == [(1_000, 1, "odd 2"), (1_000, 2, "even 3"), (2_000, 1, "odd 2"), (3_000, 1, "odd 2")]


def test_watch_polls_at_its_interval(spark, tmp_path):
    from tidepool.streaming.journal import edited_file_writer

    path, log = tmp_path / "polled.txt", str(tmp_path / "polls")
    path.write_text("odd 2")
    query = edited_file_writer(spark, str(path), log, str(tmp_path / "ck-polls"), poll="1 second").start()
    try:
        for text in ("odd 2", "odd 5"):
            path.write_text(text)
            done = query.lastProgress["batchId"] if query.lastProgress else 0
            while query.isActive and (not query.lastProgress or query.lastProgress["batchId"] < done + 2):
                query.awaitTermination(0.2)
    finally:
        query.stop()
    assert {r.value for r in spark.read.parquet(log).collect()} == {"odd 2", "odd 5"}


def test_replayed_batch_uses_the_rules_of_its_first_run(spark, tmp_path):
    from tidepool.streaming.rules import live_rules_asof_batch_fn, live_rules_batch_fn

    batch = spark.createDataFrame([(1, 5_000), (2, 6_000)], "n long, arrival_ms long")
    for make in (live_rules_batch_fn, live_rules_asof_batch_fn):
        versions = [(1_000, 1, "odd 2")]
        sink = str(tmp_path / make.__name__)
        process = make(lambda: spark.createDataFrame(versions, "version_ms long, line_no int, value string"), sink)
        process(batch, 0)
        versions.append((2_000, 1, "odd 5"))  # logged late
        process(batch, 0)
        process(batch, 1)
        got = {r.batch_id: r.result for r in spark.read.parquet(sink).where("n = 1").collect()}
        assert got == {0: 2.0, 1: 5.0}

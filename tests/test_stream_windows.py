"""Windows of streams: published lists, callers' functions and the watched file, however the input is batched."""

from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import windows
from tidepool.operators.windows import missed_windows, sliding_counts
from tidepool.sinks.topic import folder_publisher
from tidepool.streaming.hot_items import PANES, best_spans, contending_panes, hot_items_writer, read_held_list, read_window_counts
from tidepool.streaming.journal import append_if_changed, edited_file_writer
from tidepool.streaming.rules import live_rules_asof_batch_fn
from tidepool.streaming.runner import run_available, use_rocksdb_state
from tidepool.streaming.window_functions import (
    Aggregate,
    Process,
    Reduce,
    read_windows,
    window_functions,
    window_functions_writer,
)
from tidepool.streaming.window_lists import close_windows, read_window_lists, window_lists_writer

SLIDE, HOUR = 300_000, 3_600_000


def clicks():
    """Made-up clicks: time mostly rises, every ninth one is late, and some aren't views."""
    rows = []
    for i in range(120):
        late = (i % 4) * 2_000_000 if i % 9 == 8 else 0
        rows.append((i, i * i % 7 if i % 3 else 1, "buy" if i % 11 == 5 else None if i % 13 == 7 else "pv", i * 200_000 - late - HOUR))
    return rows


def open_counts(rows):
    """Plain version: views per window and item, where closed windows count nothing, and each late view's number of them."""
    counts, missed, latest = {}, {}, None
    for line, item, behavior, ts in rows:
        for step in range(1, 13):
            end = ts // SLIDE * SLIDE + step * SLIDE
            if latest is not None and end <= latest:
                missed[line] = missed.get(line, 0) + 1
            elif behavior == "pv":
                counts[end, item] = counts.get((end, item), 0) + 1
        latest = ts if latest is None else max(latest, ts)
    return counts, missed


def run_in_parts(spark, table, order, cuts, tmp_path, start):
    """Run a stream over the ranges between the cuts, restarted from its checkpoint for each."""
    source = f"{tmp_path}/input"
    for number, (low, high) in enumerate(zip(cuts, cuts[1:])):
        table.where((F.col(order) >= low) & (F.col(order) < high)).write.parquet(f"{source}/part{number}")
        stream = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true").parquet(source)
        run_available(start(stream, f"{tmp_path}/checkpoint"))


SCHEMA = "line_no long, item_id long, behavior string, ts_ms long"


@pytest.mark.parametrize("cuts", [(0, 500), (0, 9, 10, 64, 500)])
def test_window_lists_do_not_depend_on_batches(spark, tmp_path, cuts):
    topic, state = f"{tmp_path}/topic", f"{tmp_path}/state"
    publish = folder_publisher(topic)
    table = spark.createDataFrame(clicks(), SCHEMA)
    run_in_parts(spark, table, "line_no", cuts, tmp_path, lambda src, ckpt: window_lists_writer(src, "line_no", state, ckpt, publish, "test"))
    sent = spark.read.parquet(topic).count()
    assert sent  # lists of closed windows don't wait for the end of the input
    for _ in range(2):  # closing twice sends the same lists again
        close_windows(spark, state, publish, "test")
    counts, _ = open_counts(clicks())
    want = []
    for end in {end for end, _ in counts}:
        best = sorted((-n, item) for (e, item), n in counts.items() if e == end)[:3]
        want += [(end, rank, item, -n) for rank, (n, item) in enumerate(best, 1)]
    records = spark.read.parquet(topic)
    assert records.count() > len({end for end, _ in counts}) > sent
    assert sorted(tuple(row) for row in read_window_lists(records).collect()) == sorted(want)


def test_missed_windows_count_earlier_batches(spark):
    table = spark.createDataFrame(clicks(), SCHEMA).repartition(7)
    _, missed = open_counts(clicks())
    got = {row.line_no: row.missed for row in missed_windows(table, "line_no", "ts_ms", HOUR, SLIDE).collect()}
    assert {line: n for line, n in got.items() if n} == missed and len(got) == 120 and max(missed.values()) == 12
    latest = max(row[3] for row in clicks()[:60])
    later = missed_windows(table.where("line_no >= 60"), "line_no", "ts_ms", HOUR, SLIDE, latest).collect()
    assert {row.line_no: row.missed for row in later if row.missed} == {line: n for line, n in missed.items() if line >= 60}


def test_missed_windows_are_compared_in_compiled_code(spark, monkeypatch):
    table = spark.createDataFrame(clicks(), SCHEMA)
    compiled = missed_windows(table, "line_no", "ts_ms", HOUR, SLIDE)
    assert "lambda" not in compiled._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(windows, "MAX_COMPILED_WINDOWS", 11)
    assert sorted(compiled.collect()) == sorted(missed_windows(table, "line_no", "ts_ms", HOUR, SLIDE).collect())


BIG = 2**60 + 1  # not exact as a double


def test_window_functions_equal_plain_python(spark, tmp_path):
    use_rocksdb_state(spark)
    rows = [(i, None if i % 10 == 0 else f"k{i % 3}", (i * 37 % 50) * 1000, None if i % 5 == 1 or i > 80 else BIG + i % 7) for i in range(90)]
    table = spark.createDataFrame(rows, "n long, key string, at_ms long, amount long")
    functions = {
        "least": Reduce(min, T.LongType()),
        "spread": Aggregate(
            lambda: (None, None), lambda acc, v: acc if v is None else (v if acc[0] is None else min(acc[0], v), v if acc[1] is None else max(acc[1], v)),
            lambda acc: None if acc[0] is None else acc[1] - acc[0], T.StructType().add("low", "long").add("high", "long"), T.LongType()),
        "middle": Process(lambda values: median([v for v in values if v is not None] or [0]) // 1, T.LongType()),
    }
    sink = f"{tmp_path}/windows"
    run_in_parts(spark, table, "n", (0, 30, 31, 90), tmp_path,
                 lambda src, ckpt: window_functions_writer(src, sink, ckpt, ["key"], "at_ms", 5000, "amount", functions))
    groups = {}
    for _, key, at, amount in rows:
        groups.setdefault((key, at // 5000 * 5000), []).append(amount)
    want = set()
    for (key, start), amounts in groups.items():
        known = [a for a in amounts if a is not None]
        want.add((key, start, start + 5000, len(amounts), min(known, default=None), max(known) - min(known) if known else None, median(known or [0]) // 1))
    assert {tuple(row) for row in read_windows(spark, sink, ["key"], 5000).collect()} == want


def test_watched_file_feeds_the_rules_from_each_look_on(spark, tmp_path):
    path, log, looks = tmp_path / "rules.txt", str(tmp_path / "log"), str(tmp_path / "looks")
    for at, text in ((1000, "odd 2\neven 3"), (2000, "odd 2\neven 3"), (3000, None), (4000, "odd 5")):
        if text is not None:
            path.write_text(text)
        spark.createDataFrame([(at,)], "polled_ms long").write.mode("append").parquet(looks)
        stream = spark.readStream.schema("polled_ms long").parquet(looks)
        run_available(edited_file_writer(spark, str(path), log, str(tmp_path / "checkpoint"), looks=stream))
    lines = spark.read.parquet(log)
    assert sorted((r.polled_ms, r.line_no, r.value) for r in lines.collect()) == [
        (1000, 1, "odd 2"), (1000, 2, "even 3"), (2000, 1, "odd 2"), (2000, 2, "even 3"), (4000, 1, "odd 5")]
    files = len(lines.inputFiles())
    append_if_changed(spark, str(path), log, 5000)
    assert len(spark.read.parquet(log).inputFiles()) == files
    values = spark.createDataFrame([(1, 999), (1, 1000), (2, 3500), (3, 4000), (2, 4500)], "n long, arrival_ms long")
    live_rules_asof_batch_fn(lambda: spark.read.parquet(log), str(tmp_path / "out"), since="polled_ms")(values, 0)
    versions = {r.polled_ms: r.version_ms for r in lines.collect()}
    got = {r.arrival_ms: (r.rule_version_ms, r.result) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {999: (None, 1.0), 1000: (versions[1000], 2.0), 3500: (versions[2000], 6.0), 4000: (versions[4000], 15.0), 4500: (versions[4000], 6.0)}


def test_whole_windows_pass_to_python_without_a_store_call_each(spark, tmp_path):
    table = spark.createDataFrame([("a", 0, 1)], "key string, at_ms long, amount long")
    table.write.parquet(f"{tmp_path}/rows")
    stream = spark.readStream.schema(table.schema).parquet(f"{tmp_path}/rows")
    seen = window_functions(stream, ["key"], "at_ms", 5000, "amount", {"size": Process(len, T.LongType()), "most": Reduce(max, T.LongType())})
    assert "TransformWithState" not in seen._jdf.queryExecution().analyzed().toString()


def test_closed_windows_are_counted_and_stored_once(spark, tmp_path):
    table = spark.createDataFrame(clicks(), SCHEMA).withColumnRenamed("ts_ms", "timestamp")
    run_in_parts(spark, table, "line_no", (0, 9, 10, 64, 500), tmp_path, lambda src, ckpt: hot_items_writer(
        src, "line_no", f"{tmp_path}/state", f"{tmp_path}/lists", ckpt, counts_dir=f"{tmp_path}/counts"))
    counts, _ = open_counts(clicks())
    got = read_window_counts(spark, f"{tmp_path}/counts").collect()
    assert sorted((r.window_end_ms, r.item_id, r.view_count) for r in got) == sorted((*window, n) for window, n in counts.items())
    closed = spark.read.parquet(f"{tmp_path}/counts").where("closed")
    assert 0 < closed.count() == closed.select("item_id", "window_end_ms").distinct().count()


def test_windows_are_not_moved_once_their_counts_are_known(spark):
    counts = sliding_counts(spark.createDataFrame(clicks(), SCHEMA), ["item_id"], "ts_ms", HOUR, SLIDE)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < min(plan.index("Aggregate"), plan.index("Window"))


def test_best_windows_lie_in_the_best_spans(spark):
    spans = spark.createDataFrame(
        [(item, at * SLIDE, (at + length) * SLIDE, n) for item, at, length, n in
         [(1, 5, 4, 7), (2, 4, 1, 7), (3, 6, 2, 7), (4, 5, 9, 7), (5, 1, 12, 6), (6, 7, 1, 7)]],
        "item_id long, _at long, _next long, view_count long")
    kept = best_spans(spans).collect()
    assert sorted(r.item_id for r in kept) == [1, 2, 4]
    ends = sorted((-r.view_count, end, r.item_id) for r in spans.collect() for end in range(r._at, r._next, SLIDE))
    assert ends[:3] == sorted((-r.view_count, end, r.item_id) for r in kept for end in range(r._at, r._next, SLIDE))[:3]


@pytest.mark.parametrize("cuts", [(0, 500), (0, 9, 10, 64, 500)])
def test_held_list_does_not_depend_on_batches(spark, tmp_path, cuts):
    table = spark.createDataFrame(clicks(), SCHEMA).withColumnRenamed("ts_ms", "timestamp")
    run_in_parts(spark, table, "line_no", cuts, tmp_path, lambda src, ckpt: hot_items_writer(
        src, "line_no", f"{tmp_path}/state", f"{tmp_path}/lists", ckpt))
    best = sorted((-n, end, item) for (end, item), n in open_counts(clicks())[0].items())[:3]
    got = read_held_list(spark, f"{tmp_path}/lists").orderBy("rnk").collect()
    assert [(-r.view_count, r.window_end_ms, r.item_id) for r in got] == best


def test_items_with_too_few_views_are_not_ranked(spark):
    panes = spark.createDataFrame(
        [(1, 0, 1, 5), (2, 0, 1, 2), (2, SLIDE, 1, 3), (3, 0, 1, 4), (None, 0, 1, 3), (None, HOUR, 2, 3), (4, 0, 11, 4)], PANES)
    held = spark.createDataFrame([(9, HOUR, 6), (9, 2 * HOUR, 7), (8, HOUR, 6)], "item_id long, window_end_ms long, view_count long")
    assert sorted(r._n for r in contending_panes(panes, held.limit(0)).collect()) == [2, 3, 3, 3, 5]
    assert [(r.item_id, r._n) for r in contending_panes(panes, held).collect()] == [(None, 3), (None, 3)]

"""Running folds of compound values against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.operators.compound import running_merge, scan
from tidepool.operators.scans import plan_buckets


def compose(earlier, later):
    """x -> a * x + b after another such step, modulo a small prime: associative, not commutative."""
    return {"a": later["a"] * earlier["a"] % 97, "b": (later["a"] * earlier["b"] + later["b"]) % 97}


def plain(rows):
    state, out = {}, {}
    for key, place, a, b in rows:
        if key in state:
            before = state[key]
            a, b = a * before[0] % 97, (a * before[1] + b) % 97
        state[key] = out[place] = (a, b)
    return out


@pytest.mark.parametrize("rows_per_range", [100, 700, 10_000])
def test_order_matters_and_ranges_do_not(spark, rows_per_range):
    draw = np.random.default_rng(3)
    # one key holds half of all rows, and null is a key like any other
    keys = [["hot", "hot", "hot", None, "a", f"k{i}"][draw.integers(6)] for i in range(3000)]
    rows = [(key, i, int(draw.integers(1, 97)), int(draw.integers(97))) for i, key in enumerate(keys)]
    frame = spark.createDataFrame(rows, "key string, place long, a long, b long")
    got = running_merge(frame, ["key"], ["a", "b"], [F.col("place")], plan_buckets(frame, "place", rows_per_range), compose)
    assert got.columns == frame.columns
    assert {r.place: (r.a, r.b) for r in got.collect()} == plain(rows)


def test_the_function_runs_once_a_doubling():
    calls = []

    def add(earlier, later):
        calls.append(1)
        return {"n": earlier["n"] + later["n"]}

    begins = np.zeros(10_000, dtype=bool)
    begins[[0, 7000]] = True
    found = scan({"n": np.ones(10_000, dtype=np.int64)}, begins, add)["n"]
    assert found[6999] == 7000 and found[7000] == 1 and found[-1] == 3000 and len(calls) == 13


def test_empty_and_null_values(spark):
    frame = spark.createDataFrame([("a", 1, 1, None)], "key string, place long, a long, b long")
    buckets = plan_buckets(frame, "place")
    assert running_merge(frame.where("place > 1"), ["key"], ["a", "b"], [F.col("place")], buckets, compose).count() == 0
    with pytest.raises(Exception, match="null in b"):
        running_merge(frame, ["key"], ["a", "b"], [F.col("place")], buckets, compose).collect()

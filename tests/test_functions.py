"""Column functions: tokens, number parsing, printed tuples."""

import math

import pytest
from pyspark.sql import functions as F

from tidepool.functions.numbers import parse_double
from tidepool.functions.text import tuple_line, word_tokens

TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    ("", [""]),
    (" a", ["", "a"]),
    ("a, b!", ["a", "b"]),
    ("!!!", []),
    (" ", []),
    ("Hi hi", ["Hi", "hi"]),
    ("foo_bar 42", ["foo_bar", "42"]),
    ("don't", ["don", "t"]),
    ("café olé", ["caf", "ol"]),
    ("你好", []),
    ("你好 a", ["", "a"]),
    ("a\r", ["a"]),
    ("\ta\t", ["", "a"]),
    (None, None),
]


def test_word_tokens(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(TOKEN_CASES)], "i INT, v STRING")
    got = {r["i"]: r["t"] for r in df.select("i", word_tokens(F.col("v")).alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


NUMBER_CASES = [
    ("2", 2.0), ("0.5", 0.5), ("2  ", 2.0), ("1e3", 1000.0), ("2d", 2.0), ("2F", 2.0),
    ("-0.5", -0.5), ("+3", 3.0), (".5", 0.5), ("5.", 5.0), ("\t7\x01", 7.0),
    ("NaN", math.nan), ("-Infinity", -math.inf), ("Infinity", math.inf), ("+Infinity", math.inf),
    ("x", 0.0), ("nan", 0.0), ("inf", 0.0), ("infinity", 0.0), ("1,5", 0.0), ("", 0.0),
    ("1e", 0.0), ("0x10", 0.0), ("NaNd", 0.0),
]


@pytest.mark.parametrize("text,want", NUMBER_CASES)
def test_parse_double(spark, text, want):
    got = spark.range(1).select(parse_double(F.lit(text)).alias("d")).first()["d"]
    if math.isnan(want):
        assert math.isnan(got)
    else:
        assert got == want


def test_tuple_line(spark):
    rows = spark.createDataFrame([("a", 1), ("", 5)], "w STRING, n BIGINT").select(
        tuple_line(F.col("w"), F.col("n")).alias("line")).collect()
    assert sorted(r["line"] for r in rows) == ["(,5)", "(a,1)"]

"""Sources: behaviour CSV by position, student lines, topic decoding."""

import pytest
from pyspark.sql import functions as F

from tidepool.sources.behavior import read_behavior_csv
from tidepool.sources.students import bad_students, good_students, parse_students
from tidepool.sources.topic import decode_messages


def test_behavior_csv_positional(spark, tmp_path):
    path = tmp_path / "b.csv"
    path.write_text("1,10,1,pv,3600000\n2,10,,,3660000\n3,20,2, pv,3720000\n")
    rows = read_behavior_csv(spark, str(path)).orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [(1, 10, 1, "pv", 3600000), (2, 10, None, None, 3660000),
                                        (3, 20, 2, " pv", 3720000)]


@pytest.mark.parametrize("bad", ["1,10,1,pv\n", "1,10,1,pv,12x\n", "1,10,1,pv,5,6\n"])
def test_behavior_csv_fails_on_malformed_line(spark, tmp_path, bad):
    path = tmp_path / "b.csv"
    path.write_text("1,10,1,pv,3600000\n" + bad)
    with pytest.raises(Exception):
        read_behavior_csv(spark, str(path)).collect()


def test_student_lines(spark):
    # made-up student lines, including dirty ones
    lines = ["1,zhangsan,yuwen,100", "id,name,course,score", "", "4, liuwei ,PHYSICS, 62.7",
             "5,a,b,70.1\r", "6,a,b", "7,a,b,1,2", "x8,a,b,3", "9,a,b,n/a", "10,a,b,NaN", "-11,a,b,1e2"]
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(lines)],
                               "file_name STRING, line_no INT, value STRING")
    parsed = parse_students(df)
    good = [(r.id, r.name, r.course, r.score) for r in good_students(parsed).orderBy("line_no").collect()]
    assert good == [(1, "zhangsan", "yuwen", 100.0), (4, "liuwei", "PHYSICS", 62.7), (5, "a", "b", 70.1),
                    (-11, "a", "b", 100.0)]
    assert bad_students(parsed).count() == 7


def test_topic_decoding(spark):
    # made-up topic records: a copy, a tombstone and invalid UTF-8
    rows = [(b"user-1", b"hello", "test", 0, 1), (b"user-1", b"hello", "test", 0, 1),
            (None, None, "test", 0, 2), (None, b"\xff\xfe", "test", 1, 1), (None, b"x", "other", 0, 3)]
    df = spark.createDataFrame(rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT")
    df = df.withColumn("timestamp", F.current_timestamp())
    got = {(r.partition, r.offset): (r.key_text, r.text, r.bad_utf8)
           for r in decode_messages(df, "test").collect()}
    assert got == {(0, 1): ("user-1", "hello", False), (0, 2): (None, None, False),
                   (1, 1): (None, None, True)}


def test_topic_options_are_explicit():
    from tidepool.sinks.topic import kafka_sink_options
    from tidepool.sources.topic import kafka_source_options

    src = kafka_source_options("broker:9092", "test")
    assert src["subscribe"] == "test" and src["startingOffsets"] == "earliest"
    assert src["kafka.bootstrap.servers"] == "broker:9092"
    assert kafka_sink_options("broker:9092", "test") == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "test"}


def test_topic_records_encoding(spark):
    from tidepool.sinks.topic import topic_records

    df = spark.createDataFrame([("café", 3, 7, 0), ("", 1, 8, 0)], "word STRING, n BIGINT, line_id BIGINT, pos INT")
    out = topic_records(df, "test", "word", ["word", "n", "line_id", "pos"]).collect()
    import json

    got = sorted((r.topic, bytes(r.key).decode("utf-8"), json.loads(bytes(r.value).decode("utf-8"))) for r in out)
    assert got == [("test", "", {"word": "", "n": 1, "line_id": 8, "pos": 0}),
                   ("test", "café", {"word": "café", "n": 3, "line_id": 7, "pos": 0})]


@pytest.mark.parametrize("ask", [lambda df: df.count(), lambda df: df.select("item_id").collect()])
@pytest.mark.parametrize("line", ["x,11", "", "1", "1,2,3"])
def test_bad_csv_line_fails_whatever_is_read(spark, tmp_path, ask, line):
    from pyspark.sql import types as T

    from tidepool.sources.csv import read_positional_csv

    path = tmp_path / "bad.csv"
    path.write_text(f"1,10\n{line}\n2,12\n")
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType())])
    with pytest.raises(Exception):
        ask(read_positional_csv(spark, str(path), schema))


def test_only_one_carriage_return_is_stripped(spark):
    from tidepool.sources.students import parse_students

    lines = spark.createDataFrame([("1,a,b,70\r",), ("1,a,b,70\r\r",), ("5\n,a,b,70",)], "value string")
    assert [r._good for r in parse_students(lines).collect()] == [True, False, False]

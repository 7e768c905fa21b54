"""Every batch job against its expected-result SQL, on the sample and odd tables."""

import pytest

from tests.compare import assert_same
from tidepool.plans import behavior, counter, keyed, rules, sinks, students, topic, words

JOBS = [
    ("hot_items", behavior.hot_items, behavior.HOT_ITEMS_SQL),
    ("item_view_counts", behavior.item_view_counts, behavior.ITEM_VIEW_COUNTS_SQL),
    ("item_view_counts_on_time", behavior.item_view_counts_on_time, behavior.ITEM_VIEW_COUNTS_ON_TIME_SQL),
    ("hot_items_on_time", behavior.hot_items_on_time, behavior.HOT_ITEMS_ON_TIME_SQL),
    ("late_views", behavior.late_views, behavior.LATE_VIEWS_SQL),
    ("views_since_buy", behavior.views_since_buy, behavior.VIEWS_SINCE_BUY_SQL),
    ("page_views", behavior.page_views, behavior.PAGE_VIEWS_SQL),
    ("parse_rule_lines", rules.parse_rule_lines, rules.PARSE_RULE_LINES_SQL),
    ("rejected_rule_lines", rules.rejected_rule_lines, rules.REJECTED_RULE_LINES_SQL),
    ("latest_rules", rules.latest_rules, rules.LATEST_RULES_SQL),
    ("rule_state_history", rules.rule_state_history, rules.RULE_STATE_HISTORY_SQL),
    ("apply_rules", rules.apply_rules, rules.APPLY_RULES_SQL),
    ("apply_live_rules", rules.apply_live_rules, rules.APPLY_LIVE_RULES_SQL),
    ("rule_state_lookup", rules.rule_state_lookup, rules.RULE_STATE_LOOKUP_SQL),
    ("word_state_lookup", words.word_state_lookup, words.WORD_STATE_LOOKUP_SQL),
    ("counter_exactly_once", counter.counter_exactly_once, counter.COUNTER_EXACTLY_ONCE_SQL),
    ("topic_read", topic.topic_read, topic.TOPIC_READ_SQL),
    ("topic_non_empty_messages", topic.topic_non_empty_messages, topic.TOPIC_NON_EMPTY_MESSAGES_SQL),
    ("topic_word_running_totals", topic.topic_word_running_totals, topic.TOPIC_WORD_RUNNING_TOTALS_SQL),
    ("topic_word_running_reduce", topic.topic_word_running_reduce, topic.TOPIC_WORD_RUNNING_TOTALS_SQL),
    ("topic_keyed_increment", topic.topic_keyed_increment, topic.TOPIC_KEYED_INCREMENT_SQL),
    ("topic_word_count", topic.topic_word_count, topic.TOPIC_WORD_COUNT_SQL),
    ("student_file_load", students.student_file_load, students.STUDENT_FILE_LOAD_SQL),
    ("student_bad_lines", students.student_bad_lines, students.STUDENT_BAD_LINES_SQL),
    ("keyed_window_sums", keyed.keyed_window_sums, keyed.KEYED_WINDOW_SUMS_SQL),
    ("window_reduce", keyed.window_reduce_sums, keyed.WINDOW_REDUCE_SQL),
    ("window_aggregate", keyed.window_aggregate_sums, keyed.WINDOW_AGGREGATE_SQL),
    ("window_process", keyed.window_process_counts, keyed.WINDOW_PROCESS_SQL),
    ("tumbling_event_time", keyed.tumbling_event_time, keyed.TUMBLING_EVENT_TIME_SQL),
    ("running_sum", keyed.running_sums, keyed.RUNNING_SUM_SQL),
    ("running_reduce", keyed.running_reduce_sums, keyed.RUNNING_SUM_SQL),
    ("running_count", keyed.running_counts, keyed.RUNNING_COUNT_SQL),
    ("final_key_totals", keyed.final_key_totals, keyed.FINAL_KEY_TOTALS_SQL),
    ("word_count", words.word_count, words.WORD_COUNT_SQL),
    ("word_tokens", words.word_tokens, words.WORD_TOKENS_SQL),
    ("word_count_running", words.word_count_running, words.WORD_COUNT_RUNNING_SQL),
    ("expiring_word_count", words.expiring_word_count, words.EXPIRING_WORD_COUNT_SQL),
    ("non_empty_lines", words.non_empty_lines, words.NON_EMPTY_LINES_SQL),
    ("word_count_text_sink", sinks.word_count_text_sink, words.WORD_COUNT_TEXT_LINES_SQL),
]


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_sample_tables(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_odd_tables(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


# Running scans split into small order ranges, so that every key spans
# several ranges: the carried-in values must give the same result.
SPLIT_JOBS = [
    ("views_since_buy", lambda s, f: behavior.views_since_buy(s, f, rows_per_bucket=900), behavior.VIEWS_SINCE_BUY_SQL),
    ("running_sum", lambda s, f: keyed.running_sums(s, f, rows_per_bucket=700), keyed.RUNNING_SUM_SQL),
    ("running_reduce", lambda s, f: keyed.running_reduce_sums(s, f, rows_per_bucket=700), keyed.RUNNING_SUM_SQL),
    ("running_count", lambda s, f: keyed.running_counts(s, f, rows_per_bucket=700), keyed.RUNNING_COUNT_SQL),
    ("word_count_running", lambda s, f: words.word_count_running(s, f, rows_per_bucket=3000),
     words.WORD_COUNT_RUNNING_SQL),
    ("expiring_word_count", lambda s, f: words.expiring_word_count(s, f, rows_per_bucket=3000),
     words.EXPIRING_WORD_COUNT_SQL),
    ("word_state_lookup", lambda s, f: words.word_state_lookup(s, f, rows_per_bucket=2000),
     words.WORD_STATE_LOOKUP_SQL),
    ("topic_word_running_totals", lambda s, f: topic.topic_word_running_totals(s, f, rows_per_bucket=3000),
     topic.TOPIC_WORD_RUNNING_TOTALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SPLIT_JOBS, ids=[j[0] for j in SPLIT_JOBS])
def test_split_ranges(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_topic_publish_records(spark, sf001):
    out = sinks.word_count_topic_publish(spark, sf001)
    assert out.columns == ["topic", "key", "value"]
    decoded = out.selectExpr(
        "topic", "CAST(key AS STRING) AS k",
        "from_json(CAST(value AS STRING), 'word STRING, n BIGINT, line_id BIGINT, pos INT') AS r")
    assert decoded.where("topic <> 'test' OR k <> r.word").count() == 0
    assert_same(decoded.select("r.line_id", "r.pos", "r.word", "r.n"), sf001, words.WORD_COUNT_RUNNING_SQL)


@pytest.mark.parametrize("rows_per_bucket", [500, 2_000_000])
def test_running_extremes(spark, odd, sf001, rows_per_bucket):
    for folder in (odd, sf001):
        assert_same(keyed.running_extremes(spark, folder, rows_per_bucket), folder, keyed.RUNNING_EXTREMES_SQL)

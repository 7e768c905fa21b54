"""Physical plan properties the headline jobs rely on at scale."""

from tidepool.plans import behavior, rules, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_items_plan(spark, sf001):
    plan = _plan(behavior.hot_items(spark, sf001))
    # filter reaches the scan, only three columns are read
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_ms:bigint>" in plan
    # views are combined before their shuffle, windows are written out after the last one, and the top 3 is bounded per task
    assert plan.count("partial_count") == 1 and plan.count("Exchange hashpartitioning") == 2
    assert plan.index("Generate explode") < plan.index("Exchange hashpartitioning")
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_word_count_plan(spark, sf001):
    plan = _plan(words.word_count(spark, sf001))
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_live_rules_plan_has_no_pair_join(spark, sf001):
    plan = _plan(rules.apply_live_rules(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_running_lists_write_windows_out_as_they_are_read(spark, sf001):
    plan = _plan(behavior.hot_items_snapshots_on_time(spark, sf001))
    assert "explode(sequence(_at" in plan and "window-spans" in plan

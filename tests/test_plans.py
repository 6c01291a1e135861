"""Plan shapes: no all-pairs joins, Python only in the forecast, pushed-down scans."""

import pytest

from basketcpi.operators import forecast as FC
from basketcpi.operators import transactions as T
from basketcpi.plans import common, dashboard, scenarios
from tests.compare import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_index_plan_has_no_python_and_no_cartesian_product(spark, folder):
    text = plan(common.index(spark, folder))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF", "MapInPandas", "ArrowEvalPython"):
        assert op not in text
    assert "BroadcastHashJoin" in text


def test_scenario_plans_have_no_cartesian_product(spark, folder):
    for fn in (scenarios.shock_scenario_detail, scenarios.shock_sensitivity_grid, scenarios.scenario_request_timelines):
        text = plan(fn(spark, folder))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_forecast_has_one_python_stage(spark, folder):
    text = plan(FC.forecast_all_users(common.index(spark, folder)))
    assert text.count("MapInPandas") == 1


def test_scan_reads_only_used_columns(spark, folder):
    text = plan(common.cleaned(spark, folder))
    assert "ReadSchema: struct<trans_date_trans_time:string,cc_num:string,category:string,amt:string>" in text


def test_report_user_filter_reaches_the_scan(spark, folder):
    df = dashboard._user_scan(spark, folder, ["9300", "9400"])
    assert "PushedFilters: [In(cc_num, [9300,9400])]" in plan(df)


def test_preview_limits_groups_before_the_shuffle(spark, folder):
    text = plan(T.first_transactions(common.categorized(spark, folder), 50))
    assert "WindowGroupLimit" in text


def test_spend_is_aggregated_before_any_shuffle(spark, folder):
    # Map-side partial sums bound what a card with a large share of purchases
    # ships: at most one row per month and detail category per input task.
    text = common.weights(spark, folder)._jdf.queryExecution().executedPlan().toString()
    lines = text.splitlines()
    group_exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(cc_num" in line
                          and "detail_category" in line)
    assert "partial_sum(spend" in lines[group_exchange + 1]
    # The only shuffle by user alone comes after the final aggregate.
    user_exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(cc_num#" in line
                      and "detail_category" not in line]
    assert user_exchanges and all(i < group_exchange for i in user_exchanges)


def test_model_stage_is_spread_over_a_fixed_partition_count(spark, folder):
    text = plan(FC.forecast_all_users(common.index(spark, folder)))
    below_model = text.split("MapInPandas", 1)[1].splitlines()
    assert "Exchange RoundRobinPartitioning" in below_model[1]

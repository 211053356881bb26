"""Check the physical plan properties that keep batch reports fast on large tables."""

import re

import pytest

from tidemark.operators.ordering import MAX_SLICE_ROWS_SETTING
from tidemark.plans.catalog import discover_queries
from tidemark.session import temporary_settings

JVM_ONLY_REPORTS = """
    account_running_spend amount_bands daily_amount_quantiles event_followed_by
    event_purchase_segments fraud_alerts_event_time fraud_clock_comparison fraud_rule_backtest
    high_water_mark hourly_spend_spikes intraday_cumulative_spend iterate_user_step line_tokens
    small_payment_outcomes source_lateness_quantiles spend_after_alert token_counts
    watermark_bucket_sums watermark_delay_backtest window_top_tokens
""".split()


@pytest.fixture
def plan(spark, sample, capsys):
    def explain(query_name):
        with temporary_settings(spark, {MAX_SLICE_ROWS_SETTING: "500"}):
            discover_queries()[query_name](spark, sample.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", JVM_ONLY_REPORTS)
def test_plan_has_no_python_udfs_cartesian_products_or_nested_loop_joins(plan, name):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan(name))


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("hourly_spend_spikes")
    assert (
        "ReadSchema: struct<account_id:bigint,ts:timestamp,amount:double>" in plan_text
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(account_id\)", plan_text)


def test_global_ordering_is_hash_partitioned_by_slice(plan):
    main_branch = plan("high_water_mark").partition("Scan parquet")[0]
    assert main_branch.count("Exchange") == 1
    assert "hashpartitioning(_slice" in plan("high_water_mark")


def test_top_tokens_are_pruned_before_the_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("window_top_tokens"))

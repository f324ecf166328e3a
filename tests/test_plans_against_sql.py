"""Tests that each plan with a reference SQL query returns the same result as that query."""

import pytest

from shoptally.plans.catalog import discover_plans
from shoptally.session import using_settings
from tests.support import assert_matches_sql, statement_of

PLANS = discover_plans()
WITH_SQL = sorted(name for name, plan in PLANS.items() if statement_of(plan))

# Plans that switch execution strategy for hot keys or large lookup tables.
SKEW_AWARE_PLANS = [
    "conversion_funnel",
    "csv_strict_load",
    "csv_typed_scan",
    "daily_rollup_backfill",
    "delivery_row_diff",
    "event_deduplicate",
    "event_lateness_profile",
    "event_upsert",
    "product_groups",
    "products_carted_together",
    "reconcile_product_rollups",
    "run_result_drift",
    "run_double_entries",
    "run_slowdown_alerts",
    "stream_abandoned_carts",
    "stream_corrected_rollup",
    "stream_distinct_events",
    "user_sessions",
    "duplicate_impact",
    "event_fill_missing",
    "product_price_history",
]
EMPTY_INPUT_ROW_COUNTS = {
    "daily_events_forecast": 5 * 28,
    "default_workspace_run": 6,
    "generate_csv_to_size": 1,
}


def assert_plan_matches_sql(spark, name, data_dir):
    plan = PLANS[name]
    assert_matches_sql(plan(spark, data_dir), data_dir, statement_of(plan))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_shop_tables(spark, small_dir, name):
    assert_plan_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, awkward_dir, name):
    assert_plan_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SKEW_AWARE_PLANS)
def test_matches_sql_with_hot_keys_and_broadcast_disabled(
    spark, awkward_dir, crowded, name
):
    assert_plan_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["csv_strict_load", "run_files_load", "run_record_audit"]
)
def test_matches_sql_without_ansi_mode(spark, awkward_dir, name):
    with using_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_plan_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", sorted(PLANS))
def test_handles_empty_tables(spark, empty_dir, name):
    if name in WITH_SQL:
        assert_plan_matches_sql(spark, name, empty_dir)
    else:
        assert len(
            PLANS[name](spark, empty_dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

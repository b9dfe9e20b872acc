"""Test plans against their SQL counterparts and check the physical plans of the core jobs."""

import re
from datetime import UTC

import pytest

from dustvane.analytics.correlation import aggregate_pm_by_weather_band
from dustvane.models.robust_fit import robust_fit
from dustvane.plans import air_quality, correlation, history, main_job, models, stages
from dustvane.plans.catalog import all_plans, has_sql
from dustvane.session import scoped_settings
from tests import odd_network
from tests.building import SITE_HOURS_SCHEMA, timestamp_at, make_df
from tests.comparing import assert_matches_sql, assert_rows

PLANS = {name: plan for name, plan in all_plans().items() if has_sql(name)}

# Methods above this bytecode size are interpreted rather than JIT-compiled, several times slower.
JIT_METHOD_LIMIT = 8000


@pytest.fixture(scope="module")
def odd_tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-network")
    odd_network.write_tables(data_dir)
    return str(data_dir)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql(spark, small_tables, name):
    result = PLANS[name](spark, small_tables)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in get_physical_plan(result)
    assert_matches_sql(result, name, small_tables)


@pytest.mark.parametrize("name", PLANS)
def test_plan_matches_sql_on_edge_cases(
    spark, odd_tables, as_if_large, far_from_utc, name
):
    assert_matches_sql(PLANS[name](spark, odd_tables), name, odd_tables)


def test_rounding_changes_most_sample_means(spark, small_tables):
    rows = stages.round_measures(spark, small_tables).drop("hour_start").collect()
    assert all(
        (mean_3dp, mean_4dp) == (round(mean, 3), round(mean, 4))
        for mean, mean_3dp, mean_4dp in rows
    )
    assert sum(len(set(row)) == 3 for row in rows) > len(rows) / 2


def test_calibration_returns_estimates_for_edge_case_readings(
    spark, odd_tables, as_if_large, far_from_utc
):
    rows = models.pm_sensor_calibration(
        spark, odd_tables, timestamp_at(days=1).replace(tzinfo=UTC)
    ).collect()
    assert {None, "", "stranger", "hub"} <= {row.sensor_id for row in rows}
    assert {row.reference_pm2_5 for row in rows} == {None, 0.0, 30.0}
    assert all(0 <= row.calibrated_pm2_5 < 1e6 for row in rows)


def test_main_job_scans_and_parses_once_without_joins(spark, small_tables):
    plan = get_physical_plan(main_job.batch_window_correlation(spark, small_tables))
    steps = "FileScan", "split(regexp_replace", "from_json"
    assert [plan.count(step) for step in steps] == [1, 1, 1]
    assert "Join" not in plan
    assert "PushedFilters: [In(topic" in plan


def test_history_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    scan = get_physical_plan(history.weather_window_means(spark, small_tables)).split(
        "FileScan"
    )[1]
    assert "PushedFilters: [IsNotNull(" in scan
    assert "sensor_id" not in scan
    assert "received_at" not in scan


def test_readings_are_aggregated_before_joining_large_sensor_table(
    spark, small_tables, as_if_large
):
    plan = get_physical_plan(correlation.site_hourly_alignment(spark, small_tables))
    assert "Broadcast" not in plan
    assert "partial_sum" in plan.split("SortMergeJoin")[1]


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables):
    plan = get_physical_plan(air_quality.worst_sites_per_day(spark, small_tables))
    assert "row_number(), 10, Partial" in plan


def test_main_job_codegen_stays_below_jit_method_limit(spark, small_tables, capsys):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        main_job.batch_window_correlation(spark, small_tables).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT


def test_reports_handle_extreme_finite_weather_values():
    edge_case_rows = [(1, 0, 1e300, -1e300, 5.0, 9.0), (1, 1, -0.1, 50.0, 7.0, 9.0)]
    near_overflow_row = (1, 2, 9.1e18, -9.1e18, 5.0, 9.0)
    hourly = make_df(SITE_HOURS_SCHEMA, edge_case_rows)
    bands = aggregate_pm_by_weather_band(
        make_df(SITE_HOURS_SCHEMA, [*edge_case_rows, near_overflow_row])
    ).select("temperature_from", "humidity_from")
    assert_rows(bands, [(2**63 - 3, 8 - 2**63), (-5, 50), (91 * 10**17, -91 * 10**17)])
    assert_rows(robust_fit(hourly), [(2, None, None, None, None)])

"""Tests for how per-task workload and per-job shuffle and I/O volume scale with input size."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from dustvane.analytics.air_quality import compute_time_in_level
from dustvane.analytics.deliveries import audit_duplicate_readings
from dustvane.analytics.devices import detect_pm_spikes, find_stuck_runs
from dustvane.analytics.runs import diff_runs
from dustvane.jobs.loads import CurrentPmReadings
from dustvane.operators.slicing import MIN_ROWS_SETTING
from dustvane.plans.history import pm_readings_upsert
from dustvane.plans.models import sensor_fault_diagnosis
from dustvane.session import scoped_settings
from dustvane.sources.tables import Tables
from tests.building import make_df, make_reading, make_result_line
from tests.comparing import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

FEW_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.dustvane.shuffle.fileBytes": "50000",
}


def collect_task_metrics(spark, build_df: Callable[[], DataFrame]) -> list:
    """Return the metrics of every task run while building and collecting a DataFrame."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        build_df().collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_tasks = [
        store.taskList(stage_id, 0, 10**6)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    ]
    optional_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in stage_tasks
        for i in range(tasks.size())
    ]
    return [metrics.get() for metrics in optional_metrics if metrics.isDefined()]


@pytest.fixture(scope="module")
def two_sizes(spark, tmp_path_factory) -> list[Tables]:
    """Create synthetic datasets at 1x and 8x scale, with a third of the readings from one sensor."""
    datasets = []
    for row_count in (4_000, 32_000):
        tables = Tables(spark, str(tmp_path_factory.mktemp("readings")))
        sensor_expr = "if(id % 3 = 0, 'hub', string(id div 30))"
        time_expr = "timestamp_seconds(id)"
        base_df = spark.range(row_count, numPartitions=1).selectExpr(
            sensor_expr, time_expr, "rand(1)", "99d", time_expr
        )
        measures_by_feed = {
            "weather": ("temperature", "humidity"),
            "pm": ("pm2_5", "pm10"),
        }
        for feed, measures in measures_by_feed.items():
            readings_df = base_df.toDF(
                "sensor_id", "event_time", *measures, "received_at"
            )
            readings_df.write.parquet(f"{tables.folder}/{feed}_readings.parquet")
        datasets.append(tables)
    return datasets


def measure_largest_task_growth(
    datasets: list[Tables], build_df: Callable[[Tables], DataFrame]
) -> float:
    def measure_max_shuffle_records(tables: Tables) -> int:
        with scoped_settings(tables.spark, FEW_PARTITIONS_CONF):
            tasks = collect_task_metrics(tables.spark, lambda: build_df(tables))
        return max(task.shuffleReadMetrics().recordsRead() for task in tasks)

    small_max, large_max = map(measure_max_shuffle_records, datasets)
    return large_max / small_max


def test_ordered_operations_task_size_stays_bounded_as_input_grows(two_sizes):
    assert (
        measure_largest_task_growth(
            two_sizes, lambda t: find_stuck_runs(t.weather, t.pm)
        )
        < 2
    )
    assert (
        measure_largest_task_growth(two_sizes, lambda t: compute_time_in_level(t.pm))
        < 2
    )


def test_duplicate_audit_task_size_stays_bounded_as_input_grows(two_sizes):
    assert (
        measure_largest_task_growth(
            two_sizes, lambda t: audit_duplicate_readings(t.weather, t.pm)
        )
        < 2
    )


def test_spike_detection_task_size_stays_bounded_as_sensor_count_grows(two_sizes):
    exclude_hot_key = "sensor_id != 'hub'"
    assert (
        measure_largest_task_growth(
            two_sizes, lambda t: detect_pm_spikes(t.pm.where(exclude_hot_key))
        )
        < 2
    )


def test_duplicate_audit_aggregates_before_shuffle(spark):
    rows = [make_reading("a", 0, float(i % 2)) for i in range(3000)]
    rows += [
        make_reading("a", 1, 0.0),
        make_reading("b", 0, 0.0),
        make_reading("b", 0, -0.0),
    ]
    feeds = make_df("weather_readings", []), make_df("pm_readings", rows)
    expected = [("pm", "a", 3001, 2, 2998, 1, 3000), ("pm", "b", 2, 1, 1, 0, 2)]
    assert_rows(audit_duplicate_readings(*feeds), expected)
    tasks = collect_task_metrics(spark, lambda: audit_duplicate_readings(*feeds))
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 1000


def test_fault_diagnosis_bytes_written_per_reading_are_bounded(spark, medium_tables):
    tables = Tables(spark, medium_tables)
    tasks = collect_task_metrics(
        spark, lambda: sensor_fault_diagnosis(spark, medium_tables)
    )
    shuffle_bytes = sum(task.shuffleWriteMetrics().bytesWritten() for task in tasks)
    output_bytes = sum(task.outputMetrics().bytesWritten() for task in tasks)
    assert (
        0
        < (shuffle_bytes + output_bytes) / (tables.weather.count() + tables.pm.count())
        < 200
    )


def test_backlog_upsert_does_not_rescan_whole_days_for_late_readings(spark, tmp_path):
    minutes_per_day = 24 * 60
    rows = [
        make_reading("a", minute, 1.0) for minute in range(0, 3 * minutes_per_day, 5)
    ]
    rows += [
        make_reading("a", day * minutes_per_day, 2.0, delay=days_late * minutes_per_day)
        for day in range(3)
        for days_late in (1, 2)
    ]
    make_df("pm_readings", rows).write.parquet(f"{tmp_path}/pm_readings.parquet")
    tasks = collect_task_metrics(
        spark, lambda: pm_readings_upsert(spark, str(tmp_path))
    )
    # Each record is read three times: from the source, its load batch and the final table.
    assert sum(task.inputMetrics().recordsRead() for task in tasks) < 3.2 * len(rows)


def test_merge_deduplicates_before_single_shuffle(spark, tmp_path):
    rows = [make_reading("a", minute, 1.0) for minute in range(1000)]
    table = CurrentPmReadings(spark, str(tmp_path))
    table.merge(make_df("pm_readings", rows[:1]))

    def merge_and_read() -> DataFrame:
        table.merge(make_df("pm_readings", rows + rows[:1] * 3000))
        return table.read()

    tasks = collect_task_metrics(spark, merge_and_read)
    assert sum(
        task.shuffleWriteMetrics().recordsWritten() for task in tasks
    ) < 1.5 * len(rows)
    assert_rows(table.read().drop("first_received_at"), rows)


def test_diff_runs_shuffles_each_record_once(spark):
    rows = [
        make_result_line(root, str(window))
        for root in ("one", "two")
        for window in range(500)
    ]
    inputs = make_df("run_comparisons", [(1, "one", "two", None, None)]), make_df(
        "result_lines", rows
    )
    default_conf = {
        MIN_ROWS_SETTING: "20000",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    with scoped_settings(spark, default_conf):
        tasks = collect_task_metrics(spark, lambda: diff_runs(*inputs))
    assert sum(task.shuffleWriteMetrics().recordsWritten() for task in tasks) == len(
        rows
    )


def test_diff_runs_spreads_skewed_window_across_tasks(spark):
    rows = [make_result_line("one", "stuck", batch_id) for batch_id in range(2000)]
    rows += [make_result_line("two", "stuck", count=2000)] * 2000 + [
        make_result_line("two", "other")
    ]
    inputs = make_df("run_comparisons", [(1, "one", "two", None, None)]), make_df(
        "result_lines", rows
    )
    expected = [
        (1, "stuck", 4000, 4000, "equal"),
        (1, "other", 0, 2, "only_distributed"),
    ]
    assert_rows(diff_runs(*inputs), expected)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        tasks = collect_task_metrics(spark, lambda: diff_runs(*inputs))
    assert max(task.shuffleReadMetrics().recordsRead() for task in tasks) < 1000

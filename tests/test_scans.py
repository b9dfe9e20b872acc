"""Test how many times jobs scan their input with skewed keys and broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from dustvane.analytics.air_quality import compute_time_in_level
from dustvane.analytics.correlation import join_latest_weather
from dustvane.analytics.devices import detect_pm_spikes, find_stuck_runs
from dustvane.jobs.loads import CurrentPmReadings, iter_daily_loads
from dustvane.operators.messages import accepted_readings
from dustvane.session import scoped_settings
from dustvane.sources.tables import Tables
from dustvane.streaming.correlation import write_batches

pytestmark = pytest.mark.usefixtures("as_if_large")


class ScanCountingTable:
    """DataFrame wrapper that counts scans using a row accumulator."""

    def __init__(self, df) -> None:
        self._size = df.count()
        self._seen = df.sparkSession.sparkContext.accumulator(0)
        rows_read = self._seen

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        self.rows = df.mapInArrow(count_rows, df.schema)

    @property
    def scans(self) -> float:
        return self._seen.value / self._size


@pytest.fixture
def tables(spark, small_tables) -> Tables:
    return Tables(spark, small_tables)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_as_of_join_scans_each_table_at_most_three_times(spark, tables, threshold):
    weather = ScanCountingTable(tables.weather)
    pm = ScanCountingTable(tables.pm)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        join_latest_weather(weather.rows, pm.rows, tables.sensors).collect()
    assert 1 <= weather.scans <= 3
    assert 1 <= pm.scans <= 3


def test_reports_on_skewed_keys_sample_once_and_reuse_shuffle(tables):
    time_in_level_input = ScanCountingTable(tables.pm)
    weather = ScanCountingTable(tables.weather)
    pm = ScanCountingTable(tables.pm)
    compute_time_in_level(time_in_level_input.rows).collect()
    find_stuck_runs(weather.rows, pm.rows).collect()
    assert [table.scans for table in (time_in_level_input, weather, pm)] == [3, 3, 3]


def test_spike_detection_computes_both_hot_key_medians_in_one_scan(tables):
    pm = ScanCountingTable(tables.pm.withColumn("sensor_id", F.lit("hub")))
    detect_pm_spikes(pm.rows).collect()
    # The other three scans detect hot keys, then read the non-skewed and skewed rows for the result.
    assert pm.scans == 4


def test_daily_loads_share_one_source_scan(spark, tables, tmp_path):
    pm = ScanCountingTable(tables.pm)
    target_table = CurrentPmReadings(spark, str(tmp_path))
    for _, load in iter_daily_loads(pm.rows):
        target_table.merge(load)
    assert pm.scans == 1


def test_all_batch_directories_are_written_by_one_spark_job(spark, tables, tmp_path):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "batch folders")
    write_result = write_batches(accepted_readings(tables.messages), str(tmp_path))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(write_result.batch_ids) > 10
    assert len(sc.statusTracker().getJobIdsForGroup("batch folders")) == 1

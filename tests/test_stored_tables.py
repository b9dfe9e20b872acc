from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dustvane.jobs.archive import load_result_table
from dustvane.jobs.backfill import backfill_days
from dustvane.jobs.loads import CurrentPmReadings, HourlyWeather, iter_daily_loads
from dustvane.sources import versioned
from dustvane.sources.files import FileStore
from dustvane.sources.results import read_result_lines
from dustvane.sources.scratch import CHECKPOINT_SETTING, get_shared_dir
from dustvane.sources.versioned import VersionedTable
from tests.building import timestamp_at, make_df, label, make_reading
from tests.comparing import assert_rows

COUNTS_SCHEMA = "key int, amount bigint"
MINUTES_PER_DAY = 24 * 60


def add(table: VersionedTable, change_id: int | str, rows, agg_func=F.sum) -> bool:
    def combine(df):
        return df.groupBy("key").agg(agg_func("amount").alias("amount"))

    return table.merge(
        change_id, make_df(COUNTS_SCHEMA, rows), F.col("key") % 2, combine
    )


def list_partition_versions(table_dir) -> list[tuple[int, str]]:
    """Return sorted (version, partition) pairs for the table's partition directories."""
    paths = table_dir.glob("0*/part=*")
    return sorted(
        (int(path.parent.name.partition("-")[0]), path.name) for path in paths
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert add(table, "a", [(0, 1), (1, 1)])
    assert add(table, "b", [(1, 5), (3, 2)])

    reopened = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert not add(reopened, "b", [(1, 5), (3, 2)])
    assert_rows(reopened.read(), [(0, 1), (1, 6), (3, 2)])
    assert list_partition_versions(tmp_path) == [
        (1, "part=0"),
        (1, "part=1"),
        (2, "part=1"),
    ]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    def failing_sum(name):
        return F.when(F.sum(name) > 5, F.raise_error("planned failure")).otherwise(
            F.sum(name)
        )

    add(VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA), "a", [(0, 1)])
    with pytest.raises(Exception, match="planned failure"):
        add(
            VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA),
            "b",
            [(0, 9), (1, 1)],
            failing_sum,
        )

    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert_rows(table.read(), [(0, 1)])
    assert add(table, "b", [(0, 9), (1, 1)])
    assert_rows(table.read(), [(0, 10), (1, 1)])


def test_writer_deletes_only_its_own_expired_partition_versions(spark, tmp_path):
    add(VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA), "theirs", [(0, 1)])
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, grace_versions=1)
    for change_id in "abc":
        add(table, change_id, [(0, 1)])
    assert list_partition_versions(tmp_path) == [
        (1, "part=0"),
        (3, "part=0"),
        (4, "part=0"),
    ]
    reopened = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert reopened.changes == ("theirs", "a", "b", "c")
    assert_rows(reopened.read(), [(0, 4)])
    assert reopened.unused_folders() == sorted(map(str, tmp_path.glob("0*/part=0")))[:2]


def test_truncated_manifest_falls_back_to_previous_version(spark, tmp_path):
    for change_id in (0, 1, 2):
        add(VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA), change_id, [(0, 1)])
    latest_manifest = tmp_path / "_manifest-1.json"
    latest_manifest.write_text(latest_manifest.read_text()[:30])

    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert [add(table, change_id, [(0, 1)]) for change_id in (1, 2)] == [False, True]
    assert_rows(VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA).read(), [(0, 3)])


@pytest.mark.parametrize(
    ("combine", "stored_rows"), [(None, 26), (lambda df: df.distinct(), 10)]
)
def test_appends_are_compacted_and_table_opens_without_directory_listing(
    spark, tmp_path, monkeypatch, combine, stored_rows
):
    monkeypatch.setattr(versioned, "FAN_IN", 3)
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA, grace_versions=0)
    for change_id in range(26):
        table.append(change_id, make_df(COUNTS_SCHEMA, [(change_id % 2, 1)]), combine)
    assert len(list(tmp_path.glob("0*"))) == 6

    monkeypatch.delattr(FileStore, "names_in")
    reopened = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert reopened.read().count() == stored_rows
    assert reopened.holds(25) and not reopened.holds(26)


def test_corrections_take_precedence_regardless_of_load_order(spark, tmp_path):
    rows = [
        make_reading("a", 0, 9.0),
        make_reading("a", 0, 4.0, delay=MINUTES_PER_DAY),
        make_reading("a", 0, 5.0, delay=MINUTES_PER_DAY),
        make_reading("a", 0, float("nan"), delay=MINUTES_PER_DAY + 1),
        make_reading("", MINUTES_PER_DAY, 1.0),
        make_reading(None, MINUTES_PER_DAY, 1.0),
    ]
    first_df, second_df = (
        load_df for _, load_df in iter_daily_loads(make_df("pm_readings", rows))
    )
    table = CurrentPmReadings(spark, str(tmp_path))
    for load_df in (second_df, first_df, second_df):
        table.merge(load_df)
    assert_rows(
        table.read(),
        [(*rows[2], timestamp_at(days=0)), (*rows[4], timestamp_at(days=1))],
    )


def test_backlog_merge_matches_daily_merges_on_dirty_data(spark, tmp_path):
    corrected = make_reading("a", 0, 4.0, delay=2 * MINUTES_PER_DAY)
    early = make_reading("", MINUTES_PER_DAY, 1.0, delay=-1)
    rows = [
        make_reading("a", 0, 9.0),
        make_reading("a", 0, 3.0, delay=2 * MINUTES_PER_DAY),
        corrected,
        early,
    ] * 2
    rows += [make_reading(None, 0, 1.0), ("a", None, 1.0, 1.0, timestamp_at(days=1))]
    rows += [
        make_reading("a", 0, value, delay=3 * MINUTES_PER_DAY)
        for value in (None, float("inf"))
    ]
    loads = list(iter_daily_loads(make_df("pm_readings", rows)))
    expected = [
        (*corrected, timestamp_at()),
        (*early, timestamp_at(minutes=MINUTES_PER_DAY - 1)),
    ]

    daily_table, backlog_table = (
        CurrentPmReadings(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    for _, load_df in loads:
        daily_table.merge(load_df)
    assert_rows(daily_table.read(), expected)

    backlog_table.merge_backlog([])
    assert_rows(backlog_table.read(), [])
    for _ in range(2):
        backlog_table.merge_backlog(loads)
        assert_rows(backlog_table.read(), expected)


def test_late_readings_update_hourly_aggregate_exactly_once(spark, tmp_path):
    rows = [
        make_reading("a", 5, 10.0, 50.0),
        make_reading("a", 50, 20.0, 70.0, delay=MINUTES_PER_DAY),
    ]
    loads = list(iter_daily_loads(make_df("weather_readings", rows)))
    for is_new in (True, False):
        table = HourlyWeather(spark, str(tmp_path))
        assert [table.apply(*load) for load in loads] == [is_new, is_new]
    assert_rows(
        table.read(),
        [("a", timestamp_at(), 2, 15.0, 10.0, 20.0, 60.0, date(2026, 1, 2))],
    )


def test_backfill_overwrites_only_requested_dates(tmp_path):
    def backfill(value: float, days, *dates: date):
        rows = [make_reading("a", day * MINUTES_PER_DAY + 0.5, value) for day in days]
        input_dfs = make_df("weather_readings", rows), make_df("pm_readings", rows)
        output_df = backfill_days(*input_dfs, str(tmp_path), *dates, window_seconds=60)
        return output_df.select("window_start", "avg_pm2_5")

    backfill(1.0, [0, 1, 2, 3])
    rerun_df = backfill(2.0, [0, 1, 3], date(2026, 1, 2), date(2026, 1, 3))
    assert_rows(
        rerun_df, [(label(0), 1.0), (label(86400), 2.0), (label(3 * 86400), 1.0)]
    )


def test_reloading_results_overwrites_table(tmp_path):
    def load(*roots: str):
        lines_df = make_df(
            "result_lines", [(root, "part-0", 1, "{}") for root in roots]
        )
        return load_result_table(lines_df, str(tmp_path)).select("output_root")

    load("old")
    roots = ("007", "", "a/b=c %20", "2026-01-01")
    assert_rows(load(*roots), zip(roots))

    (tmp_path / "notes.txt").write_text("not part of the table")
    with pytest.raises(FileExistsError, match="notes.txt"):
        load("newer")


def test_nested_and_special_character_run_paths_are_read_in_one_scan(spark, tmp_path):
    run_dirs = {
        "outer": "é %20[1]",
        "same": "é %20[1]/",
        "inner": "é %20[1]/in",
        "longer": "é %20[1]2",
    }
    for name in ("outer", "inner", "longer"):
        (tmp_path / run_dirs[name]).mkdir()
        (tmp_path / run_dirs[name] / "part-0").write_text(name)
    lines_df = read_result_lines(
        spark, {name: f"{tmp_path}/{run_dir}" for name, run_dir in run_dirs.items()}
    )
    nested_rows = [
        (run, text) for run in ("outer", "same") for text in ("outer", "inner")
    ]
    assert_rows(
        lines_df.drop("file_path"),
        [*nested_rows, ("inner", "inner"), ("longer", "longer")],
    )
    assert (
        lines_df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_dir(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))

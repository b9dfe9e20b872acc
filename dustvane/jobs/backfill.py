"""Backfill the main job's windows from stored readings, treating each day as one batch."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.functions.utc import DAY, utc_date
from dustvane.operators import windows
from dustvane.operators.history import union_feeds_wide
from dustvane.sources.files import FileStore
from dustvane.sources.parquet import overwrite_partitions
from dustvane.sources.scratch import materialize

_EPOCH = date(1970, 1, 1)


def backfill_days(
    weather: DataFrame,
    pm: DataFrame,
    table_path: str,
    first_date: date | None = None,
    last_date: date | None = None,
    window_seconds: int = windows.WINDOW_SECONDS,
) -> DataFrame:
    """Overwrite the partitions in an inclusive date range (default: all) and return the table.

    Windows are partitioned by start date. A partition that no longer has any windows is cleared
    only if both bounds are given, so an open-ended run can't wipe out days whose readings have
    expired.
    """
    readings = union_feeds_wide(weather, pm)
    event_time = F.col("event_time")
    if first_date:
        readings = readings.where(
            event_time >= _first_window_start(first_date, window_seconds)
        )
    if last_date:
        readings = readings.where(
            event_time < _first_window_start(last_date + timedelta(1), window_seconds)
        )

    totals_df = windows.window_totals(readings, (), window_seconds).where(
        windows.has_both_feeds()
    )
    dated_df = totals_df.withColumn("reading_date", utc_date(F.col("window_start")))
    result_df = windows.with_correlation(
        windows.to_means(dated_df, ["reading_date"]), "reading_date"
    )
    if first_date and last_date:
        result_df = materialize(result_df)
        _clear_stale_partitions(result_df, table_path, first_date, last_date)
    return overwrite_partitions(result_df, table_path, "reading_date")


def _first_window_start(day: date, window_seconds: int) -> Column:
    """Return the start of a date's first window as a constant, to allow predicate pushdown."""
    midnight = (day - _EPOCH).days * DAY
    return F.timestamp_seconds(F.lit(midnight + -midnight % window_seconds))


def _clear_stale_partitions(
    df: DataFrame, table_path: str, first_date: date, last_date: date
) -> None:
    dates_with_data = {day for (day,) in df.select("reading_date").distinct().collect()}
    empty_df = df.drop("reading_date").limit(0)
    for partition_dir in FileStore(df.sparkSession, table_path).names_in(table_path):
        day = date.fromisoformat(partition_dir.removeprefix("reading_date="))
        if first_date <= day <= last_date and day not in dates_with_data:
            empty_df.write.mode("overwrite").parquet(f"{table_path}/{partition_dir}")

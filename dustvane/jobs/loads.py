"""Tables updated by daily incremental loads. A load is all data received on one UTC date.

Both tables are partitioned by event date, so a load rewrites the partition for its own date and
the few earlier partitions affected by late-arriving readings.
"""

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.feeds import PM, WEATHER
from dustvane.functions.utc import DAY, HOUR, floor_time, period_start, utc_date
from dustvane.operators.history import filter_identified
from dustvane.sources.files import FileStore
from dustvane.sources.parquet import read_with_matching_schema
from dustvane.sources.scratch import new_scratch_path
from dustvane.sources.versioned import VersionedTable


def filter_by_load_date(readings: DataFrame, load_date: date) -> DataFrame:
    """Return the readings received on ``load_date``, using a range filter for predicate pushdown."""
    received_at = F.col("received_at")
    epoch_days = F.unix_date(F.lit(load_date)).cast("bigint")
    start = period_start(epoch_days, DAY)
    end = period_start(epoch_days + 1, DAY)
    return readings.where((received_at >= start) & (received_at < end))


def iter_daily_loads(readings: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each load date and its readings in date order.

    The input is scanned once and staged in date partitions, so each load reads only its own rows.
    """
    spark = readings.sparkSession
    staging_path = new_scratch_path(readings.sparkSession, "loads")
    dated_df = readings.withColumn("load", utc_date(F.col("received_at")))
    dated_df.write.partitionBy("load").parquet(staging_path)
    for partition_dir in FileStore(spark, staging_path).names_in(staging_path):
        yield date.fromisoformat(
            partition_dir.removeprefix("load=")
        ), read_with_matching_schema(readings, f"{staging_path}/{partition_dir}")


class CurrentPmReadings:
    """PM readings deduplicated by sensor and event time, keeping the latest version received."""

    _SCHEMA = (
        "sensor_id string, event_time timestamp, pm2_5 double, pm10 double, "
        "received_at timestamp, first_received_at timestamp"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, self._SCHEMA)

    def merge(self, load_df: DataFrame) -> None:
        """Upsert readings. The operation is idempotent and order-independent."""
        versions = filter_identified(load_df, PM).withColumn(
            "first_received_at", F.col("received_at")
        )
        partition_date = utc_date(F.col("event_time"))
        self._table.merge(
            None, versions, partition_date, self._winners, combine_first=False
        )

    def merge_backlog(self, loads: Iterable[tuple[date, DataFrame]]) -> None:
        """Upsert several daily loads one at a time, newest first.

        This stores a day's few late readings before the bulk of its data, which is written once.
        In oldest-first order, every load with a late reading would rewrite that whole partition.
        """
        for _, load_df in sorted(loads, key=lambda item: item[0], reverse=True):
            self.merge(load_df)

    def read(self) -> DataFrame:
        return self._table.read()

    @staticmethod
    def _winners(versions: DataFrame) -> DataFrame:
        return (
            versions.groupBy("sensor_id", "event_time")
            .agg(
                F.max(F.struct("received_at", *PM.measures)).alias("winner"),
                F.min("first_received_at").alias("first_received_at"),
            )
            .select("sensor_id", "event_time", "winner.*", "first_received_at")
        )


class HourlyWeather:
    """Hourly weather aggregates per sensor. Stores sums so late readings can be merged in."""

    _SCHEMA = (
        "sensor_id string, hour_start timestamp, readings bigint, sum_temperature double, "
        "min_temperature double, max_temperature double, sum_humidity double, last_load date"
    )
    _COMBINED_BY = {
        "readings": F.sum,
        "sum_temperature": F.sum,
        "min_temperature": F.min,
        "max_temperature": F.max,
        "sum_humidity": F.sum,
        "last_load": F.max,
    }

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, self._SCHEMA)

    @property
    def applied_loads(self) -> list[date]:
        return [date.fromisoformat(change_id) for change_id in self._table.changes]

    def apply(self, load_date: date, load_df: DataFrame) -> bool:
        """Merge a complete daily load unless already applied. Return whether it was new."""
        temperature = F.col("temperature")
        partial_aggs_df = filter_identified(load_df, WEATHER).select(
            "sensor_id",
            floor_time(F.col("event_time"), HOUR).alias("hour_start"),
            F.lit(1).alias("readings"),
            temperature.alias("sum_temperature"),
            temperature.alias("min_temperature"),
            temperature.alias("max_temperature"),
            F.col("humidity").alias("sum_humidity"),
            F.lit(load_date).alias("last_load"),
        )
        partition_date = utc_date(F.col("hour_start"))
        return self._table.merge(
            load_date.isoformat(), partial_aggs_df, partition_date, self._add_up
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "sensor_id",
            "hour_start",
            "readings",
            (F.col("sum_temperature") / F.col("readings")).alias("avg_temperature"),
            "min_temperature",
            "max_temperature",
            (F.col("sum_humidity") / F.col("readings")).alias("avg_humidity"),
            "last_load",
        )

    @classmethod
    def _add_up(cls, df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in cls._COMBINED_BY.items()
        ]
        return df.groupBy("sensor_id", "hour_start").agg(*agg_exprs)

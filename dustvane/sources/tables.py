"""Schemas and readers for the sensor network's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dustvane.feeds import Feed
from dustvane.operators.execution import repartition_if_small

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "sensor_messages": (
        "message_id bigint, topic string, msg_key binary, msg_value binary, "
        "arrived_at timestamp, batch_id bigint"
    ),
    "weather_lines": _LINES_SCHEMA,
    "pm_lines": _LINES_SCHEMA,
    "weather_readings": (
        "sensor_id string, event_time timestamp, temperature double, humidity double, "
        "received_at timestamp"
    ),
    "pm_readings": (
        "sensor_id string, event_time timestamp, pm2_5 double, pm10 double, received_at timestamp"
    ),
    "result_lines": "output_root string, file_path string, line_no bigint, line_text string",
    "run_comparisons": (
        "comparison_id bigint, single_root string, distributed_root string, "
        "single_seconds double, distributed_seconds double"
    ),
    "sensors": "sensor_id string, site_id bigint, sensor_kind string, device_model string",
    "sites": "site_id bigint, district string, land_use string, latitude double, longitude double",
    "reference_readings": (
        "sensor_id string, event_time timestamp, temperature double, humidity double, "
        "pm2_5 double, pm10 double"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored as ``<name>.parquet`` files or directories under ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, feed: Feed) -> DataFrame:
        """Read a feed's readings table as a file stream. The table must be a directory."""
        name = f"{feed.name}_readings"
        return self.spark.readStream.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def lines(self, feed: Feed) -> DataFrame:
        """Read the raw lines of a feed's gateway files."""
        return self.read(f"{feed.name}_lines")

    @property
    def messages(self) -> DataFrame:
        """The log of all messages delivered by the broker."""
        return self.read("sensor_messages")

    @property
    def payloads(self) -> DataFrame:
        """The message log, repartitioned if small so that parsing uses all cores."""
        return repartition_if_small(self.messages, "message_id")

    @property
    def weather(self) -> DataFrame:
        """Historical weather readings, typed but not validated."""
        return self.read("weather_readings")

    @property
    def pm(self) -> DataFrame:
        """Historical particulate readings, typed but not validated."""
        return self.read("pm_readings")

    @property
    def result_lines(self) -> DataFrame:
        """The lines of all output files from past runs, repartitioned for parsing if small."""
        return repartition_if_small(self.read("result_lines"))

    @property
    def comparisons(self) -> DataFrame:
        """The pairs of runs to compare, with their elapsed times."""
        return self.read("run_comparisons")

    @property
    def sensors(self) -> DataFrame:
        """The sensor registry."""
        return self.read("sensors")

    @property
    def sites(self) -> DataFrame:
        """The monitoring sites."""
        return self.read("sites")

    @property
    def reference(self) -> DataFrame:
        """Readings from calibrated reference instruments co-located with a sensor."""
        return self.read("reference_readings")

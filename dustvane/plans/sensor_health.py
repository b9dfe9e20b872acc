"""Sensor health and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from dustvane.analytics import deliveries, devices
from dustvane.sources.tables import Tables


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles per feed and device model, to tune allowed lateness."""
    tables = Tables(spark, data_dir)
    return deliveries.compute_delay_percentiles(
        tables.weather, tables.pm, tables.sensors
    )


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose duplicate or conflicting readings distort the window means."""
    tables = Tables(spark, data_dir)
    return deliveries.audit_duplicate_readings(tables.weather, tables.pm)


def sensor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null, timestamp and range checks that the main job omits, per sensor and day."""
    tables = Tables(spark, data_dir)
    return deliveries.summarize_daily_quality(tables.weather, tables.pm)


def sensor_registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reporting sensors against the sensor registry."""
    tables = Tables(spark, data_dir)
    return deliveries.audit_sensor_registry(
        tables.weather, tables.pm, tables.sensors, tables.sites
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over three hours in each sensor's readings, including ongoing outages."""
    tables = Tables(spark, data_dir)
    return deliveries.find_outages(tables.weather, tables.pm)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive readings with identical values from one sensor."""
    tables = Tables(spark, data_dir)
    return devices.find_stuck_runs(tables.weather, tables.pm)


def pm_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect individual PM2.5 readings that are outliers for their sensor and day."""
    return devices.detect_pm_spikes(Tables(spark, data_dir).pm)


def twin_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between co-located particulate sensors."""
    tables = Tables(spark, data_dir)
    return devices.compare_colocated_sensors(tables.pm, tables.sensors)


def sensor_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each particulate sensor's drift rate relative to the others in its district."""
    tables = Tables(spark, data_dir)
    return devices.estimate_sensor_drift(tables.pm, tables.sensors, tables.sites)

"""Calibrate each sensor's PM2.5 against temporarily co-located reference instruments.

On a log scale, each sensor has a constant offset, and a few also drift linearly. Co-location
periods are too short to reveal drift, so it is estimated against the sensor's district instead.
The offset is the median difference from the reference after removing drift. Sensors with few
comparisons are shrunk towards their device model's median; unknown ones use the network median.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dustvane.analytics.devices import estimate_sensor_drift
from dustvane.feeds import PM
from dustvane.functions.environment import is_plausible
from dustvane.functions.numeric import is_finite
from dustvane.functions.utc import DAY
from dustvane.operators.history import UNKNOWN, has_plausible_timestamp, filter_measured
from dustvane.operators.joins import lookup_join
from dustvane.operators.quantiles import GROUP_SIZE, group_medians
from dustvane.sources.scratch import materialize

# Slower trends relative to the district mostly reflect environmental change, not device drift.
MIN_DRIFT_PER_DAY = 0.04
# Weight of the device-model prior, as an equivalent number of reference comparisons.
MODEL_WEIGHT = 1.0


def clean_pm(pm: DataFrame) -> DataFrame:
    """Keep readings with a plausible timestamp and values that a working device can report."""
    plausible = is_plausible(**{name: F.col(name) for name in PM.measures})
    return filter_measured(pm, PM).where(has_plausible_timestamp() & plausible)


def with_reference(readings: DataFrame, reference: DataFrame) -> DataFrame:
    """Add ``reference_pm2_5`` where a co-located instrument has a reading at the same time."""
    valid = reference.where(is_finite(F.col("pm2_5")))
    lookup = valid.select(
        "sensor_id", "event_time", F.col("pm2_5").alias("reference_pm2_5")
    )
    return lookup_join(readings, lookup, ["sensor_id", "event_time"], "left")


def fit_calibration(
    pm: DataFrame,
    reference: DataFrame,
    sensors: DataFrame,
    sites: DataFrame,
    cutoff: datetime,
    model_path: str,
    min_drift: float = MIN_DRIFT_PER_DAY,
) -> None:
    """Fit a calibration against reference readings before the cutoff and save it to a new path.

    The saved table holds each sensor's ``log_gain`` and its drift over the observed date range. The
    row with a null ``sensor_id`` is the default for all other sensors.
    """
    readings = clean_pm(pm)
    date_ranges = readings.groupBy("sensor_id").agg(
        F.min(_epoch_days()).alias("first_day"), F.max(_epoch_days()).alias("last_day")
    )
    trends = estimate_sensor_drift(readings, sensors, sites).where(
        F.abs("drift_per_day") >= min_drift
    )
    drifts = materialize(
        trends.select("sensor_id", "drift_per_day").join(date_ranges, "sensor_id")
    )

    paired = with_reference(readings, reference.where(F.col("event_time") < cutoff))
    valid_pairs = paired.where((F.col("pm2_5") > 0) & (F.col("reference_pm2_5") > 0))
    log_ratios = materialize(
        valid_pairs.select(
            "sensor_id", "event_time", F.expr("ln(reference_pm2_5) - ln(pm2_5) AS gap")
        )
    )
    with_drift = lookup_join(log_ratios, drifts, ["sensor_id"], "left")
    sensor_gains = group_medians(
        with_drift, ["sensor_id"], F.col("gap") + _accumulated_drift(), "own"
    )
    devices = materialize(
        sensor_gains.join(sensors, "sensor_id", "full").fillna(UNKNOWN, "device_model")
    )

    colocated = devices.dropna(subset="own").withColumn("network", F.lit(0))
    network_row = group_medians(colocated, ["network"], F.col("own"), "gain").first()
    network_gain = F.lit(network_row["gain"] if network_row else 0.0)
    model_gains = group_medians(
        colocated, ["device_model"], F.col("own"), "usual"
    ).drop(GROUP_SIZE)
    prior = F.coalesce("usual", network_gain)
    count = F.col(GROUP_SIZE)
    gain = F.coalesce(
        (count * F.col("own") + MODEL_WEIGHT * prior) / (count + MODEL_WEIGHT), prior
    )
    gains = lookup_join(devices, materialize(model_gains), ["device_model"], "left")
    per_sensor = gains.select("sensor_id", gain.alias("log_gain")).join(
        drifts, "sensor_id", "left"
    )
    fallback = pm.sparkSession.range(1).select(network_gain.alias("log_gain"))
    per_sensor.unionByName(fallback, allowMissingColumns=True).write.parquet(model_path)


def calibrate(readings: DataFrame, model_path: str) -> DataFrame:
    """Add ``calibrated_pm2_5`` from a saved model. Unknown or null ids use the network gain."""
    model = readings.sparkSession.read.parquet(model_path)
    network_gain = model.where(F.col("sensor_id").isNull()).first()["log_gain"]
    factor = F.exp(F.coalesce("log_gain", F.lit(network_gain)) - _accumulated_drift())
    joined = lookup_join(readings, model, ["sensor_id"], "left")
    return joined.select(
        *readings.columns, (F.col("pm2_5") * factor).alias("calibrated_pm2_5")
    )


def _epoch_days() -> Column:
    return F.unix_seconds("event_time") / DAY


def _accumulated_drift() -> Column:
    """Return a sensor's cumulative drift, without extrapolating beyond its observed date range."""
    days = F.greatest(
        F.least(_epoch_days(), "last_day") - F.col("first_day"), F.lit(0.0)
    )
    return F.coalesce(F.col("drift_per_day") * days, F.lit(0.0))

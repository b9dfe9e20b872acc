"""Classify anomalous readings as device faults or real events.

Every weather and PM reading is evaluated. For each sensor and measure, three properties are
estimated from history: the typical spread of the values, how closely they track the district
median, and whether they trend steadily away from it. A reading is anomalous if it fails a basic
validation check, deviates from a baseline or has drifted. It gets the first matching diagnosis:

=================== ===== ===========================================================
Diagnosis           Fault Evidence
=================== ===== ===========================================================
``wrong_clock``     yes   The event time is missing or days from the arrival time.
``missing_measure`` yes   A value is null, NaN or infinite.
``out_of_range``    yes   The values are implausible for a working device.
``stuck``           yes   The sensor kept repeating both of its values.
``drift``           yes   The sensor has been diverging from its district for days.
``area_event``      no    The district median deviated in the same direction.
``local_event``     no    A co-located sensor showed the same deviation.
``contradicted``    yes   A co-located sensor did not show the deviation.
``spike``           yes   The deviation is absent from the sensor's adjacent hours.
``unconfirmed``     null  It persisted, but no co-located sensor could confirm it.
=================== ===== ===========================================================

From ``drift`` on, each measure is evaluated separately, with PM on a log scale. A fault in one of
a reading's measures takes precedence over a real event in the other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustvane.analytics.devices import find_stuck_runs
from dustvane.feeds import PM, WEATHER
from dustvane.functions.environment import log_pm
from dustvane.functions.numeric import is_finite
from dustvane.functions.statistics import MAD_TO_STDDEV, pearson
from dustvane.functions.utc import HOUR, period_number
from dustvane.operators.execution import repartition_by_key
from dustvane.operators.history import (
    event_hour,
    has_plausible_values,
    has_plausible_timestamp,
    stack_feeds,
)
from dustvane.operators.joins import lookup_join
from dustvane.operators.quantiles import GROUP_SIZE, group_medians
from dustvane.operators.slicing import apply_per_key
from dustvane.session import scoped_settings
from dustvane.sources.scratch import materialize

# Robust z-score thresholds for flagging an outlier and for corroborating one.
OUTLIER_THRESHOLD = 5.0
SUPPORT_THRESHOLD = 2.5

_MIN_PEERS = 3
_MIN_HISTORY_HOURS = 12
# Lower bounds on a sensor's spread: in degrees, percentage points, and relative terms for PM.
_MIN_SPREADS = {"temperature": 0.5, "humidity": 3.0, "pm2_5": 0.15, "pm10": 0.15}
# Duration, correlation and size (in multiples of the minimum spread) for a trend to count as drift.
_MIN_DRIFT_HOURS = 60
_MIN_DRIFT_CORRELATION = 0.9
_DRIFT_SPREADS = 2.0

# Approximate number of sensors per block when comparing sensors with their district.
_BLOCK_SENSORS = 128
# Allow a join to reuse an existing partitioning on a subset of its join keys.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_SENSOR_KEYS = ["feed", "sensor_id"]
_SENSOR_HOUR_KEYS = [*_SENSOR_KEYS, "hour"]
_BLOCK_KEYS = ["district", "block"]
# Each sensor belongs to one block. Including the block keys avoids a shuffle in per-series windows.
_SERIES_KEYS = ["sensor_id", "measure", *_BLOCK_KEYS]
_READING_KEYS = ["feed", "sensor_id", "event_time", "value_a", "value_b"]


def diagnose_readings(
    weather: DataFrame, pm: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each distinct anomalous reading with its ``diagnosis``, ``is_fault`` and scores.

    The two scores belong to the ``measure`` that determined the diagnosis, and are null if there is
    too little baseline data. The measure and both scores are null if a basic validation check
    determined it. Readings without a sensor id go through only the basic checks.
    """
    runs = find_stuck_runs(
        weather.where(has_plausible_timestamp()), pm.where(has_plausible_timestamp())
    )
    readings = stack_feeds(weather, pm).withColumns(
        {"hour": event_hour(), "defect": _first_failed_check()}
    )
    valid = readings.where(F.col("defect").isNull() & F.col("sensor_id").isNotNull())
    context = _hourly_context(
        _aggregate_sensor_hours(valid, _locate_sensors(valid, sensors, sites))
    )
    run_hours = _explode_runs_by_hour(runs)
    candidates = _with_stuck_flag(
        _filter_to_flagged_hours(valid, context, run_hours), run_hours
    )
    levels = _unpivot_measures(candidates, "value").withColumn(
        "level", _scale_value("value")
    )

    history_score = F.col("history_score")
    neighbour_score = F.col("neighbour_score")
    max_abs_score = F.greatest(F.abs(history_score), F.abs(neighbour_score))
    is_outlier = max_abs_score > OUTLIER_THRESHOLD
    with_context = levels.join(context, [*_SENSOR_HOUR_KEYS, "measure"], "left")
    scored = with_context.withColumns(_deviation_scores(F.col("level")))
    anomalies = scored.where(F.col("stuck") | F.col("drifted") | is_outlier)
    diagnosed = anomalies.withColumns(
        {"defect": F.when(F.col("stuck"), "stuck"), "verdict": _diagnose_measure()}
    )

    is_fault = F.col("verdict.is_fault")
    priority = F.when(is_fault, 2).when(~is_fault, 0).otherwise(1)
    finding = F.struct(
        "measure", history_score, neighbour_score, "verdict.diagnosis", is_fault
    )
    sort_key = F.struct(priority, max_abs_score, finding.alias("finding"))
    ranked = F.when(F.col("defect").isNull(), sort_key)
    return (
        diagnosed.select(*_READING_KEYS, "defect", ranked.alias("ranked"))
        .unionByName(readings.dropna(subset="defect"), allowMissingColumns=True)
        .groupBy(*_READING_KEYS)
        .agg(
            F.min("defect").alias("defect"), F.max("ranked")["finding"].alias("finding")
        )
        .select(*_READING_KEYS, "defect", "finding.*")
        .withColumn("is_fault", F.isnull("diagnosis") | F.col("is_fault"))
        .withColumn("diagnosis", F.coalesce("diagnosis", "defect"))
        .drop("defect")
    )


def _first_failed_check() -> Column:
    """Return the name of the first validation check a reading fails, or null if all pass."""
    is_complete = is_finite(F.col("value_a")) & is_finite(F.col("value_b"))
    return (
        F.when(~has_plausible_timestamp().eqNullSafe(True), "wrong_clock")
        .when(~is_complete.eqNullSafe(True), "missing_measure")
        .when(~has_plausible_values(), "out_of_range")
    )


def _unpivot_measures(df: DataFrame, *names: str) -> DataFrame:
    """Unpivot to one row per ``measure``, taking ``<name>`` from ``<name>_a`` or ``<name>_b``."""
    stack_args = []
    for suffix, weather_measure, pm_measure in zip("ab", WEATHER.measures, PM.measures):
        stack_args.append(
            F.when(F.col("feed") == PM.name, pm_measure).otherwise(weather_measure)
        )
        stack_args += [F.col(f"{name}_{suffix}") for name in names]
    return df.select("*", F.stack(F.lit(2), *stack_args).alias("measure", *names))


def _scale_value(column: str) -> Column:
    """Log-transform PM values and leave weather values unchanged. The transform is monotonic."""
    return F.when(F.col("feed") == PM.name, log_pm(F.col(column))).otherwise(
        F.col(column)
    )


def _deviation_scores(level: Column) -> dict[str, Column]:
    """Return robust z-scores of ``level`` against the sensor's history and against its district."""
    return {
        "history_score": (level - F.col("usual_level")) / F.col("level_spread"),
        "neighbour_score": (level - F.col("area") - F.col("usual_excess"))
        / F.col("excess_spread"),
    }


def _diagnose_measure() -> Column:
    """Return the first matching diagnosis and its fault flag for an anomalous measure."""
    history_score = F.col("history_score")
    neighbour_score = F.col("neighbour_score")
    area_deviates = F.signum(history_score) * F.col("area_score") > SUPPORT_THRESHOLD
    direction = F.signum(F.coalesce(neighbour_score, history_score))
    is_persistent = (
        F.greatest(direction * F.col("before"), direction * F.col("after"))
        > SUPPORT_THRESHOLD
    )
    rules = [
        (F.col("drifted"), "drift", True),
        (
            area_deviates & (F.abs(neighbour_score) <= OUTLIER_THRESHOLD),
            "area_event",
            False,
        ),
        (direction * F.col("twins") > SUPPORT_THRESHOLD, "local_event", False),
        (F.col("twins").isNotNull(), "contradicted", True),
        (~is_persistent.eqNullSafe(True), "spike", True),
        (F.lit(True), "unconfirmed", None),
    ]
    diagnoses = [
        F.when(
            condition,
            F.struct(F.lit(name).alias("diagnosis"), F.lit(is_fault).alias("is_fault")),
        )
        for condition, name, is_fault in rules
    ]
    return F.coalesce(*diagnoses)


def _locate_sensors(
    readings: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the ``district`` and its number of ``blocks`` for each feed and reporting sensor.

    ``site_id`` is null unless another sensor at the same site reports on the same feed.
    """
    sensor_sites = lookup_join(sensors, sites, ["site_id"], "left")
    locations = sensor_sites.select("sensor_id", "site_id", "district")
    reporting = materialize(
        readings.select(*_SENSOR_KEYS).distinct().join(locations, "sensor_id", "left")
    )
    n_blocks = F.ceil(F.count("*") / _BLOCK_SENSORS).alias("blocks")
    shared_site = F.when(F.col("count") > 1, F.col("site_id")).alias("site_id")
    return materialize(
        reporting.join(
            reporting.groupBy("feed", "site_id").count(), ["feed", "site_id"], "left"
        )
        .join(reporting.groupBy("district").agg(n_blocks), "district", "left")
        .select(*_SENSOR_KEYS, shared_site, "district", "blocks")
    )


def _aggregate_sensor_hours(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each measure's mean level, min and max per sensor-hour, and join the location."""
    aggregations = []
    for suffix in "ab":
        column = f"value_{suffix}"
        aggregations.append(F.avg(_scale_value(column)).alias(f"level_{suffix}"))
        aggregations += [
            F.min(column).alias(f"low_{suffix}"),
            F.max(column).alias(f"high_{suffix}"),
        ]

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*_SENSOR_HOUR_KEYS)
            .agg(*aggregations)
            .join(locations, _SENSOR_KEYS, "left")
        )

    # This sort order improves compression, both in files and in later shuffles.
    hourly = apply_per_key(readings, _SENSOR_KEYS, aggregate)
    return materialize(hourly.sortWithinPartitions("sensor_id", "feed", "hour"))


def _with_district_median(hourly: DataFrame) -> DataFrame:
    """Repartition by block, unpivot by measure and add the hourly district median as ``area``."""
    located = _unpivot_measures(hourly.dropna(subset="district"), "level")
    medians = group_medians(
        located, ["district", "blocks", "measure", "hour"], F.col("level"), "area"
    )
    medians = materialize(
        medians.where(F.col(GROUP_SIZE) >= _MIN_PEERS).drop(GROUP_SIZE)
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = (
        medians.withColumn("block", block_ids).drop("blocks").hint("shuffle_hash")
    )

    sensor_hash = F.xxhash64("sensor_id")
    salted = hourly.withColumn(
        "block", F.coalesce(F.pmod(sensor_hash, F.col("blocks")), sensor_hash)
    )
    levels = _unpivot_measures(
        repartition_by_key(salted, *_BLOCK_KEYS), "level", "low", "high"
    )
    return levels.join(replicated, [*_BLOCK_KEYS, "measure", "hour"], "left")


def _hourly_context(hourly: DataFrame) -> DataFrame:
    """Return baselines and supporting scores for each sensor, measure and hour with an anomaly.

    Scores are monotonic in the value, so an hour has an outlier only if its min or max is one.
    For all other hours, only the hourly score (``surprise``) at shared sites is kept. It is needed
    for ``twins``, the mean score of the other sensors at the site.
    """
    with_excess = _with_district_median(hourly).withColumn(
        "excess", F.col("level") - F.col("area")
    )
    time_window = Window.partitionBy(*_SERIES_KEYS).orderBy("hour")
    scores = _deviation_scores(F.col("level"))
    area_deviation = F.col("area") - F.median("area").over(
        Window.partitionBy(*_SERIES_KEYS)
    )
    extreme_scores = [
        score
        for name in ("low", "high")
        for score in _deviation_scores(_scale_value(name)).values()
    ]
    has_anomaly = F.col("drifted") | (
        F.greatest(*map(F.abs, extreme_scores)) > OUTLIER_THRESHOLD
    )
    baseline_columns = (
        "usual_level",
        "level_spread",
        "usual_excess",
        "excess_spread",
        "drifted",
    )
    evidence = F.struct(*baseline_columns, "area", "area_score", "before", "after")
    scored = (
        _with_drift(_with_baselines(with_excess, ["level", "excess"]))
        .withColumn("area_score", area_deviation / F.col("level_spread"))
        .withColumn(
            "surprise", F.coalesce(scores["neighbour_score"], scores["history_score"])
        )
        .withColumn("before", F.max("surprise").over(time_window.rangeBetween(-1, -1)))
        .withColumn("after", F.max("surprise").over(time_window.rangeBetween(1, 1)))
        .withColumn("grounds", F.when(has_anomaly, evidence))
        .select(*_SENSOR_HOUR_KEYS, "measure", "site_id", "surprise", "grounds")
    )
    with scoped_settings(hourly.sparkSession, _COPARTITION_JOIN_CONF):
        scored = materialize(scored.dropna("all", subset=["site_id", "grounds"]))

    site_hour_keys = ["measure", "site_id", "hour"]
    shared_sites = materialize(
        scored.dropna(subset="site_id")
        .groupBy(*site_hour_keys)
        .agg(
            F.sum("surprise").alias("site_surprise"),
            F.count("surprise").alias("site_sensors"),
        )
        .where(F.col("site_sensors") > 1)
    )
    colocated_score = (F.col("site_surprise") - F.col("surprise")) / (
        F.col("site_sensors") - 1
    )
    anomalies = lookup_join(
        scored.dropna(subset="grounds"), shared_sites, site_hour_keys, "left"
    )
    return materialize(
        anomalies.select(
            *_SENSOR_HOUR_KEYS, "measure", "grounds.*", colocated_score.alias("twins")
        )
    )


def _min_spread() -> Column:
    return F.coalesce(
        *[
            F.when(F.col("measure") == name, spread)
            for name, spread in _MIN_SPREADS.items()
        ]
    )


def _with_baselines(hourly: DataFrame, columns: list[str]) -> DataFrame:
    """Add each column's median and MAD-based spread per series, given enough history."""
    series_window = Window.partitionBy(*_SERIES_KEYS)
    medians, spreads = {}, {}
    for name in columns:
        has_enough_history = F.count(name).over(series_window) >= _MIN_HISTORY_HOURS
        medians[f"usual_{name}"] = F.when(
            has_enough_history, F.median(name).over(series_window)
        )
        mad = F.median(F.abs(F.col(name) - F.col(f"usual_{name}"))).over(series_window)
        spreads[f"{name}_spread"] = F.greatest(MAD_TO_STDDEV * mad, _min_spread())
    return hourly.withColumns(medians).withColumns(spreads)


def _with_drift(hourly: DataFrame) -> DataFrame:
    """Add ``drifted``: whether a linear trend has moved the sensor far from its district median.

    The trend is fitted to daily medians, so neither spikes nor the site's daily cycle mask it.
    """
    series_window = Window.partitionBy(*_SERIES_KEYS)
    day_window = Window.partitionBy(*_SERIES_KEYS, F.floor(F.col("hour") / 24))
    valid_hour = F.when(F.isnotnull("excess"), F.col("hour"))
    daily_aggs = {"day_excess": F.median("excess"), "midday": F.avg(valid_hour)}
    smoothed = hourly.withColumns(
        {name: agg.over(day_window) for name, agg in daily_aggs.items()}
    )

    excess, time = map(F.col, daily_aggs)
    has_trend = F.abs(pearson(time, excess, series_window)) >= _MIN_DRIFT_CORRELATION
    has_enough_history = F.count(valid_hour).over(series_window) >= _MIN_DRIFT_HOURS
    elapsed = F.col("hour") - F.min(valid_hour).over(series_window)
    cumulative_drift = F.abs(F.regr_slope(excess, time).over(series_window) * elapsed)
    drifted = (
        has_enough_history
        & has_trend
        & (cumulative_drift > _DRIFT_SPREADS * _min_spread())
    )
    return smoothed.withColumn("drifted", drifted).drop(*daily_aggs)


def _explode_runs_by_hour(runs: DataFrame) -> DataFrame:
    """Explode runs to one row per hour they overlap, giving joins a more selective key."""
    first_hour, last_hour = (
        period_number(F.col(name), HOUR) for name in ("run_start", "run_end")
    )
    return materialize(runs.drop("points")).withColumn(
        "hour", F.explode(F.sequence(first_hour, last_hour))
    )


def _filter_to_flagged_hours(
    readings: DataFrame, context: DataFrame, run_hours: DataFrame
) -> DataFrame:
    """Keep readings from sensor-hours that contain an anomaly or overlap a stuck run."""
    flagged = (
        context.select(*_SENSOR_HOUR_KEYS)
        .union(run_hours.select(*_SENSOR_HOUR_KEYS))
        .hint("shuffle_hash")
    )
    return apply_per_key(
        readings,
        _SENSOR_HOUR_KEYS,
        lambda df: df.join(flagged, _SENSOR_HOUR_KEYS, "semi"),
    )


def _with_stuck_flag(readings: DataFrame, run_hours: DataFrame) -> DataFrame:
    """Add ``stuck``: whether a reading belongs to one of the stuck runs in ``run_hours``."""
    join_keys = [*_SENSOR_HOUR_KEYS, "value_a", "value_b"]
    run_hours = run_hours.withColumnsRenamed(
        {name: f"run_{name}" for name in join_keys}
    ).hint("merge")
    join_conditions = [F.col(name) == F.col(f"run_{name}") for name in join_keys]
    join_conditions.append(
        F.col("event_time").between(F.col("run_start"), F.col("run_end"))
    )
    is_stuck = F.col("run_start").isNotNull().alias("stuck")
    return readings.join(run_hours, join_conditions, "left").select(
        *readings.columns, is_stuck
    )

"""Test models against NumPy reference solutions, synthetic patterns and held-out data."""

import math
from datetime import UTC, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from dustvane.models import forecast, pm_calibration, stand_in
from dustvane.models.anomalies import score_hourly_anomalies
from dustvane.models.calibration import sensor_levels
from dustvane.models.faults import diagnose_readings
from dustvane.models.least_squares import network_regression, site_regressions
from dustvane.models.patterns import cluster_profiles, daily_profiles
from dustvane.models.robust_fit import robust_fit
from dustvane.plans import models
from dustvane.sources.tables import Tables
from tests.building import SITE_HOURS_SCHEMA, timestamp_at, make_df, make_reading
from tests.comparing import assert_rows, collect_rows

HOUR_48 = datetime(1970, 1, 3, tzinfo=UTC)


def make_synthetic_hours(num_hours: int, seed: int = 0) -> np.ndarray:
    """Generate hourly temperature, humidity, PM2.5 and PM10 columns with a few outliers."""
    rng = np.random.default_rng(seed)
    temperature = rng.normal(18, 6, num_hours)
    humidity = 90 - 2 * temperature + rng.normal(0, 8, num_hours)
    pm2_5 = 30 - 0.8 * temperature + 0.2 * humidity + rng.normal(0, 7, num_hours)
    pm2_5[::17] += 400
    return np.column_stack(
        [temperature, humidity, pm2_5, 2 * pm2_5 + rng.normal(0, 3, num_hours)]
    )


def site_hours(*sites):
    rows = [
        (site, hour, *row)
        for site, data in enumerate(sites)
        for hour, row in enumerate(data)
    ]
    return make_df(SITE_HOURS_SCHEMA, rows)


def make_design_matrix(data: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(data)), data[:, :2]])


def fit_least_squares(data: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(make_design_matrix(data), data[:, 2])[0]


def rms(errors: np.ndarray) -> float:
    return math.sqrt(np.mean(errors**2))


def test_network_regression_matches_least_squares():
    data = make_synthetic_hours(70)
    train, test = data[:48], data[48:]
    coefs = fit_least_squares(train)
    rmses = [
        rms(make_design_matrix(split) @ coefs - split[:, 2]) for split in (train, test)
    ]
    expected = (48, 22, *coefs, *rmses, rms(test[:, 2] - train[:, 2].mean()))
    assert_rows(network_regression(site_hours(data), HOUR_48), [expected])


@pytest.mark.parametrize("count", [0, 2, 60])
def test_rank_deficient_fits_are_null(count):
    collinear = make_synthetic_hours(count)
    collinear[:, 1] = 3 * collinear[:, 0] + 1
    expected = (min(count, 48), max(count - 48, 0), *[None] * 6)
    assert_rows(network_regression(site_hours(collinear), HOUR_48), [expected])
    assert_rows(robust_fit(site_hours(collinear)), [(count, *[None] * 4)])


def test_site_regressions_fit_each_site_with_enough_hours():
    typical = make_synthetic_hours(24)
    constant_pm = make_synthetic_hours(30)
    constant_pm[:, 2] = 5
    coefs = fit_least_squares(typical)
    r_squared = (
        1
        - rms(make_design_matrix(typical) @ coefs - typical[:, 2]) ** 2
        / typical[:, 2].var()
    )
    assert_rows(
        site_regressions(site_hours(typical, constant_pm, make_synthetic_hours(23))),
        [(0, 24, coefs @ [1, 20, 60], *coefs[1:], r_squared), (1, 30, *[None] * 4)],
    )


@pytest.mark.parametrize("stretch", [1, 40])
def test_robust_fit_minimises_huber_loss(stretch):
    data = make_synthetic_hours(300) * [1, 1, stretch, 1]
    ((count, *coefs, mean_loss),) = robust_fit(site_hours(data)).collect()
    residuals = data[:, 2] - make_design_matrix(data) @ coefs
    losses = np.where(abs(residuals) <= 10, residuals**2 / 2, 10 * (abs(residuals) - 5))
    assert (count, mean_loss) == (300, pytest.approx(losses.mean()))
    assert make_design_matrix(data).T @ residuals.clip(
        -10, 10
    ) / count == pytest.approx(np.zeros(3), abs=1e-7)


def test_robust_fit_is_null_when_minimum_is_not_unique():
    data = [(0, 0, 0, 0), (1, 0, 0, 0), (0, 1, -100, 0), (0, 1, 100, 0)]
    assert_rows(robust_fit(site_hours(data)), [(4, *[None] * 4)])


def test_anomaly_scores_are_squared_mahalanobis_distances():
    data = make_synthetic_hours(200)
    data[:, 1] = 50
    data[7, 3] += 60
    centred = data - data.mean(axis=0)
    precision = np.linalg.inv(np.cov(data.T) + 0.01 * np.eye(4))
    result = sorted(
        collect_rows(score_hourly_anomalies(site_hours(data, make_synthetic_hours(23))))
    )
    assert [row[2] for row in result] == pytest.approx(
        (centred @ precision * centred).sum(axis=1)
    )
    assert result[7][3] and not result[8][3]


@pytest.mark.parametrize("glitch", [1e9, 4294967295])
def test_anomaly_scores_are_numerically_stable_with_extreme_outlier(glitch):
    data = make_synthetic_hours(48)
    data[5, 2:] = glitch
    exact = np.vectorize(Fraction)(data)
    centred = exact - exact.mean(axis=0)
    augmented = np.hstack(
        [centred.T @ centred / 47 + np.eye(4, dtype=int) * Fraction(1, 100), centred.T]
    )
    for pivot in range(4):
        augmented[pivot] /= augmented[pivot, pivot]
        augmented -= np.outer(
            augmented[:, pivot] * (np.arange(4) != pivot), augmented[pivot]
        )
    scores = [
        row[2] for row in sorted(collect_rows(score_hourly_anomalies(site_hours(data))))
    ]
    assert scores == pytest.approx(
        (centred * augmented[:, 4:].T).sum(axis=1).astype(float), rel=1e-7
    )


@pytest.mark.parametrize(("block_size", "relay_hours"), [(1000, 60), (1, 2)])
def test_sensor_levels_match_constrained_least_squares(block_size, relay_hours):
    rng = np.random.default_rng(3)
    concurrent = {f"crowd {i}": [0, 1, 2] for i in range(18)}
    # Each sensor overlaps the next by one hour, forming a chain that spans up to 2,400 hours.
    chained = {
        f"relay {i}": range(i * relay_hours, (i + 1) * relay_hours + 1)
        for i in range(40)
    }
    components = [
        (
            "south",
            {
                name: [100 + hour for hour in active_hours]
                for name, active_hours in chained.items()
            },
        ),
        ("north", {"a": [0, 1], "b": [1, 2, 3], "c": [3], **concurrent}),
        ("north", {"d": [10, 11], "e": [11]}),
        ("south", {"f": [0, 1], "g": [0]}),
    ]
    rows, expected = [], []
    for district, hours_by_sensor in components:
        sensor_hours = [
            (sensor, hour)
            for sensor, active_hours in hours_by_sensor.items()
            for hour in active_hours
        ]
        hours, values = sorted({hour for _, hour in sensor_hours}), rng.normal(
            20, 5, len(sensor_hours)
        )
        equations = [
            [name in pair for name in (*hours_by_sensor, *hours)]
            for pair in sensor_hours
        ]
        equations.append([0] * len(hours_by_sensor) + [1] * len(hours))
        levels = np.linalg.lstsq(np.array(equations, float), [*values, 0])[0]
        rows += [
            make_reading(sensor, 60 * hour, value)
            for (sensor, hour), value in zip(sensor_hours, values)
        ]
        expected += [
            (sensor, district, level) for sensor, level in zip(hours_by_sensor, levels)
        ]

    sensors = [
        (sensor, int(district == "north"), None, None)
        for sensor, district, _ in expected
    ]
    sites = [(1, "north", None, None, None), (0, "south", None, None, None)]
    tables = (
        make_df("weather_readings", rows),
        make_df("sensors", sensors),
        make_df("sites", sites),
    )
    result = sensor_levels(*tables, block_size)
    assert_rows(result.select("sensor_id", "district", "sensor_level"), expected)


def test_clustering_recovers_synthetic_daily_patterns():
    rng = np.random.default_rng(5)
    patterns = 1 + 2 * np.eye(8)[np.arange(40) % 4] + rng.random((40, 8)) / 5
    means = patterns * np.arange(1, 41)[:, None]
    rows = [
        make_reading(str(site), 180 * block, mean)
        for (site, block), mean in np.ndenumerate(means)
    ]
    rows += [make_reading("40", 0, 5.0)] + [
        make_reading("41", 180 * block, 0.0) for block in range(8)
    ]
    sensors = make_df("sensors", [(str(site), site, None, None) for site in range(42)])

    result = sorted(
        collect_rows(
            cluster_profiles(daily_profiles(make_df("pm_readings", rows), sensors))
        )
    )
    sites, profiles, clusters, distances = map(np.array, zip(*result))
    assert profiles == pytest.approx(means / means.mean(axis=1, keepdims=True))
    assert sorted(clusters[:4]) == [0, 1, 2, 3]
    assert (clusters == clusters[sites % 4]).all()
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert distances == pytest.approx(
        ((profiles - centroids[clusters]) ** 2).sum(axis=1)
    )


def test_sites_are_assigned_to_nearest_centroid(spark, medium_tables):
    result = collect_rows(models.daily_pattern_clusters(spark, medium_tables))
    _, profiles, clusters, _ = map(np.array, zip(*result))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).all()


def test_forecast_beats_persistence_baseline(spark, medium_tables):
    result = models.pm_next_hour_forecast(spark, medium_tables)
    actual, previous, predicted = np.array(
        [row[2:] for row in result.collect()], float
    ).T
    assert len(actual) > 1000
    assert abs(predicted - actual).mean() < 0.9 * abs(previous - actual).mean()


def test_forecast_does_not_leak_target_or_future_data(tmp_path):
    def train_and_predict(data: np.ndarray, model_path: str) -> list[float]:
        hourly = site_hours(data).select("site_id", "hour", "pm2_5")
        examples = forecast.forecast_examples(hourly, make_df("sites", []))
        assert forecast.train_forecaster(examples, HOUR_48, model_path)
        return [
            row[-1]
            for row in sorted(
                forecast.forecast_next_hour(examples, model_path).collect()
            )
        ]

    data = make_synthetic_hours(60)
    before = train_and_predict(data, str(tmp_path / "before"))
    data[50:, 2] = -1
    after = train_and_predict(data, str(tmp_path / "after"))
    assert after[:50] == pytest.approx(before[:50])
    assert after[50] != before[50]


def test_air_quality_classifier_macro_recall_beats_chance(spark, medium_tables):
    result = models.air_quality_from_weather(spark, medium_tables)
    is_correct = (F.col("actual_level") == F.col("predicted_level")).cast("int")
    recalls = [
        recall
        for _, recall in result.groupBy("actual_level").agg(F.avg(is_correct)).collect()
    ]
    assert len(recalls) == 4
    assert np.mean(recalls) > 0.45


def test_saved_classifier_predicts_unseen_site_from_weather_only(tmp_path):
    data = make_synthetic_hours(48)
    data[:, 2] = np.where(data[:, 0] > 18, 5, 80)
    assert stand_in.train_stand_in(site_hours(data), HOUR_48, str(tmp_path))
    test_df = make_df(
        SITE_HOURS_SCHEMA, [(9, 99, 30, 30, None, None), (9, 100, 5, 80, None, None)]
    )
    predictions = stand_in.estimate_levels(test_df.drop("pm2_5", "pm10"), str(tmp_path))
    assert_rows(
        predictions.select("hour", "predicted_level"),
        [(99, "good"), (100, "unhealthy")],
    )


def test_diagnosis_distinguishes_sensor_faults_from_pollution_events(as_if_large):
    rng = np.random.default_rng(8)
    pm2_5 = 15 * np.exp(rng.normal(0, 0.05, (9, 72)))
    # Synthetic events, indexed by sensor and hour. Sensors 0 and 1 share a site, as do 2 and 3.
    events = {
        ("area_event", False): (np.s_[:, 10:13], pm2_5[:, 10:13] * 6),
        ("local_event", False): (np.s_[0:2, 20:22], pm2_5[0:2, 20:22] * 6),
        ("contradicted", True): (np.s_[2:3, 30:33], pm2_5[2:3, 30:33] * 6),
        ("spike", True): (np.s_[4:5, 40:41], 300),
        ("unconfirmed", None): (np.s_[5:6, 50:53], pm2_5[5:6, 50:53] * 6),
        ("stuck", True): (np.s_[6:7, 60:67], 15),
        ("out_of_range", True): (np.s_[7:8, 70:71], -1),
    }
    expected = []
    for diagnosis, (event_slice, values) in events.items():
        pm2_5[event_slice] = values
        sensor_hours = (
            np.indices(pm2_5.shape)[:, *event_slice].reshape(2, -1).T.tolist()
        )
        expected += [
            (str(sensor), timestamp_at(hours=hour), *diagnosis)
            for sensor, hour in sensor_hours
        ]

    rows = make_hourly_readings(pm2_5, 2 * pm2_5)
    diagnosed = run_fault_diagnosis(
        [], [*rows, *rows[:30], make_reading(None, 0, 90.0)]
    )
    assert_rows(
        diagnosed.select("sensor_id", "event_time", "diagnosis", "is_fault"), expected
    )


def make_hourly_readings(values_a: np.ndarray, values_b: np.ndarray) -> list[tuple]:
    """Build readings from two arrays of measurements, each indexed by sensor and hour."""
    return [
        make_reading(str(index[0]), 60 * index[1], values_a[index], values_b[index])
        for index in np.ndindex(values_a.shape)
    ]


def run_fault_diagnosis(weather: list[tuple], pm: list[tuple]):
    site_ids = [0, 0, 1, 1, 2, 3, 4, 5, 6]
    return diagnose_readings(
        make_df("weather_readings", weather),
        make_df("pm_readings", pm),
        make_df(
            "sensors",
            [(str(sensor), site, None, None) for sensor, site in enumerate(site_ids)],
        ),
        make_df("sites", [(site, "town", None, None, None) for site in set(site_ids)]),
    )


def test_diagnoses_spikes_drift_missing_values_and_clock_errors():
    noise = np.random.default_rng(9).normal(1, 0.005, (4, 9, 72))
    temperature, humidity, pm2_5, pm10 = (
        noise * np.array([20, 50, 15, 60])[:, None, None]
    )
    pm2_5[:, 10] *= 1.06
    pm2_5[4, 10], pm10[5, 20], humidity[6, 30] = 34, 900, 95
    pm2_5[7, 40], temperature[7, 41] = math.nan, math.inf
    temperature[8] += np.arange(72) * 0.04
    clock_errors = [
        ("0", None, 15.0, 30.0, timestamp_at()),
        make_reading(None, 0, 15.0, delay=2881),
    ]
    diagnosed = run_fault_diagnosis(
        make_hourly_readings(temperature, humidity),
        make_hourly_readings(pm2_5, pm10) + clock_errors,
    )

    rows = collect_rows(
        diagnosed.select("sensor_id", "event_time", "measure", "diagnosis", "is_fault")
    )
    drift_rows = {row for row in rows if row[3] == "drift"}
    assert set(rows) - drift_rows == {
        ("4", timestamp_at(hours=10), "pm2_5", "spike", True),
        ("5", timestamp_at(hours=20), "pm10", "spike", True),
        ("6", timestamp_at(hours=30), "humidity", "spike", True),
        ("7", timestamp_at(hours=40), None, "missing_measure", True),
        ("7", timestamp_at(hours=41), None, "missing_measure", True),
        ("0", None, None, "wrong_clock", True),
        (None, timestamp_at(), None, "wrong_clock", True),
    }
    required_rows, allowed_rows = (
        {
            ("8", timestamp_at(hours=hour), "temperature", "drift", True)
            for hour in range(start_hour, 72)
        }
        for start_hour in (30, 20)
    )
    assert required_rows <= drift_rows <= allowed_rows


def test_detects_spikes_when_hourly_mean_is_normal(as_if_large):
    noise = np.random.default_rng(10).normal(1, 0.005, (2, 9, 72))
    # Synthetic spikes that cancel out in the hourly mean.
    spikes = [make_reading("4", 610, 30.0, 50.0), make_reading("4", 620, 10.0, 50.0)]
    diagnosed = run_fault_diagnosis(
        make_hourly_readings(20 * noise[0], 50 * noise[1]) + spikes, []
    )
    assert_rows(
        diagnosed.select("sensor_id", "event_time", "diagnosis"),
        [(*spike[:2], "spike") for spike in spikes],
    )


def test_detects_area_event_for_every_sensor_in_large_district(as_if_large):
    pm2_5 = 15 * np.exp(np.random.default_rng(11).normal(0, 0.05, (400, 24)))
    # Inject a one-hour pollution event across the whole district.
    pm2_5[:, 10] *= 6
    diagnosed = diagnose_readings(
        make_df("weather_readings", []),
        make_df("pm_readings", make_hourly_readings(pm2_5, 2 * pm2_5)),
        make_df("sensors", [(str(site), site, None, None) for site in range(400)]),
        make_df("sites", [(site, "town", None, None, None) for site in range(400)]),
    )
    assert_rows(
        diagnosed.select("sensor_id", "event_time", "diagnosis"),
        [(str(site), timestamp_at(hours=10), "area_event") for site in range(400)],
    )


def test_calibration_reduces_error_on_held_out_readings(spark, large_tables):
    evaluation_df = models.pm_sensor_calibration(spark, large_tables).dropna(
        subset="reference_pm2_5"
    )
    raw, reference, calibrated = np.array(
        [row[2:] for row in evaluation_df.collect()]
    ).T
    assert len(raw) > 1000
    assert abs(calibrated - reference).mean() < 0.5 * abs(raw - reference).mean()


def test_reference_readings_confirm_diagnosed_drift(spark, large_tables):
    diagnosed = models.sensor_fault_diagnosis(spark, large_tables).where(
        "diagnosis = 'drift'"
    )
    joined_df = diagnosed.join(
        Tables(spark, large_tables).reference, ["sensor_id", "event_time"]
    )
    ratios = [
        row.value_a / row.pm2_5
        for row in joined_df.where("feed = 'pm' AND pm2_5 > 0").collect()
    ]
    assert len(ratios) > 100
    assert np.mean(np.abs(np.array(ratios) - 1) > 0.2) > 0.9


def test_calibration_falls_back_to_sensor_model_and_ignores_data_after_cutoff(tmp_path):
    gains = {"a": 2.0, "b": 0.5, "c": 0.5}
    pm = make_df(
        "pm_readings",
        [make_reading(sensor, minute, 10.0) for sensor in gains for minute in range(9)],
    )
    reference_rows = [
        (
            sensor,
            timestamp_at(minutes=minute),
            None,
            None,
            10 * gains[sensor] if minute < 3 else 999.0,
            None,
        )
        for sensor in gains
        for minute in range(9)
    ]
    sensor_rows = [
        ("a", None, None, "x"),
        ("unvisited", None, None, "x"),
        ("b", None, None, "y"),
    ]
    tables = (
        pm,
        make_df("reference_readings", reference_rows),
        make_df("sensors", sensor_rows),
        make_df("sites", []),
    )
    pm_calibration.fit_calibration(
        *tables, timestamp_at(minutes=3).replace(tzinfo=UTC), f"{tmp_path}/model"
    )

    expected = {"a": 8.0, "unvisited": 8.0, "c": 2.0, "stranger": 2.0, None: 2.0}
    test_df = make_df(
        "pm_readings", [make_reading(sensor, 99, 4.0) for sensor in expected]
    )
    calibrated = pm_calibration.calibrate(test_df, f"{tmp_path}/model")
    assert_rows(calibrated.select("sensor_id", "calibrated_pm2_5"), expected.items())


def test_model_plans_have_consistent_site_hour_counts(spark, small_tables):
    regression = models.pm_weather_regression(spark, small_tables).first()
    robust = models.robust_pm_fit(spark, small_tables).first()
    assert regression.train_hours + regression.test_hours == robust.site_hours
    assert (
        0 < robust.mean_loss < max(regression.train_rmse, regression.test_rmse) ** 2 / 2
    )

    scored = models.unusual_site_hours(spark, small_tables).groupBy("site_id").count()
    fitted = models.site_pm_models(spark, small_tables).select("site_id", "site_hours")
    assert_rows(scored, collect_rows(fitted))


def test_sample_data_has_small_calibration_offsets_and_few_anomalies(
    spark, medium_tables
):
    levels = models.sensor_temperature_levels(spark, medium_tables).collect()
    assert np.median([abs(row.sensor_level - row.raw_mean) for row in levels]) < 0.2
    anomaly_count = models.sensor_fault_diagnosis(spark, medium_tables).count()
    assert 0 < anomaly_count < Tables(spark, medium_tables).pm.count() / 10

"""Hourly resampling, gap filling and downsampling for per-sensor weather time series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dustvane.feeds import WEATHER
from dustvane.operators.history import event_hour, hour_start, filter_identified
from dustvane.operators.slicing import SLICE, slice_window, sliced_points

_INITIAL_LOOKAHEAD = 16


def fill_hourly_gaps(weather: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return each sensor's hourly means, with short gaps linearly interpolated and marked ``filled``."""
    means = [F.avg(name).alias(name) for name in WEATHER.measures]
    hourly_means = (
        filter_identified(weather, WEATHER)
        .groupBy("sensor_id", event_hour().alias("hour"))
        .agg(*means, F.count("*").alias("readings"))
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour")
    hourly_with_next = hourly_means.withColumn(
        "next", F.lead(F.struct("hour", *WEATHER.measures)).over(sensor_window)
    )

    step = F.col("step")
    hours_to_next = F.col("distance")
    hours_to_fill = F.when(
        hours_to_next - 1 <= max_gap_hours, hours_to_next - 1
    ).otherwise(0)
    is_filled = step > 0

    def interpolate(name: str) -> Column:
        interpolated = (
            F.col(name) + (F.col("next")[name] - F.col(name)) * step / hours_to_next
        )
        return F.when(is_filled, interpolated).otherwise(F.col(name)).alias(name)

    return (
        hourly_with_next.withColumn("distance", F.col("next.hour") - F.col("hour"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .withColumn("hour", F.col("hour") + step)
        .select(
            "sensor_id",
            hour_start(),
            *map(interpolate, WEATHER.measures),
            F.when(is_filled, 0).otherwise(F.col("readings")).alias("readings"),
            is_filled.alias("filled"),
        )
    )


def downsample_temperatures(
    weather: DataFrame, tolerance: float = 1.0, patience: int = 8
) -> DataFrame:
    """Downsample temperatures to a piecewise linear approximation accurate to ``tolerance``.

    Each point is a sensor's maximum temperature at one timestamp. A single greedy pass extends a
    segment from each retained point to the furthest valid endpoint, with no length limit. The
    search stops when no feasible slope remains, or early after more than ``patience`` consecutive
    invalid endpoints. The first and last points of each series are always retained, as are those
    of each slice when a hot key is split.
    """
    readings = filter_identified(weather, WEATHER).select(
        "sensor_id", "event_time", "temperature"
    )
    is_first = F.row_number().over(slice_window(["sensor_id"], ["event_time"])) == 1
    sorted_points = (
        sliced_points(readings, ["sensor_id"], "event_time", greatest=["temperature"])
        .withColumn("is_first", is_first)
        .sortWithinPartitions("sensor_id", SLICE, "event_time")
        .select(
            "sensor_id",
            "is_first",
            F.unix_micros("event_time").alias("micros"),
            "temperature",
        )
    )

    def downsample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            points = pa.concat_batches([*carryover, batch])
            retained_indices, pending_indices = _SegmentFitter(
                points, tolerance, patience, more_follow=True
            ).follow()
            carryover = [points.take(pending_indices)]
            yield points.take(retained_indices)
        for points in carryover:
            yield points.take(
                _SegmentFitter(points, tolerance, patience, more_follow=False).follow()[
                    0
                ]
            )

    downsampled = sorted_points.mapInArrow(downsample_partition, sorted_points.schema)
    return downsampled.select(
        "sensor_id", F.timestamp_micros("micros").alias("event_time"), "temperature"
    )


class _SegmentFitter:
    """Fit line segments to sorted points. Each covered point narrows the feasible slope range."""

    def __init__(
        self, points: pa.RecordBatch, tolerance: float, patience: int, more_follow: bool
    ):
        self._series = np.cumsum(points["is_first"].to_numpy(zero_copy_only=False))
        self._times = points["micros"].to_numpy()
        self._values = points["temperature"].to_numpy()
        self._tolerance = tolerance
        self._patience = patience
        self._more_follow = more_follow

    def follow(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices to retain and those needed to resume the last, unfinished segment."""
        num_points = len(self._times)
        ends, final_flags = (
            array.tolist()
            for array in self._ends(np.arange(num_points), _INITIAL_LOOKAHEAD)
        )
        retained_indices, start = [], 0
        while start < num_points:
            end = ends[start]
            is_final = final_flags[start]
            lookahead = _INITIAL_LOOKAHEAD
            while not is_final and start + lookahead < num_points:
                lookahead *= 8
                (end,), (is_final,) = self._ends(np.array([start]), lookahead)
            if not is_final:
                return np.array(retained_indices, int), self._open_line(
                    start, min(end, num_points - 1)
                )
            retained_indices.append(start)
            start = end
        return np.array(retained_indices, int), np.zeros(0, int)

    def _slopes(
        self, starts: np.ndarray | int, candidates: np.ndarray
    ) -> list[np.ndarray]:
        """Return the minimum, exact and maximum slopes that reach each candidate within tolerance."""
        with np.errstate(all="ignore"):
            value_delta = self._values[candidates] - self._values[starts]
            time_delta = self._times[candidates] - self._times[starts]
            return [
                (value_delta + margin) / time_delta
                for margin in (-self._tolerance, 0, self._tolerance)
            ]

    def _ends(
        self, starts: np.ndarray, lookahead: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's end index within ``lookahead`` points, and whether it is final."""
        offsets = np.arange(1, lookahead + 1)[:, None]
        in_bounds = starts + offsets < len(self._times)
        candidates = np.where(in_bounds, starts + offsets, starts)
        min_slope, slope, max_slope = self._slopes(starts, candidates)
        min_slope = np.maximum.accumulate(min_slope)
        max_slope = np.minimum.accumulate(max_slope)
        is_feasible = (
            in_bounds
            & (self._series[candidates] == self._series[starts])
            & (min_slope <= max_slope)
        )
        is_valid_end = is_feasible & (min_slope <= slope) & (slope <= max_slope)
        end_offsets = np.maximum.accumulate(np.where(is_valid_end, offsets, 1))
        should_stop = ~is_feasible | (offsets - end_offsets > self._patience)
        stop_index = np.where(
            should_stop.any(axis=0), should_stop.argmax(axis=0), lookahead - 1
        ), np.arange(len(starts))
        return starts + end_offsets[stop_index], should_stop[stop_index] & (
            in_bounds[stop_index] | (not self._more_follow)
        )

    def _open_line(self, start: int, end: int) -> np.ndarray:
        """Return the indices needed to resume an unfinished segment in the next batch.

        Of the points between ``start`` and the current ``end``, only the two that bound the slope
        are needed.
        """
        interior = np.arange(start + 1, end)
        pending_indices = [start, *range(end, len(self._times))]
        if len(interior):
            min_slope, _, max_slope = self._slopes(start, interior)
            pending_indices += [
                interior[min_slope.argmax()],
                interior[max_slope.argmin()],
            ]
        return np.unique(pending_indices)

"""Definitions of the two sensor feeds and the main job's two execution modes."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A sensor feed with its topic, default message key and measure columns."""

    name: str
    topic: str
    default_key: str
    measures: tuple[str, str]


WEATHER = Feed(
    "weather", "weather-sensors", "weather_sensor", ("temperature", "humidity")
)
PM = Feed("pm", "particulate-matter", "pm_sensor", ("pm2_5", "pm10"))
FEEDS = (WEATHER, PM)
MEASURES = WEATHER.measures + PM.measures


@dataclass(frozen=True)
class ExecutionMode:
    """A run's output label and optional number of partitions per batch."""

    label: str
    partitions: int | None = None

    def __post_init__(self) -> None:
        if self.partitions is not None and self.partitions < 1:
            raise ValueError(f"partitions must be positive, not {self.partitions}")


SINGLE_NODE = ExecutionMode("single_node")
DISTRIBUTED = ExecutionMode("distributed_4_workers", partitions=4)

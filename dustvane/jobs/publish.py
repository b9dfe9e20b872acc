"""Publish gateway files as messages and run the end-to-end pipeline from files to results."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dustvane.feeds import PM, WEATHER, Feed
from dustvane.operators.execution import run_concurrently, repartition_if_small
from dustvane.operators.lines import (
    BLANK,
    MALFORMED,
    OBJECT,
    classify_lines,
    malformed_lines,
    to_messages,
)
from dustvane.operators.messages import accepted_readings
from dustvane.operators.windows import WINDOW_SECONDS
from dustvane.sources.json_lines import add_line_numbers, read_lines
from dustvane.sources.results import clear_batch_folder
from dustvane.sources.scratch import new_scratch_path
from dustvane.sources.topics import MessageChannel, MessageFolder
from dustvane.streaming.correlation import write_batches
from dustvane.streaming.run import claim_output

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Input line counts by outcome, and the first file with malformed lines, if any."""

    sent: int
    blank: int
    malformed: int
    first_malformed_file: str | None


def publish_files(
    spark: SparkSession,
    input_path: str,
    feed: Feed,
    sink: MessageChannel,
    topic: str | None = None,
    skipped_path: str | None = None,
) -> PublishReport:
    """Publish each JSON object in the files to ``topic`` (default: the feed's), keyed by sensor.

    Blank and malformed lines are skipped and counted in the same pass. Malformed lines are appended
    to the table at ``skipped_path``, if given. A missing input raises ``FileNotFoundError``.
    """
    line_kind = F.col("line_kind")
    metrics = Observation()
    lines = classify_lines(read_lines(spark, input_path)).observe(
        metrics,
        F.count_if(line_kind == OBJECT).alias("sent"),
        F.count_if(line_kind == BLANK).alias("blank"),
        F.count_if(line_kind == MALFORMED).alias("malformed"),
        F.min(F.when(line_kind == MALFORMED, F.col("file_path"))).alias(
            "first_malformed_file"
        ),
    )
    sink.publish(to_messages(lines, feed, topic))

    report = PublishReport(**metrics.get)
    log.info("Published %d %s messages", report.sent, feed.name)
    if report.malformed:
        log.warning(
            "Skipped %d malformed lines, some in %s",
            report.malformed,
            report.first_malformed_file,
        )
        if skipped_path:
            find_malformed_lines(spark, input_path, feed).write.mode("append").parquet(
                skipped_path
            )
    return report


def find_malformed_lines(spark: SparkSession, input_path: str, feed: Feed) -> DataFrame:
    """Return malformed lines and their errors. Line numbers are 1-based and count blank lines."""
    lines = classify_lines(
        read_lines(spark, input_path).withColumn("untrimmed", F.col("line_text"))
    )
    numbered_df = add_line_numbers(
        lines, F.when(F.col("line_kind") == MALFORMED, F.col("untrimmed"))
    )
    return malformed_lines(numbered_df.select(F.lit(feed.name).alias("feed"), "*"))


def correlate_files(
    spark: SparkSession,
    weather_path: str,
    pm_path: str,
    output_path: str,
    window_seconds: int = WINDOW_SECONDS,
) -> int:
    """Publish both feeds' files and consume them as batch 0; return the number of windows written.

    Each run uses its own topics, so a rerun overwrites the output instead of appending to it.
    Fails if the output path belongs to a streaming job.
    """
    claim_output(spark, output_path, "correlate-files")
    channel = MessageFolder(new_scratch_path(spark, "topics"))
    paths = {
        WEATHER: weather_path,
        PM: pm_path,
    }
    run_concurrently(
        spark,
        lambda feed: publish_files(spark, paths[feed], feed, channel),
        list(paths),
    )
    messages = repartition_if_small(channel.read(spark)).withColumn(
        "batch_id", F.lit(0)
    )
    write_result = write_batches(
        accepted_readings(messages), output_path, window_seconds=window_seconds
    )
    if not write_result.batch_ids:
        clear_batch_folder(spark, output_path, 0)
    return write_result.rows

"""Message sources and sinks: Kafka topics, or a directory used as a file-based substitute."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dustvane.feeds import FEEDS
from dustvane.sources.files import FileStore

MESSAGE_SCHEMA = "topic string, msg_key binary, msg_value binary, arrived_at timestamp"
EARLIEST, LATEST = "earliest", "latest"
_KAFKA_SCHEME = "kafka://"


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics for both feeds. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    bootstrap_servers: str

    def read_options(
        self, min_partitions: int, starting_offsets: str = LATEST
    ) -> dict[str, str]:
        """Return Kafka source options. ``starting_offsets`` applies only to a new checkpoint."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(feed.topic for feed in FEEDS),
            "startingOffsets": starting_offsets,
            "minPartitions": str(min_partitions),
        }

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint_path: str,
        starting_offsets: str = LATEST,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Read both topics as one stream. ``num_partitions`` defaults to the number of cores."""
        options = self.read_options(
            num_partitions or spark.sparkContext.defaultParallelism, starting_offsets
        )
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Write messages to Kafka. Not idempotent: the broker can't detect a repeated delivery."""
        writer = to_kafka_records(messages).write.format("kafka").mode("append")
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).save()


@dataclass(frozen=True)
class MessageFolder:
    """A channel that stores messages from any topic as Parquet files under one directory."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all existing and newly added messages in the directory."""
        FileStore(spark, self.path).make_folder(self.path)
        return spark.readStream.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(
        self,
        spark: SparkSession,
        checkpoint_path: str,
        starting_offsets: str = LATEST,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Return a job's input stream, partitioned by file unless ``num_partitions`` is set.

        With a new checkpoint, ``LATEST`` skips the existing backlog. The cutoff is saved in the
        checkpoint, so a restart still picks up messages that arrived while the job was stopped.
        """
        messages = self.stream(spark)

        def compute_backlog_cutoff() -> str:
            latest_arrival = self.read(spark).agg(F.unix_micros(F.max("arrived_at")))
            return json.dumps(
                latest_arrival.first()[0] if starting_offsets == LATEST else None
            )

        store = FileStore(spark, checkpoint_path)
        cutoff_micros = json.loads(
            store.remembered(f"{checkpoint_path}/_backlog_end", compute_backlog_cutoff)
        )
        if cutoff_micros is not None:
            messages = messages.where(
                F.col("arrived_at") > F.timestamp_micros(F.lit(cutoff_micros))
            )
        return messages.repartition(num_partitions) if num_partitions else messages

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the directory as a batch DataFrame."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Append messages atomically, unless ``delivery_id`` has already been published.

        Each delivery gets its own subdirectory, so publishers can run concurrently.
        """
        store = FileStore(messages.sparkSession, self.path)
        unique_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_pending-{unique_id}"
        target_path = f"{self.path}/{delivery_id or unique_id}"
        if store.exists(target_path):
            return
        timestamped = messages.select(
            "topic", "msg_key", "msg_value", F.current_timestamp().alias("arrived_at")
        )
        timestamped.write.parquet(staging_path)
        store.rename(staging_path, target_path)


MessageChannel = KafkaTopics | MessageFolder


def open_channel(address: str) -> MessageChannel:
    """Return a Kafka channel for ``kafka://host:port[,host:port]``, otherwise a file-based one."""
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(address.removeprefix(_KAFKA_SCHEME))
    return MessageFolder(address)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to :data:`MESSAGE_SCHEMA`."""
    return records.select(
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("arrived_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    return messages.selectExpr("topic", "msg_key AS key", "msg_value AS value")

"""Topics: Kafka when brokers are configured, otherwise a folder of files standing in for one.

A message has ``key`` and ``value`` (bytes). The file stand-in stores each
published batch in its own folder named by a batch id, so a retried publish
replaces its own batch instead of adding copies. Read back, the stand-in has
the columns a Kafka reader returns: topic, partition, offset, timestamp, key
and value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.sources.tables import REQUEST_MESSAGES_SCHEMA


@dataclass(frozen=True)
class Topic:
    name: str
    brokers: str | None = None
    path: str | None = None

    def __post_init__(self):
        if not (self.brokers or self.path):
            raise ValueError("a topic needs brokers or a folder")


def publish(messages: DataFrame, topic: Topic, batch_id: str) -> None:
    """Write (key, value) messages to the topic; with files, batch ``batch_id`` is replaced."""
    out = messages.select(F.col("key").cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"))
    if topic.brokers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", topic.brokers)
         .option("topic", topic.name).save())
        return
    stamped = out.select(F.lit(topic.name).alias("topic"), "key", "value", F.current_timestamp().alias("timestamp"))
    stamped.write.mode("overwrite").parquet(f"{topic.path.rstrip('/')}/batch={batch_id}")


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message of a file stand-in topic, with its batch id."""
    schema = "topic STRING, key BINARY, value BINARY, timestamp TIMESTAMP, batch STRING"
    return spark.read.schema(schema).option("basePath", topic.path).parquet(topic.path)


def stream_topic(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a request topic with Kafka's columns.

    With brokers this is Spark's Kafka source; the file stand-in streams the
    Parquet files of a folder, each file once, tracked in the query's checkpoint.
    """
    if topic.brokers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", topic.brokers)
                .option("subscribe", topic.name).option("startingOffsets", "earliest")
                .option("failOnDataLoss", "false").load())
    reader = spark.readStream.schema(REQUEST_MESSAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.path)

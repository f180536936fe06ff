"""Publishing message rows to topics.

A sink takes ``(key, value)`` rows for one topic. ``KafkaTopicSink`` writes
to a broker through Spark's Kafka connector (which must be on the class
path); ``FileTopicSink`` keeps each topic as a Parquet folder, partitioned
the way a keyed topic is: a hash of the key picks the partition, and
messages without a key are spread evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TOPIC_SCHEMA = "topic string, key string, value string, offset long, timestamp timestamp, batch_id long, partition int"


class FileTopicSink:
    """Topics as Parquet folders under ``root`` (one folder per topic)."""

    def __init__(self, root: str, partitions: int = 3):
        self.root = root.rstrip("/")
        self.partitions = partitions

    def path(self, topic: str) -> str:
        return f"{self.root}/{topic}"

    def publish(self, rows: DataFrame, topic: str, batch_id: int | None = None, order: str | None = None) -> None:
        """Add ``rows`` to a topic. A batch with an id is written once: if it
        is there already, as when a stream repeats it after a failure, nothing
        is added. ``order`` names a column of whole numbers in which the rows
        arrive: it gives their offsets, and they arrive a microsecond apart."""
        part = F.when(F.col("key").isNull(), F.pmod(F.xxhash64("value"), F.lit(self.partitions))) \
            .otherwise(F.pmod(F.xxhash64("key"), F.lit(self.partitions)))
        place = F.lit(None).cast("long") if order is None else F.col(order).cast("long")
        now = F.unix_micros(F.current_timestamp())
        out = rows.select(
            F.lit(topic).alias("topic"), part.cast("int").alias("partition"),
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            place.alias("offset"), F.timestamp_micros(now + F.coalesce(place, F.lit(0))).alias("timestamp"),
        )
        if batch_id is None:
            out.withColumn("batch_id", F.lit(None).cast("long")) \
                .write.mode("append").partitionBy("batch_id", "partition").parquet(self.path(topic))
            return
        folder = f"{self.path(topic)}/batch_id={batch_id}"
        if not self._complete(rows.sparkSession, folder):
            out.write.mode("append").partitionBy("partition").parquet(folder)

    @staticmethod
    def _complete(spark: SparkSession, folder: str) -> bool:
        """Whether Spark has marked a write to ``folder`` as finished."""
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
        return bool(done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return spark.read.schema(_TOPIC_SCHEMA).parquet(self.path(topic))

    def stream(self, spark: SparkSession, topic: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic's messages from its start, as a stream of message rows."""
        reader = spark.readStream.schema(_TOPIC_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path(topic)).select("partition", "offset", "key", "value", "topic", "timestamp")


class KafkaTopicSink:
    """Topics on a Kafka cluster; the broker partitions by key."""

    def __init__(self, bootstrap_servers: str, **options: str):
        self.servers = bootstrap_servers
        self.options = options

    def publish(self, rows: DataFrame, topic: str, batch_id: int | None = None) -> None:
        (rows.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", self.servers).option("topic", topic)
         .options(**self.options).save())

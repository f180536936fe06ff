"""Hourly metrics of an endless stream: each sensor hour is closed for good.

A reading counts if its message arrives until ``GRACE`` after the end of its
hour. When the stream's time has passed that moment, the hour's row is written
once and its state is dropped, so state holds the open hours only, however long
the job runs. Readings that come too late and rejected messages have tables of
their own: no message is lost.

The stream's time is the latest message time less ``disorder``, by which
messages of several partitions may come out of order. Every message moves it on,
also one without a reading. Where a topic has ended, ``finish`` closes the hours
that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import traffic
from tessera.sources import reading_messages as rm

GRACE = "48 hours"
HOURLY, LATE, REJECTED = "closed_hours", "late_readings", "rejected_readings"


def with_closing_time(decoded: DataFrame, grace: str = GRACE) -> DataFrame:
    """Add ``closes``, the last moment at which a reading of the hour counts;
    null for a rejected message."""
    end = F.col("date").cast("timestamp") + F.make_dt_interval(hours=F.col("hour") + 1)
    return decoded.withColumn("closes", F.when(F.col("reason").isNull(), end + F.expr(f"interval {grace}")))


def closed_cells(messages: DataFrame, grace: str, disorder: str) -> DataFrame:
    """A row for each hour with a counted reading, once the stream's time has
    passed the moment at which the hour closes."""
    # An aggregate closes a group when the watermark passes a time in its key,
    # here the moment after the hour closes. It is never earlier than its
    # message, so the lower watermark, which counts, is that of the messages'
    # own times. These rows are only there for it and drop out behind it.
    moment = F.expr("interval 1 millisecond")
    timed = with_closing_time(rm.decode_messages(messages), grace)
    hours = timed.withColumn("due", F.greatest("timestamp", "closes") + moment).withWatermark("due", "0 seconds")
    times = messages.select(F.col("timestamp").alias("due"), F.col("timestamp").alias("closes")).withWatermark("due", disorder)
    # A condition on the watermark's own time stays behind it.
    counts = F.coalesce(F.col("due") == F.col("closes") + moment, F.lit(False))
    return traffic.hourly_cells(hours.unionByName(times, allowMissingColumns=True).where(counts), ("due",))


class ClosedHoursJob:
    """Runs the job on tables and checkpoints under ``root``; a new run with the
    same ``root`` goes on where the last one stopped."""

    def __init__(self, spark: SparkSession, root: str, grace: str = GRACE, disorder: str = "1 hour"):
        self.spark, self.root, self.grace, self.disorder = spark, root.rstrip("/"), grace, disorder

    def start(self, messages: DataFrame, **trigger) -> list:
        """Start the queries that write the three tables."""
        ends = f"{self.root}/ends"
        self.spark.createDataFrame([], rm.MESSAGE_SCHEMA).write.mode("append").parquet(ends)
        # The end of the topic is a message without a value that only moves time on.
        clock = self.spark.readStream.schema(rm.MESSAGE_SCHEMA).parquet(ends)
        columns = clock.columns
        hours = closed_cells(messages.select(*columns).unionByName(clock), self.grace, self.disorder)
        readings = with_closing_time(rm.decode_messages(messages), self.grace)
        late = readings.where(F.col("timestamp") > F.col("closes")).select(*rm.READING_COLUMNS)
        tables = {HOURLY: traffic.hourly_sensor_metrics(hours), LATE: late, REJECTED: rm.rejected_readings(readings)}
        return [rows.writeStream.format("parquet").option("path", f"{self.root}/{name}")
                .option("checkpointLocation", f"{self.root}/checkpoints/{name}").trigger(**trigger).start()
                for name, rows in tables.items()]

    def run_available(self, messages: DataFrame) -> list:
        """Take in every message there is, then stop."""
        queries = self.start(messages, availableNow=True)
        for query in queries:
            query.awaitTermination()
        return queries

    def finish(self, messages: DataFrame) -> list:
        """Take in the rest of a topic that has ended, and close every hour."""
        self.run_available(messages)
        end = self.spark.range(1).select(F.expr("timestamp'9999-12-31 00:00:00'").alias("timestamp"), F.lit("end").alias("topic"))
        end.write.mode("append").parquet(f"{self.root}/ends")
        return self.run_available(messages)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

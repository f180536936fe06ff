"""The streaming traffic job: reading messages in, three metric tables out.

Plan:

1. ``messages -> decode``; rejected messages go to a quarantine table
   through a file sink (exactly once, by its own checkpoint).
2. Valid readings feed one stateful aggregate: the hourly cell per
   (date, hour, sensor) with its total, count, last name and first/last
   arrival. It runs in update mode without a watermark, so a late message
   updates its old cell and a repeated delivery counts twice, and the
   state store checkpoint makes the totals survive restarts.
3. ``foreachBatch`` receives the changed cells as *totals so far* and
   upserts them, so a replayed batch is harmless. In the same commit it recomputes the
   daily peak and availability rows of every date the batch touched from the
   stored hourly rows (a date's result depends on all its cells, not only
   the changed ones), and publishes messages for what changed (or full
   snapshots on request). Nothing but these totals is carried from batch to
   batch: a sensor's latest name is taken from the hourly rows when the
   availability rows are read, so a batch may fail anywhere and be replayed.
4. ``finalize`` runs after the stream stops: the daily table gets the peak
   sensor and availability is rewritten on the 24-hour basis.

State holds one row per hourly cell, so it grows with dates times sensors,
not with messages. Nothing is dropped for being late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages as msg
from tessera.operators import traffic
from tessera.sources import metric_store as ms
from tessera.sources import reading_messages as rm


def file_message_stream(spark: SparkSession, folder: str, pattern: str = "*",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Message rows arriving as Parquet files in ``folder`` matching ``pattern``.

    A file source needs a glob under a folder; a plain name is turned into
    the equivalent one-file glob so that a single file can be streamed too.
    """
    if not any(ch in pattern for ch in "*?[{"):
        pattern = f"{pattern[:-1]}[{pattern[-1]}]"
    reader = spark.readStream.schema(rm.MESSAGE_SCHEMA).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


@dataclass
class StreamPaths:
    store: str
    checkpoints: str
    topics: str | None = None


class TrafficStreamJob:
    """Runs the streaming metrics job against a store folder.

    ``sink`` is a topic sink (file- or Kafka-backed) or None to skip
    publishing; ``snapshots=True`` re-emits every row of the three metric
    families after each batch instead of only the changed ones.
    """

    def __init__(self, spark: SparkSession, paths: StreamPaths, sink=None, snapshots: bool = False,
                 decode_partitions: int | None = None):
        self.spark = spark
        self.paths = paths
        self.store = ms.MetricStore(spark, paths.store)
        self.sink = sink
        self.snapshots = snapshots
        # A source with few partitions per micro-batch (one file, or a topic
        # with few partitions) decodes in that many tasks; spreading the raw
        # messages first lets the decoding use the cluster. Kafka sources
        # can split offset ranges themselves with their minPartitions option.
        self.decode_partitions = decode_partitions

    # -- running ---------------------------------------------------------

    def start(self, messages: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the quarantine and the hourly queries over ``messages``."""
        if self.decode_partitions:
            messages = messages.repartition(self.decode_partitions)
        decoded = rm.decode_messages(messages)
        trigger = {"availableNow": True} if available_now else {"processingTime": processing_time or "10 seconds"}
        quarantine = (
            rm.rejected_readings(decoded).writeStream.format("parquet")
            .option("path", self.store.path(ms.REJECTED))
            .option("checkpointLocation", f"{self.paths.checkpoints}/quarantine")
            .trigger(**trigger).start()
        )
        readings = rm.valid_readings(decoded)
        cells = traffic.hourly_cells(readings)
        hourly = (
            cells.writeStream.outputMode("update").foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.paths.checkpoints}/hourly")
            .trigger(**trigger).start()
        )
        return hourly, quarantine

    def run_available(self, messages: DataFrame) -> None:
        """Process everything available now, then stop (resumable)."""
        for query in self.start(messages, available_now=True):
            query.awaitTermination()

    # -- one micro-batch -------------------------------------------------

    def _on_batch(self, updated: DataFrame, batch_id: int) -> None:
        updated = updated.persist()
        try:
            with self.store.update():
                self.store.upsert_hourly(updated)
                dates = sorted(self.store.dates_of(updated))
                affected = self.store.read(ms.HOURLY, dates)
                self.store.upsert_by_date(ms.DAILY, traffic.daily_peak_metrics(affected), dates=dates)
                self.store.upsert_by_date(ms.AVAILABILITY, traffic.availability(affected, basis=traffic.ELAPSED), dates=dates)
            if self.sink is not None:
                hourly = self.store.read(ms.HOURLY)
                scope, changed = (hourly, hourly) if self.snapshots else (affected, updated)
                self._publish(changed, scope, traffic.sensor_names(hourly), batch_id)
        finally:
            updated.unpersist()

    def _publish(self, changed: DataFrame, scope: DataFrame, names: DataFrame, batch_id: int) -> None:
        emitted = F.current_timestamp()
        hourly_rows = traffic.hourly_sensor_metrics(changed)
        out = [
            (msg.HOURLY_TOPIC, msg.hourly_messages(hourly_rows, emitted)),
            (msg.PEAK_TOPIC, msg.peak_messages(traffic.daily_peak_hour(scope), emitted)),
            (msg.AVAILABILITY_TOPIC,
             msg.availability_messages(traffic.availability(scope, names, basis=traffic.ELAPSED), emitted)),
        ]
        for topic, rows in out:
            self.sink.publish(rows.select(F.lit(None).cast("string").alias("key"), "value"), topic, batch_id)

    # -- after the stream stops ------------------------------------------

    def finalize(self) -> None:
        """Write daily peaks with the peak sensor and 24-hour availability."""
        hourly = self.store.read(ms.HOURLY)
        with self.store.update():
            self.store.upsert_by_date(ms.DAILY, traffic.daily_peak_metrics(hourly, with_peak_sensor=True))
            self.store.upsert_by_date(ms.AVAILABILITY, traffic.availability(hourly, basis=traffic.FULL_DAY))

    # -- reading results -------------------------------------------------

    def hourly(self) -> DataFrame:
        return self.store.read(ms.HOURLY).select(*traffic.HOURLY_COLUMNS)

    def daily(self) -> DataFrame:
        return self.store.read(ms.DAILY).select(*traffic.PEAK_COLUMNS)

    def availability(self) -> DataFrame:
        """The availability rows, each with its sensor's latest name."""
        names = traffic.sensor_names(self.store.read(ms.HOURLY))
        return (self.store.read(ms.AVAILABILITY).drop("intersection_name").join(names, "atd_device_id", "left")
                .select(*traffic.AVAILABILITY_COLUMNS))

    def rejected(self) -> DataFrame:
        return self.spark.read.schema(ms.SCHEMAS[ms.REJECTED]).parquet(self.store.path(ms.REJECTED))

    def progress_stats(self) -> DataFrame:
        """Messages seen, valid and rejected, live hourly cells and sensors.

        Derived from the stored tables, so the counters are exact after a
        restart as well.
        """
        hourly = self.store.read(ms.HOURLY).agg(
            F.coalesce(F.sum("record_count"), F.lit(0)).cast("long").alias("valid_records"),
            F.count(F.lit(1)).alias("hourly_cells"),
            F.count_distinct("atd_device_id").alias("sensors"))
        rejected = self.rejected().agg(F.count(F.lit(1)).alias("rejected_records"))
        return hourly.crossJoin(rejected).select(
            (F.col("valid_records") + F.col("rejected_records")).alias("records_seen"),
            "valid_records", "rejected_records", "hourly_cells", "sensors")

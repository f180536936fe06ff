"""Batch jobs over the camera-count export: the producer and the metrics job.

The producer reads the export, keeps the first N rows in file order, cleans
them and publishes one keyed JSON message per row. The metrics job cleans
the whole export, turns valid rows into readings and replaces the three
metric tables of a store.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio_decimal
from tessera.functions.plan import evaluate_once
from tessera.functions.text import integer_part, is_decimal_text, is_integer_text
from tessera.functions.timefmt import calendar_date
from tessera.operators import conform, traffic
from tessera.sources import camera_export as cam
from tessera.sources import metric_store as ms
from tessera.sources.topic_sink import FileTopicSink, KafkaTopicSink
from tessera.streaming.traffic_stream import StreamPaths, TrafficStreamJob

PRODUCER_LIMIT = 50_000
EXPORT_REJECTED = "rejected_export_rows"


def export_readings(clean: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Cleaned export rows with a reading validity ``reason``.

    A row is a reading when month, day and hour are integer text, hour is
    0-23, year (1-9999), month and day form a real date, and volume is
    integer or decimal text (truncated toward zero). The reason is the first
    failing check: 'bad_date', 'bad_hour', 'bad_volume'.
    """
    month = F.when(is_integer_text("month"), F.col("month").try_cast("long"))
    day = F.when(is_integer_text("day"), F.col("day").try_cast("long"))
    hour = F.when(is_integer_text("hour"), F.col("hour").try_cast("long"))
    volume = F.when(is_decimal_text("volume"), integer_part("volume"))
    date = F.when(month.isNotNull() & day.isNotNull(), calendar_date(F.col("year"), month, day))
    reason = (F.when(date.isNull(), F.lit("bad_date"))
              .when(hour.isNull() | ~hour.between(0, 23), F.lit("bad_hour"))
              .when(volume.isNull(), F.lit("bad_volume")))
    # Rows arrive in the order of the export, whatever type states their place.
    arrival: Column = F.col(order_col)
    return evaluate_once(clean.select(
        "*", reason.alias("reason"), date.alias("_date"), hour.cast("int").alias("_hour"), volume.alias("_volume"),
        arrival.alias("arrival"),
    ).select(
        F.col(order_col).alias("line_no"), "reason", F.col("_date").alias("date"), F.col("_hour").alias("hour"),
        "atd_device_id", "intersection_name", F.col("_volume").alias("volume"), "arrival",
    ))


@dataclass
class BatchJobResult:
    """The store written, every computed hourly row (stored or refused) and
    the rejected export rows."""

    store: ms.MetricStore
    hourly: DataFrame
    rejected: DataFrame


def run_traffic_batch_job(spark: SparkSession, raw: DataFrame, store_root: str,
                          now: str | _dt.datetime, load_time: str | _dt.datetime | None = None) -> BatchJobResult:
    """Replace the store's metric tables with metrics of the whole export.

    The hourly cells are written first and read back: the daily peak table
    (with the peak sensor) and the 24-hour availability table are derived
    from all of them, also from those that the hourly table refuses, and a
    lost executor never re-runs the cleaning. The export is scanned twice: once for the narrow rejected-row
    projection and once for the readings. Rows the tables would refuse
    are quarantined with their reason, next to the rejected export rows.
    """
    store = ms.MetricStore(spark, store_root)
    rows = export_readings(cam.clean_camera_counts(raw, now))
    valid = rows.where(F.col("reason").isNull())
    rows.where(F.col("reason").isNotNull()).select("line_no", "reason") \
        .write.mode("overwrite").parquet(store.path(EXPORT_REJECTED))

    # All computed cells are written once; the store then takes the rows it
    # accepts and the others are quarantined with the broken rule.
    computed_path = store.path("computed_hourly")
    traffic.hourly_cells(valid).write.mode("overwrite").parquet(computed_path)
    computed = spark.read.parquet(computed_path)
    good, refused = conform.conform_hourly(computed)
    refused.write.mode("overwrite").parquet(store.path("refused_hourly_rows"))
    hourly = good.withColumn("average_per_record",
                             ratio_decimal(F.col("total_hourly_volume"), F.col("record_count"))).drop("first_arrival", "last_arrival")
    peaks, refused_peaks = conform.conform_peaks(traffic.daily_peak_metrics(computed, with_peak_sensor=True))
    refused_peaks.write.mode("overwrite").parquet(store.path("refused_daily_rows"))
    avail, refused_avail = conform.conform_availability(traffic.availability(computed, basis=traffic.FULL_DAY))
    refused_avail.write.mode("overwrite").parquet(store.path("refused_availability_rows"))

    # The three tables change together, or stay as they were if the job ends early.
    created = ms.load_time_column(load_time)
    with store.update():
        for name, table in ((ms.HOURLY, hourly), (ms.DAILY, peaks), (ms.AVAILABILITY, avail)):
            store.overwrite(name, table.withColumn("created_at", created))
    return BatchJobResult(store=store, hourly=traffic.hourly_sensor_metrics(computed),
                          rejected=spark.read.parquet(store.path(EXPORT_REJECTED)))


def run_producer_job(raw: DataFrame, sink: FileTopicSink | KafkaTopicSink, now: str | _dt.datetime,
                     limit: int = PRODUCER_LIMIT, topic: str = cam.READINGS_TOPIC) -> DataFrame:
    """Clean the first ``limit`` export rows and publish them as messages.

    Returns the published ``(line_no, key, value)`` rows.
    """
    first = cam.clean_camera_counts(cam.first_records(raw, limit), now)
    encoded = cam.encode_reading_messages(first)
    sink.publish(encoded, topic)
    return encoded


def run_replay_job(spark: SparkSession, raw: DataFrame, root: str, now: str | _dt.datetime,
                   max_files_per_trigger: int | None = None) -> TrafficStreamJob:
    """Publish the whole export to a topic under ``root``, read the topic as a
    stream from its start, and keep the metric tables from it.

    A run that was stopped goes on where it was when started again with the
    same ``root``: what is published stays, and so does the stream's progress.
    """
    topic = FileTopicSink(f"{root}/topics")
    messages = cam.encode_reading_messages(cam.clean_camera_counts(raw, now), numbers=True)
    topic.publish(messages, cam.READINGS_TOPIC, batch_id=0, order="line_no")
    job = TrafficStreamJob(spark, StreamPaths(store=f"{root}/store", checkpoints=f"{root}/checkpoints"))
    job.run_available(topic.stream(spark, cam.READINGS_TOPIC, max_files_per_trigger))
    job.finalize()
    return job

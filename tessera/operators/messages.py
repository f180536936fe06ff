"""Metric messages: the JSON rows published to the three metric topics.

Each encoder returns ``(<key columns>, topic, value)``; ``value`` is a flat
JSON object with nulls written out. ``emitted_at`` is the emit time stamped
into every message (the current time unless given).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.timefmt import iso_date_text

HOURLY_TOPIC = "hourly-rolling-metrics"
PEAK_TOPIC = "daily-peak-metrics"
AVAILABILITY_TOPIC = "sensor-availability-metrics"
UPDATE_FREQUENCY = "every_10_seconds"


def _stamp(emitted_at: Column | None) -> Column:
    ts = emitted_at if emitted_at is not None else F.current_timestamp()
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def _json(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def hourly_messages(hourly: DataFrame, emitted_at: Column | None = None) -> DataFrame:
    """One message per hourly cell, with the unrounded average."""
    value = _json(
        _stamp(emitted_at).alias("timestamp"), iso_date_text("date").alias("date"), F.col("hour"),
        F.col("atd_device_id").cast("string").alias("device_id"), F.col("intersection_name"),
        F.col("total_hourly_volume").alias("current_total_volume"),
        F.col("record_count").alias("current_record_count"),
        (F.col("total_hourly_volume") / F.col("record_count")).alias("current_average_per_record"),
        F.lit("batch_hourly_rolling_average").alias("metric_type"),
        F.lit(UPDATE_FREQUENCY).alias("update_frequency"),
    )
    return hourly.select("date", "hour", "atd_device_id", F.lit(HOURLY_TOPIC).alias("topic"), value.alias("value"))


def peak_messages(peaks: DataFrame, emitted_at: Column | None = None) -> DataFrame:
    """One message per date with the day's peak hour across all sensors."""
    value = _json(
        _stamp(emitted_at).alias("timestamp"), iso_date_text("date").alias("date"),
        F.col("peak_hour"), F.col("peak_hour_volume"), F.col("peak_hour_description"),
        F.col("total_daily_volume"), F.col("hours_with_data"), F.col("average_hourly_volume"),
        F.col("peak_vs_average_ratio"),
        F.lit("daily_peak_hour_all_sensors").alias("metric_type"),
        F.lit(UPDATE_FREQUENCY).alias("update_frequency"),
    )
    return peaks.select("date", F.lit(PEAK_TOPIC).alias("topic"), value.alias("value"))


def availability_messages(avail: DataFrame, emitted_at: Column | None = None) -> DataFrame:
    """One message per (date, sensor) with live availability."""
    value = _json(
        _stamp(emitted_at).alias("timestamp"), iso_date_text("date").alias("date"),
        F.col("atd_device_id").cast("string").alias("device_id"), F.col("intersection_name"),
        F.col("expected_hours").alias("hours_elapsed_today"), F.col("actual_hours").alias("actual_hours_active"),
        F.col("availability_percentage").cast("double").alias("availability_percentage"),
        F.col("status"), F.col("first_seen_hour"), F.col("last_seen_hour"),
        F.col("gaps").alias("gaps_detected"),
        F.lit("batch_sensor_availability").alias("metric_type"),
        F.lit(UPDATE_FREQUENCY).alias("update_frequency"),
    )
    return avail.select("date", "atd_device_id", F.lit(AVAILABILITY_TOPIC).alias("topic"), value.alias("value"))

"""Constraint checks of metric rows before they reach the store.

Rows the store would refuse are split off with the first broken rule, so a
bad row is quarantined instead of failing the whole write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.traffic import average_exact

INT_MIN, INT_MAX = -2147483648, 2147483647
NAME_MAX_CHARS = 500
AVERAGE_LIMIT = 10 ** 8
STATUSES = ("EXCELLENT", "GOOD", "POOR", "CRITICAL")


def hourly_violation():
    """The first rule an hourly row breaks, or null."""
    name_len = F.char_length("intersection_name")
    return (
        F.when(F.col("date").isNull() | F.col("hour").isNull() | F.col("atd_device_id").isNull(), "null_key")
        .when(~F.col("hour").between(0, 23), "hour_out_of_range")
        .when(name_len > NAME_MAX_CHARS, "name_too_long")
        .when(~F.col("total_hourly_volume").between(INT_MIN, INT_MAX), "volume_out_of_range")
        .when(~F.col("record_count").between(INT_MIN, INT_MAX), "count_out_of_range")
        .when(F.abs(average_exact()) >= AVERAGE_LIMIT, "average_out_of_range")
    )


def conform_hourly(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split hourly cells into (storable, refused with reason and name length)."""
    checked = cells.withColumn("_reason", hourly_violation())
    refused = checked.where(F.col("_reason").isNotNull()).select(
        "date", "hour", "atd_device_id", F.col("_reason").alias("reason"),
        F.char_length("intersection_name").cast("int").alias("name_length"))
    return checked.where(F.col("_reason").isNull()).drop("_reason"), refused


def availability_violation():
    return (
        F.when(F.col("date").isNull() | F.col("atd_device_id").isNull(), "null_key")
        .when(~F.col("status").isin(*STATUSES), "bad_status")
        .when(~F.col("first_seen_hour").between(0, 23) | ~F.col("last_seen_hour").between(0, 23), "hour_out_of_range")
    )


def conform_availability(avail: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = avail.withColumn("_reason", availability_violation())
    return (checked.where(F.col("_reason").isNull()).drop("_reason"),
            checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"))


def peak_violation():
    return (F.when(F.col("date").isNull(), "null_key")
            .when(~F.col("peak_hour").between(0, 23), "hour_out_of_range"))


def conform_peaks(peaks: DataFrame) -> tuple[DataFrame, DataFrame]:
    checked = peaks.withColumn("_reason", peak_violation())
    return (checked.where(F.col("_reason").isNull()).drop("_reason"),
            checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"))

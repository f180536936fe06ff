"""Turning-movement studies: where vehicles go in a sensor's busiest hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENSOR_DAY = ["date", "atd_device_id"]
LAST_START = 92  # the quarter hour from 23:00


def quarter_hours(readings: DataFrame) -> DataFrame:
    """Volume per sensor, direction, movement and quarter hour of a day.

    ``readings`` have ``read_date``, ``atd_device_id``, ``direction``,
    ``movement``, ``heavy_vehicle`` and ``volume``. Quarters count from 0.
    """
    at = F.col("read_date")
    quarter = (F.hour(at) * 4 + F.floor(F.minute(at) / 15)).cast("int")
    return readings.groupBy(F.to_date(at).alias("date"), "atd_device_id", "direction", "movement", quarter.alias("quarter")).agg(
        F.sum("volume").alias("volume"), F.sum(F.when(F.col("heavy_vehicle"), F.col("volume")).otherwise(0)).alias("heavy_volume"))


def peak_movements(quarters: DataFrame) -> DataFrame:
    """What went which way in the busiest 60 minutes of each sensor's day.

    The peak may start at any quarter hour until 23:00, also one without a
    reading; of equal ones it is the first. ``peak_hour_factor`` tells how evenly
    the peak is filled: 1 where its quarters are equal, 0.25 where one has all.
    A day whose peak has no vehicles gives no rows. ``quarters`` is read twice.
    """
    whole = quarters.groupBy(*SENSOR_DAY, "quarter").agg(F.sum("volume").alias("volume"))
    starts = F.sequence(F.greatest(F.col("quarter") - 3, F.lit(0)), F.least(F.col("quarter"), F.lit(LAST_START)))
    hours = (whole.withColumn("start", F.explode(starts)).groupBy(*SENSOR_DAY, "start")
             .agg(F.sum("volume").alias("peak"), F.max("volume").alias("highest")))
    busiest = (hours.groupBy(*SENSOR_DAY).agg(F.max_by(F.struct("start", "peak", "highest"), F.struct("peak", -F.col("start"))).alias("best"))
               .select(*SENSOR_DAY, "best.*").where("peak > 0"))
    start = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("start") * 15)
    return (quarters.join(busiest, SENSOR_DAY).where("quarter between start and start + 3")
            .groupBy(*SENSOR_DAY, "direction", "movement", start.alias("peak_start"),
                     (F.col("peak") / (4 * F.col("highest"))).alias("peak_hour_factor"))
            .agg(F.sum("volume").alias("volume"), F.sum("heavy_volume").alias("heavy_volume"))
            .select(*SENSOR_DAY, "direction", "movement", "peak_start", "volume", "heavy_volume", "peak_hour_factor"))

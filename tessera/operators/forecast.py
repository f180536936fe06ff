"""Forecasts of hourly volume from the pattern of past weeks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT = ["weekday", "hour"]


def weekly_pattern(cells: DataFrame, start: _dt.date) -> DataFrame:
    """Per sensor, weekday (0 is Monday) and hour: the volume and number of its
    hourly cells before ``start``."""
    return (cells.where(F.col("date") < F.lit(start)).groupBy("atd_device_id", F.weekday("date").alias("weekday"), "hour")
            .agg(F.sum("total_hourly_volume").cast("double").alias("volume"), F.count(F.lit(1)).alias("cells")))


def forecast_week(pattern: DataFrame, start: _dt.date, trust: float = 4.0) -> DataFrame:
    """``expected_volume`` of every sensor in each hour of the week from ``start``.

    All sensors together give the shape of the week, and each sensor its level
    against that shape. Where a sensor has cells of the same weekday and hour,
    their mean counts as much as their number, and level times shape as much as
    ``trust`` cells. So a sensor with one reading gets a full week, and one with
    a long past its own pattern. ``pattern`` is read several times; the shape
    has 168 rows at most.
    """
    shape = pattern.groupBy(*SLOT).agg((F.sum("volume") / F.sum("cells")).alias("usual"))
    mean = pattern.agg(F.coalesce(F.sum("volume") / F.sum("cells"), F.lit(0.0)).alias("mean"))
    # Levels are drawn to 1, the level of all sensors, by as much as ``trust`` cells.
    levels = (pattern.join(F.broadcast(shape), SLOT).join(F.broadcast(mean)).groupBy("atd_device_id")
              .agg(F.sum("volume").alias("had"), F.sum(F.col("cells") * F.col("usual")).alias("due"), F.first("mean").alias("mean"))
              .select("atd_device_id", "mean", F.coalesce(F.try_divide(F.col("had") + trust * F.col("mean"), F.col("due") + trust * F.col("mean")),
                                                          F.lit(1.0)).alias("level")))
    slot = F.explode(F.sequence(F.lit(0), F.lit(7 * 24 - 1)))
    week = (levels.withColumn("slot", slot).withColumn("date", F.date_add(F.lit(start), F.expr("int(slot div 24)")))
            .withColumns({"weekday": F.weekday("date"), "hour": F.col("slot") % 24}).join(F.broadcast(shape), SLOT, "left"))
    own = F.coalesce("volume", F.lit(0.0)) + trust * F.col("level") * F.coalesce("usual", "mean")
    return (week.join(pattern, ["atd_device_id", *SLOT], "left")
            .select("date", "hour", "atd_device_id", (own / (F.coalesce("cells", F.lit(0)) + trust)).alias("expected_volume")))

"""Dashboard series over the stored metric tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import ratio_double
from tessera.functions.timefmt import hour_start, ntz_literal


def hourly_volume_series(hourly: DataFrame, t_from: str | _dt.datetime, t_to: str | _dt.datetime) -> DataFrame:
    """Stored hourly volume per sensor with ``t_from <= time <= t_to``.

    ``time`` is the date plus the hour; ``metric`` is 'Sensor <id>'. A date
    predicate is added next to the time predicate so that a date-partitioned
    store prunes partitions. Ordered by time, then by numeric sensor id.
    """
    lo, hi = ntz_literal(t_from), ntz_literal(t_to)
    time = hour_start("date", "hour")
    return (
        hourly.where(F.col("date").between(F.to_date(lo), F.to_date(hi)))
        .withColumn("time", time)
        .where(F.col("time").between(lo, hi))
        .orderBy("time", "atd_device_id")
        .select("time", F.concat(F.lit("Sensor "), F.col("atd_device_id").cast("string")).alias("metric"),
                F.col("total_hourly_volume").cast("long").alias("value"))
    )


def peak_vs_average(peaks: DataFrame, days: int = 30) -> DataFrame:
    """Daily peak-hour volume against the daily total spread over 24 hours.

    Covers the latest stored date M and the ``days`` days before it. M is a
    one-row aggregate, so the cross join broadcasts a single row.
    """
    latest = peaks.agg(F.max("date").alias("_m"))
    return (
        peaks.crossJoin(F.broadcast(latest))
        .where(F.col("date") >= F.date_sub(F.col("_m"), days))
        .orderBy("date")
        .select(F.col("date").alias("time"), F.col("peak_hour_volume").alias("daily_peak_volume"),
                ratio_double(F.col("total_daily_volume"), F.lit(24)).alias("daily_average_volume"))
    )

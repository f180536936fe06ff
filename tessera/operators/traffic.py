"""Traffic-sensor metrics: hourly cells, daily peaks, availability.

Input readings have ``date``, ``hour``, ``atd_device_id``,
``intersection_name``, ``volume`` and an orderable ``arrival`` column
(a struct such as ``(timestamp, partition, offset)`` for messages, or a
line number for exports). Ties and "latest" names follow arrival order.

Everything daily is derived from the *hourly cells* (one row per date, hour
and sensor with totals and first/last arrival), never from raw readings
again: the cells are small, and the streaming job keeps exactly these rows
in its store, so batch and stream share one code path. A hot sensor splits
into many cells (one per hour), and every aggregate has a map-side partial
step, so no single task receives a hot key's raw readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import exact_ratio, ratio_decimal, ratio_double
from tessera.functions.timefmt import hour_label

CELL_KEY = ["date", "hour", "atd_device_id"]
HOURLY_COLUMNS = ["date", "hour", "atd_device_id", "intersection_name", "total_hourly_volume",
                  "record_count", "average_per_record"]
PEAK_COLUMNS = ["date", "peak_hour", "peak_hour_volume", "peak_sensor_id", "peak_sensor_volume",
                "total_daily_volume", "active_sensors_count"]
AVAILABILITY_COLUMNS = ["date", "atd_device_id", "intersection_name", "expected_hours", "actual_hours",
                        "availability_percentage", "status", "first_seen_hour", "last_seen_hour", "gaps"]
ELAPSED, FULL_DAY = "elapsed", "full_day"


def hourly_cells(readings: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per (date, hour, sensor): totals, last name, first/last arrival.

    ``extra_keys`` are further grouping columns that are functions of the
    cell (such as a watermarked event time), so they add no rows.
    """
    return readings.groupBy(*CELL_KEY, *extra_keys).agg(
        F.max_by("intersection_name", "arrival").alias("intersection_name"),
        F.sum("volume").alias("total_hourly_volume"),
        F.count(F.lit(1)).alias("record_count"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )


def hourly_sensor_metrics(cells: DataFrame) -> DataFrame:
    """The hourly table: totals and the average per reading (2 places)."""
    return cells.withColumn(
        "average_per_record", ratio_decimal(F.col("total_hourly_volume"), F.col("record_count"))
    ).select(*HOURLY_COLUMNS)


def running_hourly_average(readings: DataFrame, chunk_seconds: int = 1) -> DataFrame:
    """Each reading with its cell's running total, count and average.

    A cell is split into contiguous arrival chunks of ``chunk_seconds`` (by
    the arrival timestamp, the first component of the arrival order). The
    running sums are taken inside each chunk, then every row adds the exact
    totals of the cell's earlier chunks. A hot cell is thereby spread over
    many tasks, while the result equals one running window over the whole
    cell. Only the readings are shuffled, once, by (cell, chunk); the chunk
    totals derive from that same partitioning.
    """
    chunk = F.coalesce(F.floor(F.unix_micros(F.col("arrival.timestamp")) / F.lit(chunk_seconds * 1_000_000)),
                       F.lit(0)).cast("long")
    keyed = readings.withColumn("_chunk", chunk)
    inside = (Window.partitionBy(*CELL_KEY, "_chunk").orderBy("arrival")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = keyed.select(
        "partition", "offset", *CELL_KEY, "_chunk",
        F.sum("volume").over(inside).alias("_t"), F.count(F.lit(1)).over(inside).alias("_n"),
    )
    chunk_totals = local.groupBy(*CELL_KEY, "_chunk").agg(
        F.max_by("_t", "_n").alias("_ct"), F.max("_n").alias("_cn"))
    earlier = Window.partitionBy(*CELL_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_totals.select(
        *CELL_KEY, "_chunk",
        F.coalesce(F.sum("_ct").over(earlier), F.lit(0)).alias("_ot"),
        F.coalesce(F.sum("_cn").over(earlier), F.lit(0)).alias("_on"),
    )
    return (
        local.join(offsets, [*CELL_KEY, "_chunk"])
        .select("partition", "offset", *CELL_KEY,
                (F.col("_t") + F.col("_ot")).cast("long").alias("running_total"),
                (F.col("_n") + F.col("_on")).cast("long").alias("running_count"))
        .withColumn("running_average", F.col("running_total") / F.col("running_count"))
    )


def hourly_totals(cells: DataFrame) -> DataFrame:
    """Volume per (date, hour) over all sensors, with first arrival."""
    return cells.groupBy("date", "hour").agg(
        F.sum("total_hourly_volume").alias("volume"), F.min("first_arrival").alias("first_arrival"))


def daily_sensor_totals(cells: DataFrame) -> DataFrame:
    """Volume per (date, sensor), with the sensor's first arrival that day."""
    return cells.groupBy("date", "atd_device_id").agg(
        F.sum("total_hourly_volume").alias("volume"), F.min("first_arrival").alias("first_arrival"))


def active_hours(cells: DataFrame) -> DataFrame:
    """Per (date, sensor): ascending distinct hours with a reading."""
    return cells.groupBy("date", "atd_device_id").agg(
        F.array_sort(F.collect_set("hour")).alias("hours")
    ).withColumn("hour_count", F.size("hours"))


def sensor_names(cells: DataFrame) -> DataFrame:
    """Each sensor's name at its last reading over all dates."""
    return cells.groupBy("atd_device_id").agg(
        F.max_by("intersection_name", "last_arrival").alias("intersection_name"))


def active_dates(cells: DataFrame) -> DataFrame:
    return cells.select("date").distinct()


def _peak_hours(cells: DataFrame) -> DataFrame:
    """Per date: busiest hour (ties to the earliest first arrival, then hour) and sums."""
    best = F.min_by(F.struct("hour", "volume"), F.struct((-F.col("volume")).alias("v"), "first_arrival", "hour"))
    return hourly_totals(cells).groupBy("date").agg(
        best.alias("_peak"),
        F.sum("volume").alias("total_daily_volume"),
        F.count(F.lit(1)).cast("int").alias("hours_with_data"),
    ).select("date", F.col("_peak.hour").alias("peak_hour"), F.col("_peak.volume").alias("peak_hour_volume"),
             "total_daily_volume", "hours_with_data")


def daily_peak_hour(cells: DataFrame) -> DataFrame:
    """Per date: peak hour, label, total, hours with data, mean, peak/mean."""
    peaks = _peak_hours(cells)
    total, hours, peak = F.col("total_daily_volume"), F.col("hours_with_data"), F.col("peak_hour_volume")
    ratio = F.when(total > 0, ratio_double(peak * hours, total)).otherwise(F.lit(0.0))
    return peaks.select(
        "date", "peak_hour", "peak_hour_volume", hour_label("peak_hour").alias("peak_hour_description"),
        "total_daily_volume", "hours_with_data",
        ratio_double(total, hours).alias("average_hourly_volume"), ratio.alias("peak_vs_average_ratio"),
    )


def _sensor_side(cells: DataFrame) -> DataFrame:
    best = F.min_by(F.struct("atd_device_id", "volume"),
                    F.struct((-F.col("volume")).alias("v"), "first_arrival", "atd_device_id"))
    return daily_sensor_totals(cells).groupBy("date").agg(
        best.alias("_top"), F.count(F.lit(1)).alias("active_sensors_count"))


def daily_peak_metrics(cells: DataFrame, with_peak_sensor: bool = False) -> DataFrame:
    """The daily peak table; peak-sensor columns filled only on request.

    The live job writes the table without the peak sensor; the form written
    at shutdown (``with_peak_sensor=True``) adds the day's busiest sensor,
    ties going to the sensor whose first reading that day came first.
    """
    joined = _peak_hours(cells).join(_sensor_side(cells), "date")
    if with_peak_sensor:
        sensor, sensor_volume = F.col("_top.atd_device_id"), F.col("_top.volume")
    else:
        sensor, sensor_volume = F.lit(None).cast("bigint"), F.lit(None).cast("bigint")
    return joined.select("date", "peak_hour", "peak_hour_volume", sensor.alias("peak_sensor_id"),
                         sensor_volume.alias("peak_sensor_volume"), "total_daily_volume", "active_sensors_count")


def availability_status(actual: str = "actual_hours", expected: str = "expected_hours"):
    """EXCELLENT >= 90%, GOOD >= 75%, POOR >= 50%, else CRITICAL.

    Compared in integers on the unrounded share, so no rounding can move a
    sensor across a threshold.
    """
    a, e = F.col(actual), F.col(expected)
    return (F.when(a * 10 >= e * 9, "EXCELLENT").when(a * 4 >= e * 3, "GOOD")
            .when(a * 2 >= e, "POOR").otherwise("CRITICAL"))


def availability(cells: DataFrame, names: DataFrame | None = None, basis: str = ELAPSED) -> DataFrame:
    """Per (date, sensor) availability.

    ``basis='elapsed'`` counts hours up to the sensor's last reporting hour
    (so a sensor seen only in hour 0 scores 100); ``'full_day'`` counts 24.
    Names are each sensor's latest over all dates (``names`` if given, else
    derived from ``cells``).
    """
    if names is None:
        names = sensor_names(cells)
    per_day = cells.groupBy("date", "atd_device_id").agg(
        F.count(F.lit(1)).cast("int").alias("actual_hours"),
        F.min("hour").cast("int").alias("first_seen_hour"),
        F.max("hour").cast("int").alias("last_seen_hour"),
    )
    if basis == ELAPSED:
        expected = F.col("last_seen_hour") + 1
    elif basis == FULL_DAY:
        expected = F.lit(24)
    else:
        raise ValueError(f"unknown availability basis {basis!r}")
    return (
        per_day.withColumn("expected_hours", expected.cast("int"))
        .join(names, "atd_device_id", "left")
        .select(
            "date", "atd_device_id", "intersection_name", "expected_hours", "actual_hours",
            ratio_decimal(F.col("actual_hours") * 100, F.col("expected_hours"), "decimal(5,2)")
            .alias("availability_percentage"),
            availability_status().alias("status"), "first_seen_hour", "last_seen_hour",
            (F.col("expected_hours") - F.col("actual_hours")).cast("int").alias("gaps"),
        )
    )


def availability_alerts(avail: DataFrame) -> DataFrame:
    """Sensor-days below 50 percent of expected hours."""
    return avail.where(F.col("actual_hours") * 2 < F.col("expected_hours")).select(
        "date", "atd_device_id", "intersection_name", "availability_percentage", "actual_hours", "expected_hours")


def critical_sensor_count(avail: DataFrame, as_of=None) -> DataFrame:
    """CRITICAL sensors per date (0 when none); only ``as_of`` if given."""
    if as_of is not None:
        avail = avail.where(F.col("date") == F.lit(as_of).cast("date"))
    return avail.groupBy("date").agg(F.count_if(F.col("status") == "CRITICAL").alias("critical_sensors"))


def peak_for_date(peaks: DataFrame, day) -> DataFrame:
    """Peak hour and volume of one date (a partition-prunable filter)."""
    return peaks.where(F.col("date") == F.lit(day).cast("date")).select("date", "peak_hour", "peak_hour_volume")


def average_exact(total: str = "total_hourly_volume", count: str = "record_count"):
    """The unrounded-to-type average, for constraint checks before storing."""
    return F.round(exact_ratio(F.col(total), F.col(count)), 2)


def sensor_outages(readings: DataFrame) -> DataFrame:
    """Every longest run of hours without a reading between two hours with one.

    One row per ``atd_device_id`` and ``outage_start``, the start of the first
    silent hour; ``outage_end`` is the start of the next active one and
    ``hours_missing`` the hours between. Outages may span days. Only a sensor's
    distinct active hours are put in order, not its readings.
    """
    hour = (F.datediff("date", F.lit("1970-01-01")).cast("long") * 24 + F.col("hour")).alias("active")
    active = readings.select("atd_device_id", hour).distinct()
    before = F.lag("active").over(Window.partitionBy("atd_device_id").orderBy("active"))
    start_of = lambda h: F.expr(f"timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(int({h} div 24), int({h} % 24))")
    return (active.withColumn("silent", before + 1).where("silent < active")
            .select("atd_device_id", start_of("silent").alias("outage_start"), start_of("active").alias("outage_end"),
                    (F.col("active") - F.col("silent")).alias("hours_missing")))

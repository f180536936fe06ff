"""Queries over the raw camera-count export (table ``camera_counts``).

``camera_counts`` holds the export's fields as text plus ``line_no``, the
row's position in the export. Each query function takes
``(spark, tables_dir)``; the ``*_SQL`` constants state the same results in
SQL over a view named ``camera_counts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import MISSING_VALUE_TOKENS, integer_part, is_decimal_text
from tessera.operators import turning
from tessera.plans import traffic_batch
from tessera.plans.workspace import new_job_folder, read_table
from tessera.sources import camera_export as cam
from tessera.sources.topic_sink import FileTopicSink

CLEAN_TIME = "2025-03-03 00:00:00"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "camera_counts")


def clean_camera_counts(spark: SparkSession, tables_dir: str, now: str = CLEAN_TIME) -> DataFrame:
    """Every export row, cleaned field by field."""
    return cam.clean_camera_counts(_raw(spark, tables_dir), now).select(*cam.CLEAN_COLUMNS)


def profile_camera_counts(spark: SparkSession, tables_dir: str, now: str = CLEAN_TIME) -> DataFrame:
    """Rows and the ranges of cleaned year and sensor id."""
    return cam.profile_readings(cam.clean_camera_counts(_raw(spark, tables_dir), now))


def first_camera_counts(spark: SparkSession, tables_dir: str, now: str = CLEAN_TIME,
                        limit: int = traffic_batch.PRODUCER_LIMIT) -> DataFrame:
    """The first rows of the export in file order, cleaned."""
    first = cam.first_records(_raw(spark, tables_dir), limit)
    return cam.clean_camera_counts(first, now).select(*cam.CLEAN_COLUMNS)


def traffic_producer_job(spark: SparkSession, tables_dir: str, now: str = CLEAN_TIME) -> DataFrame:
    """Publish the first export rows as keyed JSON messages.

    Messages go to a file-backed topic in a fresh job folder; the published
    ``(line_no, key, value)`` rows are returned.
    """
    sink = FileTopicSink(new_job_folder(spark, "producer-topics"))
    return traffic_batch.run_producer_job(_raw(spark, tables_dir), sink, now)


def traffic_batch_job(spark: SparkSession, tables_dir: str, now: str = CLEAN_TIME) -> DataFrame:
    """Hourly table of the whole export, after replacing the store's tables."""
    result = traffic_batch.run_traffic_batch_job(spark, _raw(spark, tables_dir),
                                                 new_job_folder(spark, "traffic-batch"), now, load_time=now)
    return result.hourly


def camera_replay_job(spark: SparkSession, tables_dir: str, now: str = CLEAN_TIME) -> DataFrame:
    """Daily peaks of the whole export after a replay through a topic."""
    job = traffic_batch.run_replay_job(spark, _raw(spark, tables_dir), new_job_folder(spark, "camera-replay"), now)
    return job.daily()


def turning_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles by direction and movement in the busiest hour of each sensor's day.

    Rows without a real read date or volume are left out. The export is cleaned
    once: its quarter hours are written and read back.
    """
    clean = cam.clean_camera_counts(_raw(spark, tables_dir), F.lit(None).cast("timestamp_ntz"))
    volume = F.when(is_decimal_text("volume"), integer_part("volume"))
    readings = clean.withColumn("volume", volume).where("read_date is not null and volume is not null")
    folder = f"{new_job_folder(spark, 'turning-movements')}/quarters"
    turning.quarter_hours(readings).write.parquet(folder)
    return turning.peak_movements(spark.read.parquet(folder))


# --- the same results in SQL ------------------------------------------------

_WS = r"[ \t\n\v\f\r]"
_TOKENS = ", ".join(f"'{t}'" for t in MISSING_VALUE_TOKENS)
_US = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9]) ([AP]M)$"
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def _nulled(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


CLEAN_CTE = f"""nulled AS (
  SELECT line_no, {', '.join(_nulled(c) for c in cam.FIELDS)} FROM camera_counts
), clean AS (
  SELECT line_no,
    coalesce({_strip('record_id')}, 'UNKNOWN') AS record_id,
    coalesce(TRY_CAST(nullif(regexp_replace(atd_device_id, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS atd_device_id,
    coalesce(
      CASE WHEN regexp_matches(read_date, '{_US}') AND CAST(regexp_extract(read_date, '{_US}', 4) AS INTEGER) BETWEEN 1 AND 12
           THEN try_strptime(read_date, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_matches(read_date, '{_ISO}') THEN try_strptime(read_date, '%Y-%m-%dT%H:%M:%S') END,
      TIMESTAMP '{CLEAN_TIME}') AS read_date,
    coalesce({_strip('intersection_name')}, 'UNKNOWN') AS intersection_name,
    coalesce({_strip('direction')}, 'UNKNOWN') AS direction,
    coalesce({_strip('movement')}, 'UNKNOWN') AS movement,
    coalesce(lower({_strip('heavy_vehicle')}) IN ('true', '1', 'yes', 't'), false) AS heavy_vehicle,
    volume,
    coalesce(TRY_CAST(nullif(regexp_replace(year, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS year,
    month, day, hour, bin_duration, location
  FROM nulled
)"""

CLEAN_CAMERA_COUNTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

PROFILE_CAMERA_COUNTS_SQL = f"""WITH {CLEAN_CTE} SELECT count(*) AS row_count, min(year) AS min_year,
  max(year) AS max_year, min(atd_device_id) AS min_device, max(atd_device_id) AS max_device FROM clean"""

FIRST_CAMERA_COUNTS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean ORDER BY line_no LIMIT 50000"

TRAFFIC_BATCH_JOB_SQL = f"""WITH {CLEAN_CTE}, typed AS (
  SELECT *,
    CASE WHEN regexp_matches(month, '^[+-]?[0-9]+$') THEN TRY_CAST(month AS BIGINT) END AS mm,
    CASE WHEN regexp_matches(day, '^[+-]?[0-9]+$') THEN TRY_CAST(day AS BIGINT) END AS dd,
    CASE WHEN regexp_matches(hour, '^[+-]?[0-9]+$') THEN TRY_CAST(hour AS BIGINT) END AS hh,
    CASE WHEN regexp_matches(volume, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
         THEN coalesce(TRY_CAST(nullif(nullif(nullif(regexp_extract(volume, '^([+-]?[0-9]*)', 1), ''), '+'), '-')
                                AS BIGINT), 0) END AS vol
  FROM clean
), readings AS (
  SELECT line_no, atd_device_id, intersection_name, vol AS volume, CAST(hh AS INTEGER) AS hour,
    CASE WHEN year BETWEEN 1 AND 9999 AND mm BETWEEN 1 AND 12 AND dd BETWEEN 1 AND 31
         THEN TRY_CAST(printf('%04d-%02d-%02d', year, mm, dd) AS DATE) END AS date
  FROM typed
), valid AS (
  SELECT * FROM readings WHERE date IS NOT NULL AND hour BETWEEN 0 AND 23 AND volume IS NOT NULL
), cells AS (
  SELECT date, hour, atd_device_id, arg_max(intersection_name, line_no) AS intersection_name,
    CAST(sum(volume) AS BIGINT) AS total, count(*) AS cnt
  FROM valid GROUP BY date, hour, atd_device_id
)
SELECT date, hour, atd_device_id, intersection_name, total AS total_hourly_volume, cnt AS record_count,
  CAST((CASE WHEN total >= 0 THEN (total * 200 + cnt) // (2 * cnt) ELSE -((-total * 200 + cnt) // (2 * cnt)) END)
       / 100.0 AS DECIMAL(10,2)) AS average_per_record
FROM cells"""

# A read date that is no real time stays null here.
_DATED_CTE = CLEAN_CTE.replace(f"TIMESTAMP '{CLEAN_TIME}'", "NULL")

TURNING_MOVEMENT_SQL = f"""WITH {_DATED_CTE}, q AS (
  SELECT CAST(read_date AS DATE) AS date, atd_device_id AS id, direction, movement, heavy_vehicle,
    hour(read_date) * 4 + minute(read_date) // 15 AS quarter,
    coalesce(TRY_CAST(nullif(nullif(nullif(regexp_extract(volume, '^([+-]?[0-9]*)', 1), ''), '+'), '-') AS BIGINT), 0) AS vol
  FROM clean WHERE read_date IS NOT NULL AND regexp_matches(volume, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
), whole AS (SELECT date, id, quarter, sum(vol) AS vol FROM q GROUP BY ALL
), hours AS (
  SELECT date, id, s.start, sum(vol) AS peak, max(vol) AS highest FROM whole JOIN range(93) AS s(start)
    ON quarter BETWEEN s.start AND s.start + 3 GROUP BY ALL
), best AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY date, id ORDER BY peak DESC, start) = 1)
SELECT q.date, q.id AS atd_device_id, direction, movement, CAST(q.date AS TIMESTAMP) + to_minutes(15 * start) AS peak_start,
  CAST(sum(vol) AS BIGINT) AS volume, CAST(sum(CASE WHEN heavy_vehicle THEN vol ELSE 0 END) AS BIGINT) AS heavy_volume,
  peak / (4 * highest) AS peak_hour_factor
FROM q JOIN best b ON q.date = b.date AND q.id = b.id AND quarter BETWEEN start AND start + 3 WHERE peak > 0
GROUP BY q.date, q.id, direction, movement, start, peak, highest"""

"""Traffic-sensor queries over the reading messages table.

``reading_messages`` holds keyed JSON readings as a topic would deliver
them. Each query function takes ``(spark, tables_dir)``: messages are
decoded and validated, valid readings are aggregated into hourly cells, and
every daily table is derived from those cells. The ``*_SQL`` constants state
the same results in SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import conform, dashboards, forecast, messages, traffic
from tessera.plans.metric_refresh import refresh_metric_store
from tessera.plans.workspace import new_job_folder, read_table
from tessera.sources import metric_store, reading_messages as rm

PEAK_LOOKUP_DAY = _dt.date(2025, 2, 14)
LOAD_TIME = "2025-03-03 00:00:00"
FORECAST_START = _dt.date(2025, 2, 24)
DASHBOARD_FROM = "2025-01-25 00:00:00"
DASHBOARD_TO = "2025-02-05 23:00:00"


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rm.decode_messages(read_table(spark, tables_dir, "reading_messages"))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rm.valid_readings(decoded_messages(spark, tables_dir))


def cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_cells(readings(spark, tables_dir))


def shared_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly cells written once to a fresh job folder and read back.

    For results that aggregate the cells along several groupings (per hour
    and per sensor, per day and per sensor name): each grouping prunes the
    cells differently, so the plans share no exchange and the messages would
    be decoded once per branch. Reading the written cells decodes them once
    and cuts the lineage.
    """
    path = f"{new_job_folder(spark, 'hourly-cells')}/cells"
    cells(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def normalize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings with their date, hour, sensor, name and volume."""
    return readings(spark, tables_dir).select(*rm.READING_COLUMNS)


def rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become readings, with the first failing reason."""
    return rm.rejected_readings(decoded_messages(spark, tables_dir))


def hourly_sensor_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_sensor_metrics(cells(spark, tables_dir))


def running_hourly_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.running_hourly_average(readings(spark, tables_dir))


def hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_totals(cells(spark, tables_dir)).select("date", "hour", "volume")


def daily_sensor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_sensor_totals(cells(spark, tables_dir)).select("date", "atd_device_id", "volume")


def active_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.active_hours(cells(spark, tables_dir))


def sensor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.sensor_names(cells(spark, tables_dir))


def active_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.active_dates(cells(spark, tables_dir))


def daily_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_peak_hour(cells(spark, tables_dir))


def daily_peak_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_peak_metrics(shared_cells(spark, tables_dir))


def daily_peak_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.daily_peak_metrics(shared_cells(spark, tables_dir), with_peak_sensor=True)


def availability_elapsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.availability(shared_cells(spark, tables_dir), basis=traffic.ELAPSED)


def availability_full_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.availability(shared_cells(spark, tables_dir), basis=traffic.FULL_DAY)


def availability_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.availability_alerts(availability_elapsed(spark, tables_dir))


def critical_sensor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.critical_sensor_count(availability_elapsed(spark, tables_dir))


def peak_for_date(spark: SparkSession, tables_dir: str, day: _dt.date = PEAK_LOOKUP_DAY) -> DataFrame:
    return traffic.peak_for_date(daily_peak_metrics(spark, tables_dir), day)


def dashboard_peak_vs_average(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    return dashboards.peak_vs_average(daily_peak_metrics(spark, tables_dir), days)


def dashboard_hourly_volume(spark: SparkSession, tables_dir: str, t_from: str = DASHBOARD_FROM,
                            t_to: str = DASHBOARD_TO) -> DataFrame:
    """Stored hourly volume per sensor in a time range (both ends inclusive)."""
    stored = read_table(spark, tables_dir, "hourly_metrics_store")
    return dashboards.hourly_volume_series(stored, t_from, t_to)


def hourly_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.hourly_messages(hourly_sensor_metrics(spark, tables_dir))


def peak_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.peak_messages(daily_peak_hour(spark, tables_dir))


def availability_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.availability_messages(availability_elapsed(spark, tables_dir))


def conform_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows the store refuses, with the first broken rule; the others
    are written to a store in a fresh job folder."""
    good, refused = conform.conform_hourly(shared_cells(spark, tables_dir))
    metric_store.MetricStore(spark, new_job_folder(spark, "conforming-rows")).upsert_hourly(good, LOAD_TIME)
    return refused


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outage of every sensor, from readings that state their own time."""
    return traffic.sensor_outages(decoded_messages(spark, tables_dir).where("reason is null and own_time"))


def volume_forecast_job(spark: SparkSession, tables_dir: str, start: _dt.date = FORECAST_START) -> DataFrame:
    """Expected volume of every sensor in each hour of the week from ``start``,
    from what was measured before it."""
    folder = f"{new_job_folder(spark, 'volume-forecast')}/pattern"
    forecast.weekly_pattern(cells(spark, tables_dir), start).write.parquet(folder)
    return forecast.forecast_week(spark.read.parquet(folder), start)


def metric_store_refresh_job(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Merge new readings into a store that holds the stored hourly table, and
    make all three tables anew as one unit; returns the daily peaks."""
    store = metric_store.MetricStore(spark, new_job_folder(spark, "metric-refresh"))
    store.overwrite(metric_store.HOURLY, read_table(spark, tables_dir, "hourly_metrics_store"))
    refresh_metric_store(store, traffic.hourly_sensor_metrics(cells(spark, tables_dir)), load_time)
    return store.read(metric_store.DAILY).select(*traffic.PEAK_COLUMNS)


def upsert_hourly_metrics(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Merge fresh hourly metrics into a store holding the stored hourly table.

    The store is opened in a fresh job folder and loaded with the stored
    rows; the merge then rewrites only the dates it touches. Returns the
    merged table as read back from the store.
    """
    store = metric_store.MetricStore(spark, new_job_folder(spark, "hourly-upsert"))
    stored = read_table(spark, tables_dir, "hourly_metrics_store")
    store.overwrite(metric_store.HOURLY, stored)
    fresh = traffic.hourly_sensor_metrics(cells(spark, tables_dir))
    store.upsert_hourly(fresh, load_time)
    return store.read(metric_store.HOURLY).select(*traffic.HOURLY_COLUMNS, "created_at")


def metric_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existence and rows of the three tables of a store holding only the
    stored hourly table."""
    store = metric_store.MetricStore(spark, new_job_folder(spark, "metric-store"))
    store.overwrite(metric_store.HOURLY, read_table(spark, tables_dir, "hourly_metrics_store"))
    return store.table_counts()


# --- the same results in SQL ------------------------------------------------


def _half_up(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero to two places."""
    return (f"(CASE WHEN ({num}) >= 0 THEN (({num}) * 200 + ({den})) // (2 * ({den})) "
            f"ELSE -((-({num}) * 200 + ({den})) // (2 * ({den}))) END) / 100.0")


def _half_up_decimal(num: str, den: str, type_: str) -> str:
    """The same rounding as a stored decimal type."""
    return f"CAST({_half_up(num, den)} AS {type_})"


_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"

DECODED_CTE = rf"""msg AS (
  SELECT partition, "offset", key, value, topic, "timestamp",
    regexp_replace(value, '(:\s*)-?(NaN|Infinity)(\s*[,}}])', '\1null\3', 'g') AS fixed
  FROM reading_messages
), j AS (
  SELECT *, CASE WHEN value IS NOT NULL AND regexp_matches(value, '^\s*\{{') AND json_valid(fixed)
                 THEN CAST(fixed AS JSON) END AS v
  FROM msg
), t AS (
  SELECT *,
    json_type(v, '$."ATD Device ID"') AS dev_t, json_extract_string(v, '$."ATD Device ID"') AS dev_s,
    json_type(v, '$."Volume"') AS vol_t, json_extract_string(v, '$."Volume"') AS vol_s,
    json_type(v, '$."Year"') AS y_t, json_extract_string(v, '$."Year"') AS y_s,
    json_type(v, '$."Month"') AS m_t, json_extract_string(v, '$."Month"') AS m_s,
    json_type(v, '$."Day"') AS d_t, json_extract_string(v, '$."Day"') AS d_s,
    json_type(v, '$."Hour"') AS h_t, json_extract_string(v, '$."Hour"') AS h_s,
    json_type(v, '$."Intersection Name"') AS n_t, json_extract_string(v, '$."Intersection Name"') AS n_s
  FROM j
), typed AS (
  SELECT *,
    CASE WHEN dev_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dev_s AS BIGINT)
         WHEN dev_t = 'VARCHAR' AND regexp_matches(dev_s, '{_INT_TEXT}') THEN TRY_CAST(trim(dev_s) AS BIGINT) END AS dev,
    CASE WHEN vol_t IS NULL THEN 0
         WHEN vol_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(vol_s AS BIGINT)
         WHEN vol_t = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(vol_s AS DOUBLE)) AS BIGINT)
         WHEN vol_t = 'VARCHAR' AND regexp_matches(vol_s, '{_INT_TEXT}') THEN TRY_CAST(trim(vol_s) AS BIGINT) END AS vol,
    CASE WHEN y_t IS NULL THEN 2024 WHEN y_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(y_s AS BIGINT) END AS yy,
    CASE WHEN m_t IS NULL THEN 1 WHEN m_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(m_s AS BIGINT) END AS mm,
    CASE WHEN d_t IS NULL THEN 1 WHEN d_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(d_s AS BIGINT) END AS dd,
    CASE WHEN h_t IS NULL THEN 0 WHEN h_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(h_s AS BIGINT) END AS hh,
    CASE WHEN n_t IS NULL THEN 'UNKNOWN' WHEN n_t = 'NULL' THEN NULL ELSE n_s END AS nm
  FROM t
), dated AS (
  SELECT *, CASE WHEN yy BETWEEN 1 AND 9999 AND mm BETWEEN 1 AND 12 AND dd BETWEEN 1 AND 31
                 THEN TRY_CAST(printf('%04d-%02d-%02d', yy, mm, dd) AS DATE) END AS dt
  FROM typed
), decoded AS (
  SELECT partition, "offset", value, "timestamp", dt AS date, CAST(hh AS INTEGER) AS hour, dev AS atd_device_id,
    nm AS intersection_name, vol AS volume,
    CASE WHEN v IS NULL THEN 'invalid_json' WHEN dev IS NULL THEN 'missing_device'
         WHEN vol IS NULL THEN 'bad_volume' WHEN dt IS NULL THEN 'bad_date'
         WHEN hh IS NULL OR hh NOT BETWEEN 0 AND 23 THEN 'bad_hour' END AS reason
  FROM dated
), readings AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", partition, "offset") AS seq
  FROM decoded WHERE reason IS NULL
), cell_sums AS (
  SELECT date, hour, atd_device_id, sum(volume) AS total, count(*) AS cnt, min(seq) AS first_seq, max(seq) AS last_seq
  FROM readings GROUP BY date, hour, atd_device_id
), cells AS (
  SELECT c.*, r.intersection_name FROM cell_sums c JOIN readings r ON r.seq = c.last_seq
), hour_totals AS (
  SELECT date, hour, sum(total) AS volume, min(first_seq) AS first_seq FROM cells GROUP BY date, hour
), sensor_totals AS (
  SELECT date, atd_device_id, sum(total) AS volume, min(first_seq) AS first_seq FROM cells GROUP BY date, atd_device_id
), peak_hours AS (
  SELECT date, hour AS peak_hour, volume AS peak_hour_volume, total_daily_volume, hours_with_data FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY volume DESC, first_seq) AS rk,
           sum(volume) OVER (PARTITION BY date) AS total_daily_volume,
           CAST(count(*) OVER (PARTITION BY date) AS INTEGER) AS hours_with_data
    FROM hour_totals) WHERE rk = 1
), peak_sensors AS (
  SELECT date, atd_device_id AS peak_sensor_id, volume AS peak_sensor_volume, active_sensors_count FROM (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY volume DESC, first_seq) AS rk,
           count(*) OVER (PARTITION BY date) AS active_sensors_count
    FROM sensor_totals) WHERE rk = 1
), names AS (
  SELECT n.atd_device_id, r.intersection_name FROM (
    SELECT atd_device_id, max(last_seq) AS s FROM cells GROUP BY atd_device_id) n JOIN readings r ON r.seq = n.s
), per_day AS (
  SELECT date, atd_device_id, CAST(count(*) AS INTEGER) AS actual_hours, CAST(min(hour) AS INTEGER) AS first_seen_hour,
         CAST(max(hour) AS INTEGER) AS last_seen_hour
  FROM cells GROUP BY date, atd_device_id
)"""


def _availability_sql(expected: str) -> str:
    return f"""WITH {DECODED_CTE}, avail AS (
  SELECT p.date, p.atd_device_id, n.intersection_name, CAST({expected} AS INTEGER) AS expected_hours, p.actual_hours,
    {_half_up_decimal('p.actual_hours * 100', expected, 'DECIMAL(5,2)')} AS availability_percentage,
    CASE WHEN p.actual_hours * 10 >= ({expected}) * 9 THEN 'EXCELLENT'
         WHEN p.actual_hours * 4 >= ({expected}) * 3 THEN 'GOOD'
         WHEN p.actual_hours * 2 >= ({expected}) THEN 'POOR' ELSE 'CRITICAL' END AS status,
    p.first_seen_hour, p.last_seen_hour, CAST(({expected}) - p.actual_hours AS INTEGER) AS gaps
  FROM per_day p LEFT JOIN names n USING (atd_device_id)
)
"""


_WITH = f"WITH {DECODED_CTE}\n"

NORMALIZE_READINGS_SQL = _WITH + """SELECT partition, "offset", "timestamp", date, hour, atd_device_id,
  intersection_name, volume FROM decoded WHERE reason IS NULL"""

REJECTED_READINGS_SQL = _WITH + """SELECT partition, "offset", reason, value FROM decoded WHERE reason IS NOT NULL"""

HOURLY_SENSOR_METRICS_SQL = _WITH + f"""SELECT date, hour, atd_device_id, intersection_name,
  CAST(total AS BIGINT) AS total_hourly_volume, cnt AS record_count,
  {_half_up_decimal('total', 'cnt', 'DECIMAL(10,2)')} AS average_per_record
FROM cells"""

RUNNING_HOURLY_AVERAGE_SQL = _WITH + """SELECT partition, "offset", date, hour, atd_device_id, running_total,
  running_count, CAST(running_total AS DOUBLE) / running_count AS running_average FROM (
  SELECT *, CAST(sum(volume) OVER w AS BIGINT) AS running_total, count(*) OVER w AS running_count FROM readings
  WINDOW w AS (PARTITION BY date, hour, atd_device_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

HOURLY_TOTALS_SQL = _WITH + "SELECT date, hour, CAST(volume AS BIGINT) AS volume FROM hour_totals"

DAILY_SENSOR_TOTALS_SQL = _WITH + "SELECT date, atd_device_id, CAST(volume AS BIGINT) AS volume FROM sensor_totals"

ACTIVE_HOURS_SQL = _WITH + """SELECT date, atd_device_id, list_sort(list(DISTINCT hour)) AS hours,
  CAST(count(DISTINCT hour) AS INTEGER) AS hour_count FROM cells GROUP BY date, atd_device_id"""

SENSOR_NAMES_SQL = _WITH + "SELECT atd_device_id, intersection_name FROM names"

ACTIVE_DATES_SQL = _WITH + "SELECT DISTINCT date FROM cells"

DAILY_PEAK_HOUR_SQL = _WITH + f"""SELECT date, peak_hour, CAST(peak_hour_volume AS BIGINT) AS peak_hour_volume,
  printf('%d:00-%d:00', peak_hour, peak_hour + 1) AS peak_hour_description,
  CAST(total_daily_volume AS BIGINT) AS total_daily_volume, hours_with_data,
  {_half_up('total_daily_volume', 'hours_with_data')} AS average_hourly_volume,
  CASE WHEN total_daily_volume > 0 THEN {_half_up('peak_hour_volume * hours_with_data', 'total_daily_volume')}
       ELSE 0.0 END AS peak_vs_average_ratio
FROM peak_hours"""

DAILY_PEAK_METRICS_SQL = _WITH + """SELECT h.date, h.peak_hour, CAST(h.peak_hour_volume AS BIGINT) AS peak_hour_volume,
  CAST(NULL AS BIGINT) AS peak_sensor_id, CAST(NULL AS BIGINT) AS peak_sensor_volume,
  CAST(h.total_daily_volume AS BIGINT) AS total_daily_volume, s.active_sensors_count
FROM peak_hours h JOIN peak_sensors s USING (date)"""

DAILY_PEAK_SENSOR_SQL = _WITH + """SELECT h.date, h.peak_hour, CAST(h.peak_hour_volume AS BIGINT) AS peak_hour_volume,
  s.peak_sensor_id, CAST(s.peak_sensor_volume AS BIGINT) AS peak_sensor_volume,
  CAST(h.total_daily_volume AS BIGINT) AS total_daily_volume, s.active_sensors_count
FROM peak_hours h JOIN peak_sensors s USING (date)"""

AVAILABILITY_ELAPSED_SQL = _availability_sql("p.last_seen_hour + 1") + "SELECT * FROM avail"

AVAILABILITY_FULL_DAY_SQL = _availability_sql("24") + "SELECT * FROM avail"

AVAILABILITY_ALERTS_SQL = _availability_sql("p.last_seen_hour + 1") + """SELECT date, atd_device_id,
  intersection_name, availability_percentage, actual_hours, expected_hours FROM avail
WHERE actual_hours * 2 < expected_hours"""

CRITICAL_SENSOR_COUNT_SQL = _availability_sql("p.last_seen_hour + 1") + """SELECT date,
  count(*) FILTER (WHERE status = 'CRITICAL') AS critical_sensors FROM avail GROUP BY date"""

PEAK_FOR_DATE_SQL = _WITH + f"""SELECT date, peak_hour, CAST(peak_hour_volume AS BIGINT) AS peak_hour_volume
FROM peak_hours WHERE date = DATE '{PEAK_LOOKUP_DAY.isoformat()}'"""

DASHBOARD_PEAK_VS_AVERAGE_SQL = _WITH + f"""SELECT date AS time, CAST(peak_hour_volume AS BIGINT) AS daily_peak_volume,
  {_half_up('total_daily_volume', '24')} AS daily_average_volume
FROM peak_hours WHERE date >= (SELECT max(date) FROM peak_hours) - INTERVAL 30 DAY ORDER BY date"""

DASHBOARD_HOURLY_VOLUME_SQL = f"""SELECT time, 'Sensor ' || CAST(atd_device_id AS VARCHAR) AS metric,
  CAST(total_hourly_volume AS BIGINT) AS value FROM (
  SELECT *, CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS time FROM hourly_metrics_store)
WHERE time BETWEEN TIMESTAMP '{DASHBOARD_FROM}' AND TIMESTAMP '{DASHBOARD_TO}'
ORDER BY time, atd_device_id"""

CONFORM_HOURLY_METRICS_SQL = _WITH + f"""SELECT date, hour, atd_device_id, reason, name_length FROM (
  SELECT date, hour, atd_device_id, CAST(length(intersection_name) AS INTEGER) AS name_length,
    CASE WHEN date IS NULL OR hour IS NULL OR atd_device_id IS NULL THEN 'null_key'
         WHEN hour NOT BETWEEN 0 AND 23 THEN 'hour_out_of_range'
         WHEN length(intersection_name) > 500 THEN 'name_too_long'
         WHEN total NOT BETWEEN -2147483648 AND 2147483647 THEN 'volume_out_of_range'
         WHEN cnt NOT BETWEEN -2147483648 AND 2147483647 THEN 'count_out_of_range'
         WHEN abs({_half_up('total', 'cnt')}) >= 100000000 THEN 'average_out_of_range' END AS reason
  FROM cells) WHERE reason IS NOT NULL"""

UPSERT_HOURLY_METRICS_SQL = _WITH + f"""SELECT coalesce(n.date, s.date) AS date, coalesce(n.hour, s.hour) AS hour,
  coalesce(n.atd_device_id, s.atd_device_id) AS atd_device_id,
  CASE WHEN n.date IS NOT NULL THEN n.intersection_name ELSE s.intersection_name END AS intersection_name,
  CAST(CASE WHEN n.date IS NOT NULL THEN n.total ELSE s.total_hourly_volume END AS BIGINT) AS total_hourly_volume,
  CASE WHEN n.date IS NOT NULL THEN n.cnt ELSE s.record_count END AS record_count,
  CASE WHEN n.date IS NOT NULL THEN {_half_up_decimal('n.total', 'n.cnt', 'DECIMAL(10,2)')}
       ELSE s.average_per_record END AS average_per_record,
  CASE WHEN s.date IS NOT NULL THEN s.created_at ELSE TIMESTAMP '{LOAD_TIME}' END AS created_at
FROM cells n FULL OUTER JOIN hourly_metrics_store s
  ON n.date = s.date AND n.hour = s.hour AND n.atd_device_id = s.atd_device_id"""

SENSOR_OUTAGES_SQL = _WITH + """, hours AS (
  SELECT DISTINCT atd_device_id, CAST(r.date AS TIMESTAMP) + to_hours(r.hour) AS active FROM readings r JOIN t USING (partition, "offset")
  WHERE y_t IS NOT NULL AND m_t IS NOT NULL AND d_t IS NOT NULL AND h_t IS NOT NULL),
runs AS (SELECT *, lag(active) OVER (PARTITION BY atd_device_id ORDER BY active) + INTERVAL 1 HOUR AS silent FROM hours)
SELECT atd_device_id, silent AS outage_start, active AS outage_end, date_diff('hour', silent, active) AS hours_missing FROM runs WHERE silent < active"""

METRIC_STORE_REFRESH_SQL = f"""WITH merged AS (SELECT date, hour, atd_device_id AS id, coalesce(total_hourly_volume, 0) AS v FROM ({UPSERT_HOURLY_METRICS_SQL})),
h AS (SELECT date, hour, sum(v) AS v FROM merged GROUP BY date, hour QUALIFY row_number() OVER (PARTITION BY date ORDER BY sum(v) DESC, hour) = 1),
s AS (SELECT date, id, sum(v) AS v FROM merged GROUP BY date, id QUALIFY row_number() OVER (PARTITION BY date ORDER BY sum(v) DESC, id) = 1),
d AS (SELECT date, sum(v) AS total, count(DISTINCT id) AS sensors FROM merged GROUP BY date)
SELECT date, h.hour, h.v, s.id, s.v, total, sensors FROM d JOIN h USING (date) JOIN s USING (date)"""

METRIC_TABLE_COUNTS_SQL = """SELECT 'hourly_sensor_metrics' AS table_name, true AS "exists",
  (SELECT count(*) FROM hourly_metrics_store) AS row_count
UNION ALL SELECT 'daily_peak_metrics', false, CAST(NULL AS BIGINT)
UNION ALL SELECT 'sensor_availability_metrics', false, CAST(NULL AS BIGINT)"""

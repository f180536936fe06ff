"""Traffic queries agree with their SQL statements on the test tables."""

from __future__ import annotations

import json

import pytest

from tessera.plans import traffic_queries as q
from tests.oracle import assert_same, duck

CASES = [
    (q.normalize_readings, q.NORMALIZE_READINGS_SQL),
    (q.rejected_readings, q.REJECTED_READINGS_SQL),
    (q.hourly_sensor_metrics, q.HOURLY_SENSOR_METRICS_SQL),
    (q.running_hourly_average, q.RUNNING_HOURLY_AVERAGE_SQL),
    (q.hourly_totals, q.HOURLY_TOTALS_SQL),
    (q.daily_sensor_totals, q.DAILY_SENSOR_TOTALS_SQL),
    (q.active_hours, q.ACTIVE_HOURS_SQL),
    (q.sensor_names, q.SENSOR_NAMES_SQL),
    (q.active_dates, q.ACTIVE_DATES_SQL),
    (q.daily_peak_hour, q.DAILY_PEAK_HOUR_SQL),
    (q.daily_peak_metrics, q.DAILY_PEAK_METRICS_SQL),
    (q.daily_peak_sensor, q.DAILY_PEAK_SENSOR_SQL),
    (q.availability_elapsed, q.AVAILABILITY_ELAPSED_SQL),
    (q.availability_full_day, q.AVAILABILITY_FULL_DAY_SQL),
    (q.availability_alerts, q.AVAILABILITY_ALERTS_SQL),
    (q.critical_sensor_count, q.CRITICAL_SENSOR_COUNT_SQL),
    (q.peak_for_date, q.PEAK_FOR_DATE_SQL),
    (q.dashboard_peak_vs_average, q.DASHBOARD_PEAK_VS_AVERAGE_SQL),
    (q.dashboard_hourly_volume, q.DASHBOARD_HOURLY_VOLUME_SQL),
    (q.conform_hourly_metrics, q.CONFORM_HOURLY_METRICS_SQL),
    (q.upsert_hourly_metrics, q.UPSERT_HOURLY_METRICS_SQL),
    (q.sensor_outages, q.SENSOR_OUTAGES_SQL),
    (q.metric_store_refresh_job, q.METRIC_STORE_REFRESH_SQL),
    (q.metric_table_counts, q.METRIC_TABLE_COUNTS_SQL),
]

ORDERED = {"dashboard_peak_vs_average", "dashboard_hourly_volume"}


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same(query(spark, tables), duck(tables), sql, ordered=query.__name__ in ORDERED)


def test_messages_carry_the_metrics(spark, sf_small):
    hourly = {(r.date, r.hour, r.atd_device_id): r for r in q.hourly_sensor_metrics(spark, sf_small).collect()}
    for m in q.hourly_messages(spark, sf_small).collect():
        v = json.loads(m.value)
        h = hourly[(m.date, m.hour, m.atd_device_id)]
        assert m.topic == "hourly-rolling-metrics"
        assert v["device_id"] == str(m.atd_device_id) and v["date"] == m.date.isoformat()
        assert v["current_total_volume"] == h.total_hourly_volume
        assert abs(v["current_average_per_record"] - h.total_hourly_volume / h.record_count) < 1e-9
        assert v["metric_type"] == "batch_hourly_rolling_average"
    peaks = {r.date: r for r in q.daily_peak_hour(spark, sf_small).collect()}
    for m in q.peak_messages(spark, sf_small).collect():
        v = json.loads(m.value)
        assert v["peak_hour"] == peaks[m.date].peak_hour
        assert v["peak_vs_average_ratio"] == peaks[m.date].peak_vs_average_ratio
    avail = {(r.date, r.atd_device_id): r for r in q.availability_elapsed(spark, sf_small).collect()}
    for m in q.availability_messages(spark, sf_small).collect():
        v = json.loads(m.value)
        a = avail[(m.date, m.atd_device_id)]
        assert v["gaps_detected"] == a.gaps and v["status"] == a.status
        assert v["availability_percentage"] == float(a.availability_percentage)


CAMERA_CASES = [
    ("clean_camera_counts", "CLEAN_CAMERA_COUNTS_SQL"),
    ("profile_camera_counts", "PROFILE_CAMERA_COUNTS_SQL"),
    ("first_camera_counts", "FIRST_CAMERA_COUNTS_SQL"),
    ("traffic_batch_job", "TRAFFIC_BATCH_JOB_SQL"),
    ("turning_movement_job", "TURNING_MOVEMENT_SQL"),
]


@pytest.mark.parametrize("name,sql_name", CAMERA_CASES, ids=[c[0] for c in CAMERA_CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_camera_matches_sql(spark, request, folder, name, sql_name):
    from tessera.plans import camera_queries as cq

    tables = request.getfixturevalue(folder)
    assert_same(getattr(cq, name)(spark, tables), duck(tables), getattr(cq, sql_name))


def test_producer_messages_decode_back(spark, sf_small):
    from tessera.plans import camera_queries as cq

    clean = {r.line_no: r for r in cq.first_camera_counts(spark, sf_small).collect()}
    published = cq.traffic_producer_job(spark, sf_small).collect()
    assert len(published) == len(clean)
    for m in published:
        v = json.loads(m.value)
        c = clean[m.line_no]
        assert m.key == (str(c.atd_device_id) if c.atd_device_id != 0 else None)
        assert v["ATD Device ID"] == c.atd_device_id and v["Year"] == c.year
        assert v["Heavy Vehicle"] is c.heavy_vehicle
        assert v["Read Date"] == c.read_date.strftime("%Y-%m-%dT%H:%M:%S")
        assert v["Intersection Name"] == c.intersection_name and v["Volume"] == c.volume

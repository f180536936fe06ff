"""Laws checked on generated inputs (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tessera.operators import traffic

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

token = st.sampled_from(["1", "01", "7", "a", "b", "#", "x"])
space = st.sampled_from([" ", "\t", "  ", " \t"])
line = st.one_of(
    st.tuples(token, space, token).map("".join),
    st.tuples(space, token, space, token, space, token).map("".join),
    st.sampled_from(["", " ", "# comment", "  # indented", "solo", "a b\r"]),
)


reading = st.tuples(st.integers(0, 2), st.integers(0, 23), st.integers(1, 3), st.integers(0, 50))


@SETTINGS
@given(st.lists(reading, min_size=1, max_size=40))
def test_hourly_sums_equal_daily_totals(spark, rows):
    base = dt.date(2025, 1, 20)
    data = [(i, base + dt.timedelta(days=d), h, s, f"n{i % 3}", v) for i, (d, h, s, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, date date, hour int, atd_device_id long, intersection_name string, "
                                     "volume long").withColumn("arrival", F.struct("seq"))
    cells = traffic.hourly_cells(df)
    by_day = {(r.date, r.atd_device_id): r.volume for r in traffic.daily_sensor_totals(cells).collect()}
    summed = {}
    for r in cells.collect():
        summed[(r.date, r.atd_device_id)] = summed.get((r.date, r.atd_device_id), 0) + r.total_hourly_volume
    assert by_day == summed
    peaks = {r.date: r.total_daily_volume for r in traffic.daily_peak_metrics(cells).collect()}
    hours = {}
    for r in traffic.hourly_totals(cells).collect():
        hours[r.date] = hours.get(r.date, 0) + r.volume
    assert peaks == hours
    for r in traffic.availability(cells).collect():
        assert r.actual_hours + r.gaps == r.expected_hours == r.last_seen_hour + 1

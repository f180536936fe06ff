"""Forecasts cover the week, use the past only, and beat last week's values."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tessera.operators.forecast import forecast_week, weekly_pattern
from tessera.plans import traffic_queries as tq

START = tq.FORECAST_START


def test_errors_are_well_below_those_of_last_week(spark, sf_mid):
    cells = tq.shared_cells(spark, sf_mid).select("date", "hour", "atd_device_id", F.col("total_hourly_volume").alias("volume"))
    before = cells.select(F.date_add("date", 7).alias("date"), "hour", "atd_device_id", F.col("volume").alias("last_week"))
    key = ["date", "hour", "atd_device_id"]
    square = lambda guess: F.sum((F.col(guess) - F.col("volume")) ** 2)
    ours, naive = (tq.volume_forecast_job(spark, sf_mid).join(cells, key).join(before, key)
                   .agg(square("expected_volume"), square("last_week")).first())
    print("share of the error:", ours / naive)
    assert ours <= 0.7 * naive


def test_every_hour_has_a_finite_value_that_the_future_does_not_change(spark):
    past = [(START - dt.timedelta(days=d), h, s, v) for d, h, s, v in
            [(1, 8, 1, 40), (8, 8, 1, 60), (3, 23, 1, 5), (2, 0, 2, 0), (400, 5, 3, 9)]]
    future = [(START + dt.timedelta(days=d), 8, s, 10 ** 6) for d, s in [(0, 1), (6, 2), (0, 4)]]
    schema = "date date, hour int, atd_device_id bigint, total_hourly_volume bigint"
    rows = {name: sorted(map(tuple, forecast_week(weekly_pattern(spark.createDataFrame(cells, schema), START), START).collect()))
            for name, cells in {"past": past, "all": past + future}.items()}
    assert rows["past"] == rows["all"]
    assert [r[:3] for r in rows["past"]] == [(START + dt.timedelta(days=d), h, s) for d in range(7) for h in range(24) for s in (1, 2, 3)]
    assert all(math.isfinite(r[3]) for r in rows["past"])


def test_without_traffic_or_sensors(spark):
    schema = "date date, hour int, atd_device_id bigint, total_hourly_volume bigint"
    still = spark.createDataFrame([(START - dt.timedelta(days=1), 3, 7, 0)], schema)
    assert {r.expected_volume for r in forecast_week(weekly_pattern(still, START), START).collect()} == {0.0}
    assert forecast_week(weekly_pattern(still.limit(0), START), START).count() == 0

"""Metric tables stay whole when a run ends early, at whatever write."""

import pytest

from tessera.plans.metric_refresh import refresh_metric_store
from tessera.plans.workspace import new_job_folder
from tessera.sources import metric_store as ms
from tests.oracle import rows_of_spark

HOURLY = "date date, hour int, atd_device_id long, intersection_name string, total_hourly_volume long, record_count long"


def _rows(spark, rows):
    return spark.createDataFrame(rows, HOURLY.replace("date date", "date string")).withColumn("date", ms.F.col("date").cast("date"))


def _state(store):
    return {name: rows_of_spark(store.read(name)) for name in ms.METRIC_TABLES if store.exists(name)}


def test_a_run_killed_at_any_write_changes_nothing_and_its_repeat_is_whole(spark, monkeypatch):
    old = _rows(spark, [("2025-01-01", 5, 1, "old", 10, 2), ("2025-01-02", 6, 2, None, None, 1)])
    new = _rows(spark, [("2025-01-02", 7, 1, "new", 4, 2), ("2025-01-03", 0, 3, "x", 4, 1), ("2025-01-03", 9, 2, "y", 4, 1)])
    whole = ms.MetricStore(spark, new_job_folder(spark, "whole"))
    refresh_metric_store(whole, old, "2025-02-01 00:00:00")
    before = _state(whole)
    refresh_metric_store(whole, new, "2025-02-02 00:00:00")
    after = _state(whole)
    assert [r[1:5] for r in after[ms.DAILY]][2] == (0, 4, 2, 4)  # ties: earlier hour, smaller sensor

    root = new_job_folder(spark, "killed")
    refresh_metric_store(ms.MetricStore(spark, root), old, "2025-02-01 00:00:00")
    write, commit = ms.MetricStore._write, ms.MetricStore._commit
    for last in (1, 2, 3, 4):
        calls = []

        def stopped(real):
            def call(self, *args):
                calls.append(1)
                if len(calls) == last and real is commit:
                    raise OSError("made up for the test")
                result = real(self, *args)
                if len(calls) == last:
                    raise OSError("made up for the test")
                return result
            return call

        monkeypatch.setattr(ms.MetricStore, "_write", stopped(write))
        monkeypatch.setattr(ms.MetricStore, "_commit", stopped(commit))
        with pytest.raises(OSError):
            refresh_metric_store(ms.MetricStore(spark, root), new, "2025-02-02 00:00:00")
        monkeypatch.undo()
        assert _state(ms.MetricStore(spark, root)) == before
    for _ in range(2):  # a repeat changes nothing
        refresh_metric_store(ms.MetricStore(spark, root), new, "2025-02-02 00:00:00")
        assert _state(ms.MetricStore(spark, root)) == after

"""The stream job ends with the tables the batch queries compute, for any
split into micro-batches and across a restart."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.plans import stream_queries as sq
from tessera.plans import traffic_queries as tq
from tessera.plans.workspace import new_job_folder
from tessera.sources.metric_store import MetricStore
from tessera.sources.topic_sink import FileTopicSink
from tessera.streaming.closed_hours import GRACE, HOURLY, LATE, REJECTED, ClosedHoursJob, closed_cells
from tessera.streaming.topic_metrics import latest_metrics, publish_metrics
from tessera.streaming.traffic_stream import StreamPaths, TrafficStreamJob, file_message_stream
from tests.oracle import assert_same, duck, rows_of_spark


def _same(a, b):
    assert rows_of_spark(a) == rows_of_spark(b)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_stream_tables_equal_batch(spark, request, folder):
    tables = request.getfixturevalue(folder)
    job = sq.run_stream(spark, tables)
    _same(job.hourly(), tq.hourly_sensor_metrics(spark, tables))
    _same(job.daily(), tq.daily_peak_metrics(spark, tables))
    _same(job.availability(), tq.availability_elapsed(spark, tables))
    stats = job.progress_stats().collect()[0]
    assert stats.valid_records == tq.normalize_readings(spark, tables).count()
    assert stats.rejected_records == tq.rejected_readings(spark, tables).count()
    assert stats.hourly_cells == tq.hourly_sensor_metrics(spark, tables).count()
    job.finalize()
    _same(job.daily(), tq.daily_peak_sensor(spark, tables))
    _same(job.availability(), tq.availability_full_day(spark, tables))


def test_split_batches_and_restart_give_the_batch_result(spark, odd_dir):
    messages = spark.read.parquet(os.path.join(odd_dir, "reading_messages.parquet"))
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    slots = messages.withColumn("_slot", F.ntile(4).over(Window.orderBy("timestamp", "partition", "offset")))

    root = new_job_folder(spark, "stream-restart-test")
    paths = StreamPaths(store=f"{root}/store", checkpoints=f"{root}/ck", topics=f"{root}/topics")
    for slot in (1, 2, 3, 4):
        # Messages arrive in arrival order, a quarter at a time; each run is
        # a restart that resumes from the checkpoint without recounting.
        slots.where(F.col("_slot") == slot).drop("_slot").repartition(2).write.mode("append").parquet(src)
        job = TrafficStreamJob(spark, paths, sink=FileTopicSink(paths.topics))
        job.run_available(file_message_stream(spark, src, max_files_per_trigger=1))
    job.run_available(file_message_stream(spark, src, max_files_per_trigger=1))
    _same(job.hourly(), tq.hourly_sensor_metrics(spark, odd_dir))
    _same(job.daily(), tq.daily_peak_metrics(spark, odd_dir))
    _same(job.availability(), tq.availability_elapsed(spark, odd_dir))
    job.finalize()
    _same(job.daily(), tq.daily_peak_sensor(spark, odd_dir))


def test_topics_alone_tell_the_batch_result_for_any_split_and_restart(spark, odd_dir):
    messages = spark.read.parquet(os.path.join(odd_dir, "reading_messages.parquet"))
    source, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_job_folder(spark, "topics-restart-test")
    for part in messages.randomSplit([1.0, 2.0], seed=3):
        part.repartition(2).write.mode("append").parquet(source)
        sink = FileTopicSink(f"{root}/topics")
        publish_metrics(file_message_stream(spark, source, max_files_per_trigger=1), sink, f"{root}/checkpoints")
    assert_same(latest_metrics(spark, sink), duck(odd_dir), sq.STREAM_TOPICS_ONLY_SQL)


def test_stream_quarantine_and_final_availability(spark, odd_dir):
    _same(sq.stream_rejected_readings(spark, odd_dir), tq.rejected_readings(spark, odd_dir))
    _same(sq.stream_availability_full_day(spark, odd_dir), tq.availability_full_day(spark, odd_dir))


def test_a_failed_batch_is_repaired_by_its_replay(spark, odd_dir, monkeypatch):
    root = new_job_folder(spark, "stream-failure-test")
    paths = StreamPaths(store=f"{root}/store", checkpoints=f"{root}/ck")
    source = lambda: file_message_stream(spark, odd_dir, "reading_messages.parquet")
    write = MetricStore.upsert_by_date
    for table in ("daily_peak_metrics", "sensor_availability_metrics"):
        def fail(self, name, *args, **kwargs):
            if name == table:
                raise OSError("made up for the test")
            write(self, name, *args, **kwargs)

        monkeypatch.setattr(MetricStore, "upsert_by_date", fail)
        with pytest.raises(StreamingQueryException):
            TrafficStreamJob(spark, paths).run_available(source())
    monkeypatch.undo()
    job = TrafficStreamJob(spark, paths)
    job.run_available(source())
    _same(job.hourly(), tq.hourly_sensor_metrics(spark, odd_dir))
    _same(job.daily(), tq.daily_peak_metrics(spark, odd_dir))
    _same(job.availability(), tq.availability_elapsed(spark, odd_dir))


def test_hours_are_closed_once_for_any_split_and_restart(spark, odd_dir):
    messages = spark.read.parquet(os.path.join(odd_dir, "reading_messages.parquet"))
    source, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_job_folder(spark, "closed-hours-test")
    slots = messages.withColumn("_slot", F.ntile(3).over(Window.orderBy("timestamp", "partition", "offset")))
    closed = []
    for slot in (1, 2, 3):
        slots.where(F.col("_slot") == slot).drop("_slot").coalesce(1).write.mode("append").parquet(source)
        job = ClosedHoursJob(spark, root)
        job.run_available(file_message_stream(spark, source, max_files_per_trigger=1))
        closed.append(job.table(HOURLY).count())
    hourly, *_ = job.finish(file_message_stream(spark, source, max_files_per_trigger=1))
    assert 0 < closed[0] < closed[1] < closed[2]
    assert hourly.lastProgress.stateOperators[0].numRowsTotal == 0
    assert_same(job.table(HOURLY), duck(odd_dir), sq.CLOSED_HOURS_SQL)
    counted = job.table(HOURLY).agg(F.sum("record_count")).first()[0]
    assert counted + job.table(LATE).count() == tq.normalize_readings(spark, odd_dir).count()
    _same(job.table(REJECTED), tq.rejected_readings(spark, odd_dir))


def test_closed_hours_equal_sql(spark, sf_small):
    assert_same(sq.closed_hours_stream_job(spark, sf_small), duck(sf_small), sq.CLOSED_HOURS_SQL)


def test_hours_close_without_python_work_for_each(spark, sf_small):
    cells = closed_cells(spark.read.parquet(os.path.join(sf_small, "reading_messages.parquet")), GRACE, "1 hour")
    plan = cells._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Python" not in plan and "Pandas" not in plan


def test_readings_count_until_two_days_after_their_hour(spark):
    # Messages made up for the test: (arrival, hour of 1 February, volume, name).
    sent = [("2025-02-01 08:20:00", 8, 5, "old"), ("2025-02-03 09:00:00", 8, 7, "new"), ("2025-02-03 09:00:00.000001", 8, 11, "late"),
            ("2025-02-03 09:30:00", 23, 2, None), ("2025-02-03 10:00:00", 24, 1, "no hour")]
    values = [json.dumps({"ATD Device ID": 1, "Volume": volume, "Year": 2025, "Month": 2, "Day": 1, "Hour": hour, "Intersection Name": name})
              for _, hour, volume, name in sent]
    rows = [(0, n, "1", value, "readings", at) for n, ((at, *_), value) in enumerate(zip(sent, values))]
    source, job = tempfile.mkdtemp(prefix="run-", dir="/tmp"), ClosedHoursJob(spark, new_job_folder(spark, "closed-hours-test"))
    (spark.createDataFrame(rows, "partition int, offset bigint, key string, value string, topic string, at string")
     .withColumn("timestamp", F.col("at").cast("timestamp")).drop("at").write.mode("append").parquet(source))
    job.run_available(file_message_stream(spark, source))
    assert job.table(HOURLY).count() == 0
    hourly, *_ = job.finish(file_message_stream(spark, source))
    totals = job.table(HOURLY).select("hour", "intersection_name", "total_hourly_volume", "record_count").collect()
    assert sorted(map(tuple, totals)) == [(8, "new", 12, 2), (23, None, 2, 1)]
    assert [r.volume for r in job.table(LATE).collect()] == [11]
    assert [r.reason for r in job.table(REJECTED).collect()] == ["bad_hour"]
    assert hourly.lastProgress.stateOperators[0].numRowsTotal == 0


def test_snapshots_are_sorted_by_their_messages_too(spark, sf_small):
    rows = [(r.batch_id, r.topic, r.value) for r in sq.periodic_metric_snapshots(spark, sf_small).collect()]
    assert rows and rows == sorted(rows)

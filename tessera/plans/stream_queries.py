"""Streaming queries: the traffic stream job run over ``reading_messages``.

Each query function takes ``(spark, tables_dir)``, runs the streaming job
from the earliest message to the last one available (a resumable
``availableNow`` run) in a fresh job folder, and returns one of its tables.
Results equal the batch queries over the same messages, whatever the split
into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import messages as msg
from tessera.plans import traffic_queries as _tq
from tessera.plans.workspace import new_job_folder
from tessera.sources.topic_sink import FileTopicSink
from tessera.streaming.closed_hours import HOURLY, ClosedHoursJob
from tessera.streaming.topic_metrics import latest_metrics, publish_metrics
from tessera.streaming.traffic_stream import StreamPaths, TrafficStreamJob, file_message_stream


def run_stream(spark: SparkSession, tables_dir: str, publish: bool = False, snapshots: bool = False,
               finalize: bool = False, max_files_per_trigger: int | None = None) -> TrafficStreamJob:
    """Run the stream job over ``reading_messages.parquet`` in ``tables_dir``."""
    root = new_job_folder(spark, "traffic-stream")
    paths = StreamPaths(store=f"{root}/store", checkpoints=f"{root}/checkpoints", topics=f"{root}/topics")
    sink = FileTopicSink(paths.topics) if publish else None
    job = TrafficStreamJob(spark, paths, sink=sink, snapshots=snapshots,
                           decode_partitions=spark.sparkContext.defaultParallelism)
    job.run_available(file_message_stream(spark, tables_dir, "reading_messages.parquet", max_files_per_trigger))
    if finalize:
        job.finalize()
    return job


def stream_hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stream(spark, tables_dir).hourly()


def stream_daily_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stream(spark, tables_dir).daily()


def stream_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stream(spark, tables_dir).availability()


def stream_progress_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_stream(spark, tables_dir).progress_stats()


def stream_rejected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine the stream leaves: every rejected message with its reason."""
    return run_stream(spark, tables_dir).rejected()


def stream_availability_full_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The availability table after the stream stops: the 24-hour basis."""
    return run_stream(spark, tables_dir, finalize=True).availability()


def traffic_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: publish topics, keep tables, finalize; final hourly table."""
    return run_stream(spark, tables_dir, publish=True, finalize=True).hourly()


def stream_topics_only(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest metrics that a reader of the three topics sees, when the
    stream keeps no tables."""
    root = new_job_folder(spark, "topics-only")
    sink = FileTopicSink(f"{root}/topics")
    publish_metrics(file_message_stream(spark, tables_dir, "reading_messages.parquet", max_files_per_trigger), sink, f"{root}/checkpoints")
    return latest_metrics(spark, sink)


def periodic_metric_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the job published while re-emitting full snapshots."""
    job = run_stream(spark, tables_dir, publish=True, snapshots=True)
    topics = (msg.HOURLY_TOPIC, msg.PEAK_TOPIC, msg.AVAILABILITY_TOPIC)
    frames = [job.sink.read(spark, t) for t in topics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("batch_id", "topic", "partition", "value").orderBy("batch_id", "topic", "value")


def closed_hours_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly table of the job that closes hours for good, after its topic
    has ended."""
    job = ClosedHoursJob(spark, new_job_folder(spark, "closed-hours"))
    job.finish(file_message_stream(spark, tables_dir, "reading_messages.parquet"))
    return job.table(HOURLY)


# --- the same results in SQL ------------------------------------------------
# The stream's final tables equal the batch results over all messages.

STREAM_HOURLY_METRICS_SQL = _tq.HOURLY_SENSOR_METRICS_SQL
STREAM_DAILY_PEAK_SQL = _tq.DAILY_PEAK_METRICS_SQL
STREAM_AVAILABILITY_SQL = _tq.AVAILABILITY_ELAPSED_SQL
TRAFFIC_STREAM_JOB_SQL = _tq.HOURLY_SENSOR_METRICS_SQL
STREAM_REJECTED_READINGS_SQL = _tq.REJECTED_READINGS_SQL
STREAM_AVAILABILITY_FULL_DAY_SQL = _tq.AVAILABILITY_FULL_DAY_SQL
STREAM_TOPICS_ONLY_SQL = f"""SELECT 'hourly-rolling-metrics' AS topic, concat_ws('|', date, hour, atd_device_id) AS subject, hour,
  CAST(total_hourly_volume AS BIGINT) AS volume, intersection_name, CAST(NULL AS VARCHAR) AS status FROM ({_tq.HOURLY_SENSOR_METRICS_SQL})
UNION ALL SELECT 'daily-peak-metrics', CAST(date AS VARCHAR), peak_hour, CAST(peak_hour_volume AS BIGINT), NULL, NULL FROM ({_tq.DAILY_PEAK_HOUR_SQL})
UNION ALL SELECT 'sensor-availability-metrics', concat_ws('|', date, atd_device_id), last_seen_hour, NULL, intersection_name, status
FROM ({_tq.AVAILABILITY_ELAPSED_SQL})"""
CLOSED_HOURS_SQL = f"""WITH {_tq.DECODED_CTE}, counted AS (
  SELECT * FROM readings WHERE epoch_us("timestamp") <= epoch_us(CAST(date AS TIMESTAMP)) + (hour + 49) * 3600000000
)
SELECT date, hour, atd_device_id, arg_max(struct_pack(name := intersection_name), seq).name AS intersection_name,
  CAST(sum(volume) AS BIGINT) AS total_hourly_volume, count(*) AS record_count,
  {_tq._half_up_decimal("sum(volume)", "count(*)", "DECIMAL(10,2)")} AS average_per_record
FROM counted GROUP BY date, hour, atd_device_id"""
STREAM_PROGRESS_STATS_SQL = f"""WITH {_tq.DECODED_CTE}
SELECT count(*) AS records_seen, count(*) FILTER (WHERE reason IS NULL) AS valid_records,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_records,
  (SELECT count(*) FROM cells) AS hourly_cells,
  (SELECT count(DISTINCT atd_device_id) FROM cells) AS sensors
FROM decoded"""

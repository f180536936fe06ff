"""Metric topics straight from the reading stream, without metric tables.

Three streaming aggregates hold all that the messages need in their state, so
nothing is read back: the hourly cells; for each date the volume of its 24
hours; and for each sensor its active hours and latest name. A sensor's new
name thus reaches its messages of all dates. State keeps totals and survives
restarts, and a repeated batch publishes the same messages again, once.

Every message has its subject as its key, so the last message of a key is what
a reader of the topic holds to be true, whatever the batches were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import messages as msg
from tessera.operators import traffic
from tessera.sources import reading_messages as rm
from tessera.sources.topic_sink import FileTopicSink, KafkaTopicSink

HOURS = range(24)


def _subject(*parts: str) -> Column:
    return F.concat_ws("|", *[F.col(p).cast("string") for p in parts])


def hours_of_dates(readings: DataFrame) -> DataFrame:
    """Per date an array with the ``volume`` and ``first_arrival`` of each hour;
    hours without a reading have none."""
    of = lambda h, c: F.when(F.col("hour") == h, F.col(c))
    return readings.groupBy("date").agg(*[F.sum(of(h, "volume")).alias(f"v{h}") for h in HOURS],
                                        *[F.min(of(h, "arrival")).alias(f"a{h}") for h in HOURS])


def hours_of_sensors(readings: DataFrame) -> DataFrame:
    """Per sensor its active hours over all dates and its latest name."""
    return readings.groupBy("atd_device_id").agg(
        F.collect_set(F.struct("date", "hour")).alias("active"), F.max_by("intersection_name", "arrival").alias("intersection_name"))


def _hourly(cells: DataFrame) -> DataFrame:
    return msg.hourly_messages(traffic.hourly_sensor_metrics(cells)).withColumn("key", _subject("date", "hour", "atd_device_id"))


def _peaks(dates: DataFrame) -> DataFrame:
    hours = F.array(*[F.struct(F.lit(h).alias("hour"), F.col(f"v{h}").alias("total_hourly_volume"), F.col(f"a{h}").alias("first_arrival")) for h in HOURS])
    cells = dates.select("date", F.inline(hours)).where("first_arrival is not null")
    return msg.peak_messages(traffic.daily_peak_hour(cells)).withColumn("key", _subject("date"))


def _availability(sensors: DataFrame) -> DataFrame:
    cells = sensors.select("atd_device_id", F.inline("active"))
    names = sensors.select("atd_device_id", "intersection_name")
    return msg.availability_messages(traffic.availability(cells, names, basis=traffic.ELAPSED)).withColumn("key", _subject("date", "atd_device_id"))


def publish_metrics(messages: DataFrame, sink: FileTopicSink | KafkaTopicSink, checkpoints: str) -> None:
    """Read all ``messages`` that are there now, and publish the metrics that
    they change. Goes on from ``checkpoints`` when called again."""
    readings = rm.valid_readings(rm.decode_messages(messages))

    def start(state: DataFrame, topic: str, encode: Callable[[DataFrame], DataFrame]):
        def publish(changed: DataFrame, batch_id: int) -> None:
            sink.publish(encode(changed).select("key", "value"), topic, batch_id)

        return (state.writeStream.outputMode("update").foreachBatch(publish)
                .option("checkpointLocation", f"{checkpoints}/{topic}").trigger(availableNow=True).start())

    for query in [start(traffic.hourly_cells(readings), msg.HOURLY_TOPIC, _hourly), start(hours_of_dates(readings), msg.PEAK_TOPIC, _peaks),
                  start(hours_of_sensors(readings), msg.AVAILABILITY_TOPIC, _availability)]:
        query.awaitTermination()


def latest_metrics(spark: SparkSession, sink: FileTopicSink) -> DataFrame:
    """What a reader of the three topics knows last of each subject: ``topic``,
    ``subject``, ``hour``, ``volume``, ``intersection_name`` and ``status``."""
    topics = [sink.read(spark, t) for t in (msg.HOURLY_TOPIC, msg.PEAK_TOPIC, msg.AVAILABILITY_TOPIC)]
    last = topics[0].unionAll(topics[1]).unionAll(topics[2]).groupBy("topic", F.col("key").alias("subject")).agg(F.max_by("value", "batch_id").alias("value"))
    fields = "hour int, peak_hour int, last_seen_hour int, current_total_volume long, peak_hour_volume long, intersection_name string, status string"
    return last.withColumn("m", F.from_json("value", fields)).select(
        "topic", "subject", F.coalesce("m.hour", "m.peak_hour", "m.last_seen_hour").alias("hour"),
        F.coalesce("m.current_total_volume", "m.peak_hour_volume").alias("volume"), "m.intersection_name", "m.status")

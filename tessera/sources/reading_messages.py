"""Keyed JSON reading messages: decode, validate, quarantine.

Messages look like a Kafka topic: ``partition``, ``offset``, ``key``,
``value`` (a JSON object), ``topic`` and ``timestamp``. Arrival order is
``(timestamp, partition, offset)``.

Decoding keeps the JSON types, because validity depends on them: a JSON
integer hour is valid but a quoted one is not, while a quoted device id is.
Values are parsed to VARIANT. Where that fails, bare ``NaN``/``Infinity``
tokens outside strings, which strict JSON rejects but producers emit, are read
as JSON null. A message must be one JSON object and nothing else; one that
repeats a key is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.plan import evaluate_once
from tessera.functions.text import integer_part
from tessera.functions.timefmt import calendar_date

# Defaults for absent keys.
DEFAULT_YEAR, DEFAULT_MONTH, DEFAULT_DAY, DEFAULT_HOUR = 2024, 1, 1, 0
DEFAULT_NAME = "UNKNOWN"
DEFAULT_VOLUME = 0

# Reasons in the order they are checked; a message gets the first that fails.
REJECT_REASONS = ("invalid_json", "missing_device", "bad_volume", "bad_date", "bad_hour")

MESSAGE_SCHEMA = "partition int, offset bigint, key string, value string, topic string, timestamp timestamp"
READING_COLUMNS = ["partition", "offset", "timestamp", "date", "hour", "atd_device_id", "intersection_name", "volume"]

# From the last match on: whole strings and other text, then a bare token.
_NON_NUMERIC = r'\G((?:[^"NI-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|(?!NaN|-?Infinity)[NI-])*+)(?:NaN|-?Infinity)'
# Follows the message in a JSON array, and is found there only if the message is one whole value.
_END = "end of message"
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _field(name: str) -> Column:
    return F.expr(f"variant_get(_v, '$[\"{name}\"]')")


def _parsed(text: Column) -> Column:
    """The one JSON value that ``text`` consists of, or null."""
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f', "{_END}"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == _END, F.try_variant_get(both, "$[0]", "variant"))


def _kind(field: Column) -> Column:
    return F.schema_of_variant(field)


def _as(field: Column, type_: str) -> Column:
    return F.try_variant_get(field, "$", type_)


_FIELDS = {"dev": "ATD Device ID", "vol": "Volume", "year": "Year", "month": "Month", "day": "Day",
           "hour": "Hour", "name": "Intersection Name"}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded reading and a ``reason`` (null for valid messages).

    Added columns: ``reason``, ``own_time`` (no part of the date and hour is a
    default), ``date``, ``hour``, ``atd_device_id``,
    ``intersection_name``, ``volume`` and the orderable ``arrival`` struct.
    The work is staged in projections (parse, pick fields, type them,
    validate) so each JSON field is extracted and typed once per message.
    """
    c = F.col
    bare = F.when(c("value").rlike("NaN|Infinity"), F.regexp_replace(c("value"), _NON_NUMERIC, "$1null"))
    parsed = messages.withColumn("_v", F.coalesce(_parsed(c("value")), _parsed(bare))) \
        .withColumn("_obj", c("_v").isNotNull() & c("value").rlike(r"^\s*\{"))
    fields = parsed.select("*", *[_field(key).alias(f"_f_{k}") for k, key in _FIELDS.items()]).drop("_v")
    kinds = fields.select("*", *[_kind(c(f"_f_{k}")).alias(f"_k_{k}") for k in _FIELDS])

    def f(k: str) -> Column:
        return c(f"_f_{k}")

    def k(name: str) -> Column:
        return c(f"_k_{name}")

    def text_of(name: str) -> Column:
        return _as(f(name), "string")

    device = (F.when(k("dev") == "BIGINT", _as(f("dev"), "bigint"))
              .when((k("dev") == "STRING") & text_of("dev").rlike(_INT_TEXT),
                    F.trim(text_of("dev")).try_cast("bigint")))
    volume = (F.when(f("vol").isNull(), F.lit(DEFAULT_VOLUME).cast("bigint"))
              .when(k("vol") == "BIGINT", _as(f("vol"), "bigint"))
              .when(k("vol").startswith("DECIMAL"), integer_part(text_of("vol")))
              .when(k("vol").isin("DOUBLE", "FLOAT"), _as(f("vol"), "double").try_cast("bigint"))
              .when((k("vol") == "STRING") & text_of("vol").rlike(_INT_TEXT),
                    F.trim(text_of("vol")).try_cast("bigint")))

    def part(name: str, default: int) -> Column:
        return (F.when(f(name).isNull(), F.lit(default).cast("bigint"))
                .when(k(name) == "BIGINT", _as(f(name), "bigint")))

    name = F.when(f("name").isNull(), F.lit(DEFAULT_NAME)).otherwise(text_of("name"))
    typed = kinds.select(
        *messages.columns, "_obj", device.alias("_device"), volume.alias("_volume"),
        part("year", DEFAULT_YEAR).alias("_y"), part("month", DEFAULT_MONTH).alias("_m"),
        part("day", DEFAULT_DAY).alias("_d"), part("hour", DEFAULT_HOUR).alias("_hour"), name.alias("_name"),
        (f("year").isNotNull() & f("month").isNotNull() & f("day").isNotNull() & f("hour").isNotNull()).alias("_own_time"),
    )
    dated = typed.withColumn("_date", F.when(c("_y").isNotNull() & c("_m").isNotNull() & c("_d").isNotNull(),
                                             calendar_date(c("_y"), c("_m"), c("_d"))))
    reason = (
        F.when(~c("_obj"), F.lit("invalid_json"))
        .when(c("_device").isNull(), F.lit("missing_device"))
        .when(c("_volume").isNull(), F.lit("bad_volume"))
        .when(c("_date").isNull(), F.lit("bad_date"))
        .when(c("_hour").isNull() | ~c("_hour").between(0, 23), F.lit("bad_hour"))
    )
    return evaluate_once(dated.select(
        *messages.columns,
        reason.alias("reason"),
        c("_own_time").alias("own_time"),
        c("_date").alias("date"),
        c("_hour").cast("int").alias("hour"),
        c("_device").alias("atd_device_id"),
        c("_name").alias("intersection_name"),
        c("_volume").alias("volume"),
        F.struct("timestamp", "partition", "offset").alias("arrival"),
    ))


def valid_readings(decoded: DataFrame) -> DataFrame:
    """Accepted messages as readings, with their arrival order."""
    return decoded.where(F.col("reason").isNull()).select(*READING_COLUMNS, "arrival")


def rejected_readings(decoded: DataFrame) -> DataFrame:
    """Rejected messages with the first failing reason and the raw text."""
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True,
                   **options: str) -> DataFrame:
    """Read a topic from the earliest offset as message rows.

    Needs the Spark Kafka connector on the cluster's class path.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic).option("startingOffsets", "earliest").options(**options).load())
    return df.select(F.col("partition"), F.col("offset"), F.col("key").cast("string").alias("key"),
                     F.col("value").cast("string").alias("value"), F.col("topic"), F.col("timestamp"))

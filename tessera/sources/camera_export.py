"""Traffic-camera count exports: read, clean, profile and publish.

An export is CSV with a header; every field is read as text so that a
missing id can never turn a column into floats. Cleaning is one projection
of built-in expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import clean_text, digits_only, is_decimal_text, is_integer_text, null_if_missing, to_flag
from tessera.functions.timefmt import iso_seconds_text, parse_read_date

# Export header names and the column names used here, in export order.
EXPORT_HEADER = {
    "Record ID": "record_id",
    "ATD Device ID": "atd_device_id",
    "Read Date": "read_date",
    "Intersection Name": "intersection_name",
    "Direction": "direction",
    "Movement": "movement",
    "Heavy Vehicle": "heavy_vehicle",
    "Volume": "volume",
    "Year": "year",
    "Month": "month",
    "Day": "day",
    "Hour": "hour",
    "Bin Duration": "bin_duration",
    "Location": "location",
}
FIELDS = list(EXPORT_HEADER.values())
TEXT_FIELDS = ("record_id", "intersection_name", "direction", "movement")
CLEAN_COLUMNS = ["line_no", *FIELDS]
READINGS_TOPIC = "traffic-readings"


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the export's CSV files with their header, all fields as text.

    Fields may hold commas, line breaks and doubled quotes. ``line_no`` orders
    rows as in the files: by file path, then by place in the file, which one
    task reads from start to end.
    """
    df = spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"').csv(path)
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"))
    return df.select(*[F.col(f"`{h}`").alias(c) for h, c in EXPORT_HEADER.items() if h in df.columns], place.alias("line_no"))


def clean_camera_counts(raw: DataFrame, now: str | _dt.datetime | Column) -> DataFrame:
    """Clean every field of the export.

    Missing-value tokens become null; device ids and years keep their digits
    (0 when none); the heavy-vehicle flag becomes a boolean; text fields are
    trimmed ('UNKNOWN' when null); read dates parse from the US 12-hour or
    ISO form, anything else gives ``now``. Other columns pass through.
    """
    nulled = {c: null_if_missing(c) for c in FIELDS if c in raw.columns}
    df = raw.withColumns(nulled)
    cleaned: dict[str, Column] = {
        "atd_device_id": digits_only("atd_device_id"),
        "year": digits_only("year"),
        "heavy_vehicle": to_flag("heavy_vehicle"),
        "read_date": parse_read_date("read_date", now),
    }
    cleaned.update({c: clean_text(c) for c in TEXT_FIELDS})
    return df.withColumns({k: v for k, v in cleaned.items() if k in df.columns})


def profile_readings(clean: DataFrame) -> DataFrame:
    """One row: rows, and the ranges of cleaned year and device id."""
    return clean.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"),
        F.min("atd_device_id").alias("min_device"), F.max("atd_device_id").alias("max_device"),
    )


def first_records(raw: DataFrame, n: int, order_col: str = "line_no") -> DataFrame:
    """The first ``n`` rows in file order."""
    return raw.orderBy(order_col).limit(n)


def encode_reading_messages(clean: DataFrame, numbers: bool = False) -> DataFrame:
    """One keyed JSON message per cleaned row.

    ``key`` is the device id as text, null for id 0. ``value`` names fields
    by the export header; device id and year are JSON integers, the flag a
    boolean, the read date ISO text, the rest text or JSON null. With
    ``numbers`` volume, month, day and hour are JSON numbers where their text
    is one, as readers of the messages need them.
    """
    def number(c: str) -> Column:
        # Whole numbers stay whole; text that is none stays text.
        whole, point = F.trim(c).try_cast("long"), F.trim(c).try_cast("decimal(38,9)")
        return (F.when(is_integer_text(c), whole.cast("variant")).when(F.lit(c == "volume") & is_decimal_text(c), point.cast("variant"))
                .otherwise(F.col(c).cast("variant")))

    fields = []
    for header, col in EXPORT_HEADER.items():
        value = iso_seconds_text(col) if col == "read_date" else F.col(col)
        if numbers and col in ("volume", "month", "day", "hour"):
            value = number(col)
        fields.append(value.alias(header))
    key = F.when(F.col("atd_device_id") != 0, F.col("atd_device_id").cast("string"))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return clean.select("line_no", key.alias("key"), value.alias("value"))

"""The metric store: three keyed tables as date-partitioned Parquet.

Tables:

- ``hourly_sensor_metrics`` keyed by (date, hour, atd_device_id);
- ``daily_peak_metrics`` keyed by date;
- ``sensor_availability_metrics`` keyed by (date, atd_device_id).

Writes are upserts of *totals*, never increments, so replaying a batch
leaves a table unchanged. They never touch files that are in use: the date
partitions that change are written anew, under a version of their own, and then
a commit file states which version of each date counts, for all tables
together. Whatever a killed run has written before its commit is never read,
and readers see several tables change at once. One run writes to a store at a
time.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from tessera.functions.numeric import ratio_decimal
from tessera.functions.timefmt import ntz_literal

HOURLY = "hourly_sensor_metrics"
DAILY = "daily_peak_metrics"
AVAILABILITY = "sensor_availability_metrics"
REJECTED = "rejected_readings"
METRIC_TABLES = (HOURLY, DAILY, AVAILABILITY)

ARRIVAL_TYPE = "struct<timestamp: timestamp, partition: int, offset: bigint>"
HOURLY_KEY = ["date", "hour", "atd_device_id"]
HOURLY_VALUES = ["intersection_name", "total_hourly_volume", "record_count", "average_per_record"]

SCHEMAS = {
    HOURLY: ("date date, hour int, atd_device_id bigint, intersection_name string, total_hourly_volume bigint, "
             f"record_count bigint, average_per_record decimal(10,2), created_at timestamp_ntz, "
             f"first_arrival {ARRIVAL_TYPE}, last_arrival {ARRIVAL_TYPE}"),
    DAILY: ("date date, peak_hour int, peak_hour_volume bigint, peak_sensor_id bigint, peak_sensor_volume bigint, "
            "total_daily_volume bigint, active_sensors_count bigint, created_at timestamp_ntz"),
    AVAILABILITY: ("date date, atd_device_id bigint, intersection_name string, expected_hours int, actual_hours int, "
                   "availability_percentage decimal(5,2), status string, first_seen_hour int, last_seen_hour int, "
                   "gaps int, created_at timestamp_ntz"),
    REJECTED: "partition int, offset bigint, reason string, value string",
}


def load_time_column(load_time) -> Column:
    """The given load time, or the current time, as a zone-less timestamp."""
    return F.current_timestamp().cast("timestamp_ntz") if load_time is None else ntz_literal(load_time)


def conform_to(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast ``df`` to a table schema; missing columns are null."""
    st = _parse_datatype_string(schema)
    cols = []
    for f in st.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def merge_hourly(stored: DataFrame, new: DataFrame, load_time: str | _dt.datetime | None = None) -> DataFrame:
    """Upsert ``new`` hourly rows into ``stored`` rows on the hourly key.

    A new key is inserted with ``created_at = load_time``; a matching key
    takes every value from ``new`` (totals replace, never add) and keeps its
    stored ``created_at``; keys only in ``stored`` keep all their values.
    Applying the same ``new`` rows twice gives the same table.
    """
    extra = [c for c in ("first_arrival", "last_arrival") if c in new.columns]
    s = stored.select(*HOURLY_KEY, *[F.col(c).alias(f"_s_{c}") for c in HOURLY_VALUES + ["created_at"]],
                      *[(F.col(c) if c in stored.columns else F.lit(None).cast(ARRIVAL_TYPE)).alias(f"_s_{c}")
                        for c in extra],
                      F.lit(True).alias("_in_store"))
    n = new.select(*HOURLY_KEY, *[F.col(c).alias(f"_n_{c}") for c in HOURLY_VALUES + extra],
                   F.lit(True).alias("_in_new"))
    joined = s.join(n, HOURLY_KEY, "full_outer")
    fresh = F.col("_in_new").isNotNull()
    out = [F.when(fresh, F.col(f"_n_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in HOURLY_VALUES + extra]
    created = F.when(F.col("_in_store").isNotNull(), F.col("_s_created_at")).otherwise(load_time_column(load_time))
    return joined.select(*HOURLY_KEY, *out, created.alias("created_at"))


class MetricStore:
    """Date-partitioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._update: dict[str, dict[str, str]] | None = None  # tables as an open update sees them
        self._made: set[str] = set()  # what this run wrote and may remove
        self._retired: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- commits: which version of each date of each table counts ---------

    def _path(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        fs, path = self._path(folder)
        return sorted(f.getPath().getName() for f in fs.listStatus(path)) if fs.exists(path) else []

    def _commits(self) -> list[str]:
        return [n for n in self._names(f"{self.root}/_commits") if n.endswith(".json")]

    def _tables(self) -> dict[str, dict[str, str]]:
        if self._update is not None:
            return self._update
        commits = self._commits()
        if not commits:
            return {}
        fs, path = self._path(f"{self.root}/_commits/{commits[-1]}")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    @contextmanager
    def update(self) -> Iterator[MetricStore]:
        """Writes within it become visible together at its end, or not at all
        if it fails. Reads within it see them at once."""
        if self._update is not None:
            yield self
            return
        before = self._tables()
        self._update = {name: dict(dates) for name, dates in before.items()}
        try:
            yield self
            self._commit(self._update)
        finally:
            after, self._update = self._update, None
        # Rows read before this commit may still be in use, those read before
        # the last one are not.
        self._remove(self._retired)
        self._retired = [f"{self.path(name)}/version={version}/{day}" for name, dates in before.items()
                         for day, version in dates.items() if after[name].get(day) != version]

    def _commit(self, tables: dict[str, dict[str, str]]) -> None:
        commits = self._commits()
        number = int(commits[-1].removesuffix(".json")) + 1 if commits else 0
        name = f"{self.root}/_commits/{number:012d}"
        fs, partial = self._path(f"{name}.{uuid.uuid4().hex}")
        out = fs.create(partial)
        out.write(bytearray(json.dumps(tables).encode()))
        out.close()
        whole = self._path(f"{name}.json")[1]
        if fs.exists(whole) or not fs.rename(partial, whole):
            raise RuntimeError(f"another run has written to {self.root}")

    def _remove(self, folders: list[str]) -> None:
        """Remove replaced partitions that this run wrote itself."""
        for folder in folders:
            if folder.rpartition("/")[0] in self._made:
                fs, path = self._path(folder)
                fs.delete(path, True)

    # -- reading ------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return name in self._tables()

    def read(self, name: str, dates: list | None = None) -> DataFrame:
        """A table, or only the partitions of ``dates``."""
        versions = self._tables().get(name)
        if versions is None:
            raise ValueError(f"{self.root} has no table {name}")
        if dates is not None:
            versions = {day: versions[day] for day in (f"date={d}" for d in dates) if day in versions}
        columns = [f.name for f in _parse_datatype_string(SCHEMAS[name]).fields]
        if not versions:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return (self.spark.read.schema(SCHEMAS[name]).option("basePath", self.path(name))
                .parquet(*[f"{self.path(name)}/version={version}/{day}" for day, version in versions.items()]).select(*columns))

    @staticmethod
    def dates_of(rows: DataFrame) -> list:
        """The distinct dates of ``rows``: a short list (dates, not rows)."""
        return [r[0] for r in rows.select("date").distinct().collect()]

    # -- writing ------------------------------------------------------------

    def _write(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` as a new version; the version of each of its dates."""
        version = uuid.uuid4().hex
        folder = f"{self.path(name)}/version={version}"
        # Group rows of a date into few tasks before the partitioned write,
        # so each date gets a few files instead of one per upstream task;
        # hourly rows also spread by hour, so a large date uses 24 tasks.
        spread = ["date", "hour"] if name == HOURLY else ["date"]
        conform_to(rows, SCHEMAS[name]).repartition(*spread).write.partitionBy("date").parquet(folder)
        self._made.add(folder)
        return {day: version for day in self._names(folder) if day.startswith("date=")}

    def reset(self, names=METRIC_TABLES) -> None:
        """Create each table empty, replacing any earlier contents."""
        with self.update():
            self._update.update({name: {} for name in names})

    def overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace a whole table with ``rows``, which may read it."""
        with self.update():
            self._update[name] = self._write(name, rows)

    def replace_dates(self, name: str, rows: DataFrame) -> None:
        """Replace the date partitions present in ``rows``; keep the others."""
        with self.update():
            self._update[name] = self._tables().get(name, {}) | self._write(name, rows)

    def upsert_hourly(self, hourly: DataFrame, load_time=None) -> None:
        """Merge hourly rows (totals so far per key) into the hourly table."""
        if "average_per_record" not in hourly.columns:
            hourly = hourly.withColumn(
                "average_per_record", ratio_decimal(F.col("total_hourly_volume"), F.col("record_count")))
        if not self.exists(HOURLY):
            self.reset([HOURLY])
        stored = self.read(HOURLY, self.dates_of(hourly))
        self.replace_dates(HOURLY, merge_hourly(stored, hourly, load_time))

    def upsert_by_date(self, name: str, rows: DataFrame, load_time=None, dates: list | None = None) -> None:
        """Replace the rows of the dates in ``rows`` (daily and availability).

        ``rows`` must hold every row of each date it touches, which holds
        because each touched date is recomputed whole from the hourly table.
        ``dates`` lists those dates when the caller knows them already; only
        their partitions are read back for the stored creation times.
        """
        created = load_time_column(load_time)
        if self.exists(name):
            prior = self.read(name, self.dates_of(rows) if dates is None else dates).select(
                "date", *([] if name == DAILY else ["atd_device_id"]), F.col("created_at").alias("_prior"))
            keys = ["date"] if name == DAILY else ["date", "atd_device_id"]
            rows = rows.join(prior, keys, "left").withColumn("created_at", F.coalesce("_prior", created)) \
                .drop("_prior")
        else:
            rows = rows.withColumn("created_at", created)
        self.replace_dates(name, rows)

    def table_counts(self, names=METRIC_TABLES) -> DataFrame:
        """Existence and row count of each table (count null when absent)."""
        rows = []
        for name in names:
            present = self.exists(name)
            rows.append((name, present, self.read(name).count() if present else None))
        return self.spark.createDataFrame(rows, "table_name string, exists boolean, row_count bigint")

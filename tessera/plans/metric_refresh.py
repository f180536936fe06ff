"""Refreshes the three stored metric tables from new hourly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import traffic
from tessera.sources import metric_store as ms


def refresh_metric_store(store: ms.MetricStore, hourly: DataFrame, load_time=None) -> None:
    """Merge ``hourly`` rows into the store's hourly table and make the daily
    peaks and the availability (24-hour basis) of all its dates anew.

    All three tables change in one commit: a run that ends early leaves them as
    they were, and the same run started again gives what it would have given.
    Stored rows don't tell when their readings arrived, so ties go to the
    earlier hour and the smaller sensor id, and a sensor has the name of its
    last hour. A null volume counts as 0.
    """
    with store.update():
        store.upsert_hourly(hourly, load_time)
        last = F.struct("date", "hour")
        merged = store.read(ms.HOURLY).withColumns({
            "total_hourly_volume": F.coalesce("total_hourly_volume", F.lit(0).cast("long")),
            "first_arrival": F.lit(None).cast(ms.ARRIVAL_TYPE), "last_arrival": last})
        store.upsert_by_date(ms.DAILY, traffic.daily_peak_metrics(merged, with_peak_sensor=True), load_time)
        store.upsert_by_date(ms.AVAILABILITY, traffic.availability(merged, basis=traffic.FULL_DAY), load_time)

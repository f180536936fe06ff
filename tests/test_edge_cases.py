"""Hand-built edge cases for the operators. All rows here are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.text import digits_only, strip_ascii, to_flag
from tessera.functions.timefmt import parse_read_date
from tessera.operators import dashboards, traffic
from tessera.operators import degrees as deg
from tessera.plans import traffic_batch
from tessera.plans.degree_job import run_degree_job
from tessera.plans.workspace import new_job_folder
from tessera.sources import camera_export, metric_store, metric_store as ms, reading_messages as rm
from tests.oracle import rows_of_spark

NOW = "2025-03-03 00:00:00"


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_top_k_ties_and_numeric_order(spark):
    degrees = spark.createDataFrame([("07", 3), ("7", 3), ("a", 99), ("b", 100), ("c", 1)], "node string, in_degree long")
    assert [r.node for r in deg.top_nodes(degrees, 3).collect()] == ["b", "a", "07"]
    dist = spark.createDataFrame([(99, 1), (100, 1), (5, 7), (6, 7)], "in_degree long, node_count long")
    assert [r.in_degree for r in deg.highest_degrees(dist, 2).collect()] == [100, 99]
    assert [r.in_degree for r in deg.most_common_degrees(dist, 2).collect()] == [5, 6]


def test_degree_job_writes_sorted_text_and_summary(spark):
    out = new_job_folder(spark, "degree-job-test")
    lines = _lines(spark, ["1 2", "3 2", "4 5", "# skip", "6 2", "7 5", "8 9"])
    result = run_degree_job(spark, lines, out)
    assert [tuple(r) for r in result.distribution.collect()] == [(1, 1), (2, 1), (3, 1)]
    text = [r.value for r in spark.read.text(f"{out}/distribution").collect()]
    assert sorted(text, key=lambda s: int(s.split("\t")[0])) == ["1\t1", "2\t1", "3\t1"]
    degrees = sorted(r.value for r in spark.read.text(f"{out}/degrees").collect())
    assert degrees == ["2\t3", "5\t2", "9\t1"]
    assert tuple(result.summary.collect()[0]) == (6, 3, 3)
    assert [tuple(r) for r in result.top.collect()][:1] == [("2", 3)]
    # Running again replaces the earlier output.
    run_degree_job(spark, _lines(spark, ["1 2"]), out)
    assert [r.value for r in spark.read.text(f"{out}/distribution").collect()] == ["1\t1"]


def test_scalar_cleaning(spark):
    df = spark.createDataFrame([("2,024", " T "), ("-7", "Yes"), ("x", "y"), (None, None)], "d string, f string")
    got = [tuple(r) for r in df.select(digits_only("d"), to_flag("f")).collect()]
    assert got == [(2024, True), (7, True), (0, False), (0, False)]
    s = spark.createDataFrame([(" \t a b \r\n",)], "s string").select(strip_ascii("s")).collect()[0][0]
    assert s == "a b"


def test_read_date_forms(spark):
    values = ["01/20/2025 08:15:00 PM", "12/01/2025 12:00:00 AM", "12/01/2025 12:30:00 PM", "02/30/2025 01:00:00 AM",
              "2025-01-20T08:15:00", "2025-01-20", "N/A", None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(parse_read_date("v", NOW).alias("t"))
    got = [r.t for r in df.collect()]
    now = dt.datetime(2025, 3, 3)
    assert got == [dt.datetime(2025, 1, 20, 20, 15), dt.datetime(2025, 12, 1, 0, 0), dt.datetime(2025, 12, 1, 12, 30),
                   now, dt.datetime(2025, 1, 20, 8, 15), now, now, now]


def test_other_read_dates_are_refused(spark):
    values = ["1/5/2025 8:15:00 AM", "01/05/2025 08:15:00 am", "01/05/2025 08:15:00 AM\n", "01/05/2025 08:15:60 AM",
              "2025-01-20T08:15:00\n", "2025-01-20T08:15:60"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(parse_read_date("v", NOW).alias("t"))
    assert [r.t for r in df.collect()] == [dt.datetime(2025, 3, 3)] * len(values)


def test_one_way_and_mutual_relationships_share_no_id(spark):
    from tessera.operators import graph

    mutual = graph.relationships(spark.createDataFrame([(1, 10, 11)], "pair_id long, src long, dst long"), "FRIENDS_WITH", mutual=True)
    one_way = graph.relationships(spark.createDataFrame([(2, 10, 11), (3, 11, 12)], "pair_id long, src long, dst long"), "FOLLOWS")
    assert mutual.unionByName(one_way).select("edge_id").distinct().count() == 4


def test_long_names_count_in_daily_and_availability_tables(spark):
    from tessera.plans.traffic_batch import run_traffic_batch_job
    from tessera.plans.workspace import new_job_folder
    from tessera.sources import metric_store as ms

    # Made-up export rows; the first sensor's name is one character too long for the hourly table.
    fields = ["line_no", "record_id", "atd_device_id", "read_date", "intersection_name", "direction", "movement", "heavy_vehicle",
              "volume", "year", "month", "day", "hour", "bin_duration", "location"]
    rows = [(k, f"r{k}", device, "01/20/2025 08:15:00 AM", name, "NB", "THRU", "N", volume, "2025", "1", "20", "8", "900", None)
            for k, (device, name, volume) in enumerate([("1", "x" * 501, "40"), ("2", "Main St", "2")])]
    raw = spark.createDataFrame(rows, ", ".join(f"{f} {'long' if f == 'line_no' else 'string'}" for f in fields))
    store = run_traffic_batch_job(spark, raw, new_job_folder(spark, "long-names"), NOW).store
    assert [r.atd_device_id for r in store.read(ms.HOURLY).collect()] == [2]
    assert [r.atd_device_id for r in spark.read.parquet(store.path("refused_hourly_rows")).collect()] == [1]
    day = store.read(ms.DAILY).first().asDict()
    assert 42 in day.values() and 1 in day.values()
    assert {r.atd_device_id for r in store.read(ms.AVAILABILITY).collect()} == {1, 2}


def _messages(spark, values):
    rows = [(0, i, None, v, "traffic-readings", dt.datetime(2025, 1, 20, 0, 0, i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, rm.MESSAGE_SCHEMA)


def _msg(**fields):
    base = {"ATD Device ID": 5, "Volume": 1, "Year": 2025, "Month": 1, "Day": 20, "Hour": 8,
            "Intersection Name": "A"}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not _ABSENT})


_ABSENT = object()


def test_message_validation_and_defaults(spark):
    values = [
        _msg(Volume=_ABSENT),                      # absent volume gives 0
        _msg(Volume=None),                         # null volume: rejected
        _msg(Volume=3.9),                          # a number is truncated
        _msg(Volume="1,234"),                      # text that is no integer: rejected
        _msg(Volume="12"),                         # integer text is fine
        _msg(Location=0).replace('"Location": 0', '"Location": NaN'),  # unrelated NaN: accepted
        _msg(Hour=24),
        _msg(Month=2, Day=30),
        _msg(**{"ATD Device ID": _ABSENT}),
        _msg(**{"ATD Device ID": "42"}),           # a quoted integer id is fine
        _msg(Year=_ABSENT, Month=_ABSENT, Day=_ABSENT, Hour=_ABSENT, **{"Intersection Name": _ABSENT}),
        '{"ATD Device ID": 5, "Volume": 1',        # cut off
        "[1, 2]",
        _msg(Hour="8"),                            # a quoted hour is not an integer
    ]
    decoded = rm.decode_messages(_messages(spark, values))
    got = {r.offset: r for r in decoded.collect()}
    assert got[0].reason is None and got[0].volume == 0
    assert got[1].reason == "bad_volume"
    assert got[2].volume == 3 and got[2].reason is None
    assert got[3].reason == "bad_volume"
    assert got[4].volume == 12
    assert got[5].reason is None
    assert got[6].reason == "bad_hour"
    assert got[7].reason == "bad_date"
    assert got[8].reason == "missing_device"
    assert got[9].atd_device_id == 42
    assert (got[10].date, got[10].hour, got[10].intersection_name) == (dt.date(2024, 1, 1), 0, "UNKNOWN")
    assert got[11].reason == "invalid_json" and got[12].reason == "invalid_json"
    assert got[13].reason == "bad_hour"
    assert rm.valid_readings(decoded).count() + rm.rejected_readings(decoded).count() == len(values)


def _readings(spark, rows):
    """rows: (seq, date, hour, device, name, volume)"""
    df = spark.createDataFrame(rows, "seq long, date date, hour int, atd_device_id long, intersection_name string, "
                                     "volume long")
    return df.withColumn("arrival", F.struct("seq"))


def test_hourly_cell_totals_and_last_name(spark):
    d = dt.date(2025, 1, 20)
    cells = traffic.hourly_cells(_readings(spark, [(1, d, 8, 1, "A", 10), (2, d, 8, 1, "A", 0), (3, d, 8, 1, "B", 5)]))
    row = traffic.hourly_sensor_metrics(cells).collect()[0]
    assert (row.total_hourly_volume, row.record_count, row.average_per_record, row.intersection_name) == (
        15, 3, Decimal("5.00"), "B")


def test_peak_tie_goes_to_the_hour_seen_first(spark):
    d = dt.date(2025, 1, 20)
    cells = traffic.hourly_cells(_readings(spark, [(1, d, 9, 1, "A", 30), (2, d, 8, 2, "B", 30), (3, d, 10, 1, "A", 15)]))
    peak = traffic.daily_peak_hour(cells).collect()[0]
    assert (peak.peak_hour, peak.average_hourly_volume, peak.peak_vs_average_ratio) == (9, 25.0, 1.2)
    assert peak.peak_hour_description == "9:00-10:00"
    board = dashboards.peak_vs_average(traffic.daily_peak_metrics(cells)).collect()[0]
    assert board.daily_average_volume == 3.13
    sensor = traffic.daily_peak_metrics(cells, with_peak_sensor=True).collect()[0]
    assert (sensor.peak_sensor_id, sensor.peak_sensor_volume) == (1, 45)


def test_availability_bases_and_thresholds(spark):
    d = dt.date(2025, 1, 20)
    rows = [(i, d, h, 1, "A", 1) for i, h in enumerate([0, 1, 3])]
    rows += [(10 + h, d, h, 2, "B", 1) for h in range(9)] + [(30, d, 9 + 0, 2, "B", 0)]
    rows += [(40, d, 1, 3, "C", 1), (41, d, 2, 4, "D", 1), (42, d, 23, 5, "E", 0)]
    cells = traffic.hourly_cells(_readings(spark, rows))
    el = {r.atd_device_id: r for r in traffic.availability(cells).collect()}
    assert (el[1].availability_percentage, el[1].status, el[1].gaps) == (Decimal("75.00"), "GOOD", 1)
    assert el[2].status == "EXCELLENT" and el[3].status == "POOR" and el[4].status == "CRITICAL"
    assert el[4].availability_percentage == Decimal("33.33")
    full = {r.atd_device_id: r for r in traffic.availability(cells, basis=traffic.FULL_DAY).collect()}
    assert (full[1].availability_percentage, full[1].status, full[1].gaps) == (Decimal("12.50"), "CRITICAL", 21)
    alerts = {r.atd_device_id for r in traffic.availability_alerts(traffic.availability(cells)).collect()}
    assert alerts == {4, 5}


def test_late_and_repeated_messages_count(spark):
    late = _msg(Day=19)
    decoded = rm.decode_messages(_messages(spark, [_msg(), late, late]))
    cells = traffic.hourly_cells(rm.valid_readings(decoded))
    counts = {r.date: r.record_count for r in cells.collect()}
    assert counts == {dt.date(2025, 1, 20): 1, dt.date(2025, 1, 19): 2}


def test_upsert_replaces_totals_keeps_created_at_and_is_idempotent(spark):
    store = metric_store.MetricStore(spark, new_job_folder(spark, "upsert-test"))
    d1, d2 = dt.date(2025, 1, 20), dt.date(2025, 1, 21)
    schema = "date date, hour int, atd_device_id bigint, intersection_name string, total_hourly_volume bigint, " \
             "record_count bigint"
    first = spark.createDataFrame([(d1, 1, 7, "A", 10, 2), (d2, 5, 7, "A", 4, 1)], schema)
    store.upsert_hourly(first, "2025-01-01 00:00:00")
    second = spark.createDataFrame([(d1, 1, 7, "B", 30, 3), (d1, 2, 7, "B", 1, 1)], schema)
    store.upsert_hourly(second, "2025-02-01 00:00:00")
    once = sorted(tuple(r) for r in store.read(metric_store.HOURLY).select(
        "date", "hour", "intersection_name", "total_hourly_volume", "created_at").collect())
    store.upsert_hourly(second, "2025-03-01 00:00:00")
    twice = sorted(tuple(r) for r in store.read(metric_store.HOURLY).select(
        "date", "hour", "intersection_name", "total_hourly_volume", "created_at").collect())
    assert once == twice == [
        (d1, 1, "B", 30, dt.datetime(2025, 1, 1)), (d1, 2, "B", 1, dt.datetime(2025, 2, 1)),
        (d2, 5, "A", 4, dt.datetime(2025, 1, 1))]
    counts = {r.table_name: (r.exists, r.row_count) for r in store.table_counts().collect()}
    assert counts["hourly_sensor_metrics"] == (True, 3) and counts["daily_peak_metrics"] == (False, None)


def test_hourly_dashboard_bounds_and_order(spark):
    d = dt.date(2025, 1, 25)
    rows = [(d, 0, 10, 5), (d, 0, 9, 6), (d, 23, 1, 7), (dt.date(2025, 1, 24), 23, 1, 8)]
    hourly = spark.createDataFrame(rows, "date date, hour int, atd_device_id bigint, total_hourly_volume bigint")
    got = [tuple(r) for r in dashboards.hourly_volume_series(hourly, "2025-01-25 00:00:00", "2025-01-25 23:00:00").collect()]
    assert got == [(dt.datetime(2025, 1, 25, 0), "Sensor 9", 6), (dt.datetime(2025, 1, 25, 0), "Sensor 10", 5),
                   (dt.datetime(2025, 1, 25, 23), "Sensor 1", 7)]


def test_running_average_across_arrival_chunks(spark):
    d = dt.date(2025, 1, 20)
    rows = [(0, i, None, _msg(Volume=i), "traffic-readings", dt.datetime(2025, 1, 20, 8, 0, 0) + dt.timedelta(
        milliseconds=700 * i)) for i in range(12)]
    decoded = rm.decode_messages(spark.createDataFrame(rows, rm.MESSAGE_SCHEMA))
    got = sorted((r.offset, r.running_total, r.running_count) for r in
                 traffic.running_hourly_average(rm.valid_readings(decoded)).collect())
    assert got == [(i, sum(range(i + 1)), i + 1) for i in range(12)]
    assert {r.date for r in traffic.running_hourly_average(rm.valid_readings(decoded)).collect()} == {d}


def test_mutual_relationships_become_two_directed_ones(spark):
    from tessera.operators import graph

    pairs = spark.createDataFrame([(1, 10, 11), (2, 12, 12)], "pair_id long, src long, dst long")
    rows = sorted(tuple(r) for r in graph.relationships(pairs, "FRIENDS_WITH", mutual=True).collect())
    assert rows == [(2, 10, 11, "FRIENDS_WITH"), (3, 11, 10, "FRIENDS_WITH"), (4, 12, 12, "FRIENDS_WITH"),
                    (5, 12, 12, "FRIENDS_WITH")]
    assert graph.relationships(pairs, "FOLLOWS").count() == 2


def test_export_csv_reads_as_text_in_file_order(spark):
    from tessera.sources import camera_export as cam

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # A made-up export with a missing id, a padded id and a thousands comma.
    with open(os.path.join(folder, "export.csv"), "w") as f:
        f.write("Record ID,ATD Device ID,Read Date,Intersection Name,Volume,Year,Month,Day,Hour\n")
        f.write('a1,,01/20/2025 08:15:00 AM, X ST ,12,2025,1,20,8\n')
        f.write('a2, 6653 ,2025-01-20T09:00:00,Y ST,3,"2,025",1,20,9\n')
        f.write('a3,"9,421",N/A,,NaN,2025,1,20,10\n')
    raw = cam.read_export_csv(spark, folder)
    clean = cam.clean_camera_counts(raw, NOW).orderBy("line_no").collect()
    assert [r.atd_device_id for r in clean] == [0, 6653, 9421]
    assert [r.year for r in clean] == [2025, 2025, 2025]
    assert [r.intersection_name for r in clean] == ["X ST", "Y ST", "UNKNOWN"]
    assert clean[2].volume is None and clean[0].volume == "12"
    assert clean[2].read_date == dt.datetime(2025, 3, 3)


def test_first_records_by_cutoff_equals_a_plain_top_n(spark):
    from tessera.sources import camera_export as cam

    # Made-up positions with gaps, spread over many partitions.
    rows = spark.range(0, 200_000, 1, 16).select((F.col("id") * 3 + (F.col("id") % 7)).alias("line_no"))
    got = [r.line_no for r in cam.first_records(rows, 1000).collect()]
    want = [r.line_no for r in rows.orderBy("line_no").limit(1000).collect()]
    assert got == want


def test_detach_delete_by_predicate_and_all(spark):
    from tessera.operators import graph

    v = spark.createDataFrame([(0, "User", "a"), (1, "Group", "g"), (2, "User", None)], "id long, label string, name string")
    e = spark.createDataFrame([(1, 0, 1, "FOLLOWS"), (2, 0, 2, "LIKED"), (3, 2, 2, "LIKED")],
                              "edge_id long, src long, dst long, type string")
    kept_v, kept_e = graph.detach_delete(v, e, "Group")
    assert sorted(r.edge_id for r in kept_e.collect()) == [2, 3] and kept_v.count() == 2
    _, kept_e = graph.detach_delete(v, e, predicate=F.col("name").isNull())
    assert sorted(r.edge_id for r in kept_e.collect()) == [1]
    kept_v, kept_e = graph.detach_delete(v, e)
    assert kept_v.count() == 0 and kept_e.count() == 0


def test_file_topic_round_trip_keeps_keys_on_one_partition(spark):
    from tessera.sources.topic_sink import FileTopicSink

    sink = FileTopicSink(new_job_folder(spark, "topic-test"), partitions=3)
    rows = spark.createDataFrame([(str(k % 4) if k % 5 else None, f'{{"n": {k}}}') for k in range(40)],
                                 "key string, value string")
    sink.publish(rows, "traffic-readings", batch_id=7)
    back = sink.read(spark, "traffic-readings").collect()
    assert sorted(map(str, ((r.key, r.value) for r in back))) == sorted(
        map(str, ((r.key, r.value) for r in rows.collect())))
    by_key = {}
    for r in back:
        if r.key is not None:
            by_key.setdefault(r.key, set()).add(r.partition)
    assert all(len(p) == 1 for p in by_key.values())
    assert {r.batch_id for r in back} == {7} and {r.topic for r in back} == {"traffic-readings"}


def test_messages_are_one_json_object_as_sent(spark):
    # Messages made up for the test.
    whole = _msg()
    cases = [
        (whole.replace("{", '{"Note": "a: NaN, b", ', 1), None),
        (whole.replace("{", '{"Tags": [NaN, -Infinity], ', 1), None),
        (whole + " trailing", "invalid_json"),
        (whole + whole, "invalid_json"),
        (whole + "," + whole, "invalid_json"),
        (whole + "]", "invalid_json"),
        (whole.replace("{", '{"Hour": 1, "Hour": 2, ', 1), "invalid_json"),
    ]
    named = _msg(**{"Intersection Name": 'exit: NaN, "north"'}).replace("{", '{"Tags": NaN, ', 1)
    got = rm.decode_messages(_messages(spark, [*[text for text, _ in cases], named])).orderBy("offset").collect()
    assert [r.reason for r in got] == [*[reason for _, reason in cases], None]
    assert got[-1].intersection_name == 'exit: NaN, "north"'


def test_a_repeated_batch_is_published_once(spark):
    from tessera.sources.topic_sink import FileTopicSink

    sink = FileTopicSink(new_job_folder(spark, "topic-test"))
    rows = spark.createDataFrame([("a", "1"), (None, "2")], "key string, value string")
    for batch in (0, 1, 1, None):
        sink.publish(rows, "readings", batch)
    assert sorted(str(r.batch_id) for r in sink.read(spark, "readings").collect()) == ["0", "0", "1", "1", "None", "None"]


def test_csv_files_with_line_breaks_and_quotes_keep_their_rows_and_order(spark, tmp_path):
    header = ",".join(camera_export.EXPORT_HEADER)
    row = lambda name, day: f'r,1,,{name},NB,THRU,no,1,2025,1,{day},3,900,'
    (tmp_path / "part-0.csv").write_text("\n".join([header, row('"a, ""b""\nc"', 1), row("first", 2), ""]))
    (tmp_path / "part-1.csv").write_text("\n".join([header, row('"last\n\n"', 2)]))
    (tmp_path / "part-2.csv").write_text(header + "\n")
    rows = camera_export.read_export_csv(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.intersection_name, r.day) for r in rows] == [('a, "b"\nc', "1"), ("first", "2"), ("last\n\n", "2")]


def test_a_replayed_export_ends_with_the_batch_result(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/camera_counts.parquet")
    now = "2025-03-03 00:00:00"
    batch = traffic_batch.run_traffic_batch_job(spark, raw, new_job_folder(spark, "replay-batch"), now, now)
    root = new_job_folder(spark, "replay-test")
    for _ in range(2):  # started again, it neither publishes nor counts twice
        job = traffic_batch.run_replay_job(spark, raw, root, now, max_files_per_trigger=2)
    columns = [c for c in ms.SCHEMAS[ms.DAILY].replace(",", "").split()[::2] if c != "created_at"]
    assert rows_of_spark(job.daily().select(*columns)) == rows_of_spark(batch.store.read(ms.DAILY).select(*columns))

"""Jobs over several inputs equal plain Python, with files landing between runs; all readings are made up for the tests."""

import datetime
import random

from conftest import READINGS_DDL, replay_last
from thermoflow.plans import feeds, monitoring
from thermoflow.plans.streams import LINES_SCHEMA
from thermoflow.plans.topic_streams import RECORD_SCHEMA

NOW = datetime.datetime(2026, 3, 2, 8)
INF, NAN = float("inf"), float("nan")


def land(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def made_readings(n, seed):
    """Readings mostly in time order, some far too late; a third of them of one sensor."""
    pick = random.Random(seed)
    return [(pick.choice(["a", "a", "b", "c", ""]), 10 * k - pick.choice([0, 0, 3, 400]), pick.choice([NAN, INF, *range(20, 40)])) for k in range(n)]


def land_line(spark, folder, start, readings):
    rows = [(start + k, "f", f"{i},{t},{str(x).replace('inf', 'Infinity').replace('nan', 'NaN')}", NOW) for k, (i, t, x) in enumerate(readings)]
    land(spark, folder, "sensor_lines", [*rows, (start + len(rows), "f", "no reading", NOW)], LINES_SCHEMA)


def land_records(spark, folder, start, readings):
    rows = [("sensor", k % 2, start + k, None, f"{i},{t},{str(x).replace('inf', 'Infinity').replace('nan', 'NaN')}".encode(), NOW, 0) for k, (i, t, x) in enumerate(readings)]
    land(spark, folder, "sensor_messages", [*rows, ("sensor", 0, start + len(rows), None, None, NOW, 0)], RECORD_SCHEMA)


def test_windows_of_both_feeds(spark, tmp_path):
    lines, records = made_readings(90, 1), made_readings(60, 2)

    def plain(lines, records):
        found = {}
        for side, rows in enumerate((lines, records)):
            for i, t, x in rows:
                row = found.setdefault((i, (t // 15 + 1) * 15_000), [0, 0, NAN])
                row[side] += 1
                row[2] = x if row[2] != row[2] else min(row[2], x) if x == x else row[2]
        return {k: tuple(map(str, (a, b, float(x)))) for k, (a, b, x) in found.items()}

    def run():
        rows = feeds.all_feeds_window_min(spark, str(tmp_path), f"{tmp_path}/job", batch_bytes=1).collect()
        assert len({r[:2] for r in rows}) == len(rows)
        return {r[:2]: tuple(map(str, r[2:])) for r in rows}

    land_line(spark, tmp_path, 0, lines[:50])
    land_line(spark, tmp_path, 100, lines[50:70])
    land_records(spark, tmp_path, 0, records[:10])
    assert run() == plain(lines[:70], records[:10])
    land_records(spark, tmp_path, 100, records[10:])
    land_line(spark, tmp_path, 200, lines[70:])
    assert run() == plain(lines, records)
    replay_last(f"{tmp_path}/job")
    assert run() == plain(lines, records)


def test_window_waits_for_the_slower_feed(spark, tmp_path):
    land_line(spark, tmp_path, 0, [("a", 1, 20), ("a", 100, 21)])
    land_records(spark, tmp_path, 0, [("a", 16, 5)])
    feeds.all_feeds_window_min(spark, str(tmp_path), f"{tmp_path}/job")
    windows = spark.read.parquet(f"{tmp_path}/job/windows").where("closed").count()
    land_records(spark, tmp_path, 9, [("a", 17, 5)])
    feeds.all_feeds_window_min(spark, str(tmp_path), f"{tmp_path}/job2")
    assert (windows, [r.window_end_ms for r in spark.read.parquet(f"{tmp_path}/job2/windows").where("closed").collect()]) == (0, [15_000])


def test_record_highs(spark, tmp_path):
    history, records = [(1, "a", 1, 30.0), (2, "a", 1, NAN), (3, "b", None, 22.0), (4, None, 1, 99.0)], made_readings(120, 3)
    land(spark, tmp_path, "sensor_readings", history, READINGS_DDL)
    highs, alerts = {(p, i): h for p in (0, 1) for i, h in (("a", 30.0), ("b", 22.0))}, set()
    for k, (i, _, x) in enumerate(records):
        if abs(x) < INF:
            high = highs.get((k % 2, i))
            if high is not None and x > high:
                alerts.add((k % 2, k if k < 50 else k + 50, i, float(x), float(high)))
            highs[k % 2, i] = max(x, x if high is None else high)
    run = lambda: feeds.live_record_highs(spark, str(tmp_path), f"{tmp_path}/job", batch_bytes=1).collect()
    land_records(spark, tmp_path, 0, records[:50])
    run()
    land(spark, tmp_path, "sensor_readings", [(9, "a", 1, 1000.0)], READINGS_DDL)  # history that lands later doesn't count
    land_records(spark, tmp_path, 100, records[50:])
    found = run()
    assert len(found) == len(alerts) and set(map(tuple, found)) == alerts
    replay_last(f"{tmp_path}/job")
    assert set(map(tuple, run())) == alerts


def test_minute_series(spark, tmp_path):
    rows = [(1, "a", 5, 10.0), (2, "a", 59, 20.0), (3, "a", 185, 30.0), (4, "a", 780, 1.0), (5, "a", 1381, 2.0), (6, "a", 70, NAN),
            (7, None, 5, 1.0), (8, "b", -1, 4.0), (9, "b", None, 4.0), (10, "b", -(1 << 63), 5.0), (11, "a", 5, 10.0)]
    land(spark, tmp_path, "sensor_readings", rows, READINGS_DDL)
    found = sorted(map(tuple, monitoring.sensor_minute_series(spark, str(tmp_path)).collect()))
    assert found == [("a", 0, 3, 40 / 3), ("a", 60, 0, 40 / 3), ("a", 120, 0, 40 / 3), ("a", 180, 1, 30.0),
                     *[("a", m, 0, 30.0) for m in range(240, 780, 60)], ("a", 780, 1, 1.0), *[("a", m, 0, 1.0) for m in range(840, 1380, 60)],
                     ("a", 1380, 1, 2.0), ("b", -(1 << 63), 1, 5.0), ("b", -60, 1, 4.0)]

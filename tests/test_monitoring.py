"""Monitoring jobs against plain-Python models of the same tables."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq

import brute
from thermoflow.plans import monitoring


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _same(df, expected):
    def plain(row):
        return tuple("NaN" if v != v else v for v in row)

    assert Counter(plain(r) for r in df.collect()) == Counter(plain(r) for r in expected)


def test_deduplicated_readings(spark, small_dir):
    copies = defaultdict(list)
    for r in _rows(small_dir, "sensor_lines"):
        reason, *reading = brute.parse_line(r["line"])
        if reason is None:
            copies[tuple("NaN" if v != v else v for v in reading)].append(r["seq"])
    _same(monitoring.deduplicated_readings(spark, small_dir), [(min(s), *k, len(s)) for k, s in copies.items()])


def test_sensor_silences(spark, small_dir):
    times = defaultdict(set)
    for r in _rows(small_dir, "sensor_readings"):
        if r["id"] is not None and r["timestamp"] is not None:
            times[r["id"]].add(r["timestamp"])
    end = max(max(t) for t in times.values())
    expected = []
    for key, found in times.items():
        found = sorted(found)
        expected += [(key, a, b, b - a) for a, b in zip(found, found[1:]) if b - a > 60]
        expected += [(key, found[-1], None, end - found[-1])] if end - found[-1] > 60 else []
    assert expected
    _same(monitoring.sensor_silences(spark, small_dir, gap=60), expected)


def test_sql_table_reconciliation(spark, small_dir):
    latest, stored = {}, defaultdict(list)
    for r in sorted(_rows(small_dir, "sensor_readings"), key=lambda r: r["seq"]):
        if r["id"] is not None and r["temperature"] is not None and abs(r["temperature"]) < float("inf"):
            latest[r["id"]] = r["temperature"]
    for r in _rows(small_dir, "sensor_tmp"):
        stored[r["id"]].append(r["temp"])
    expected = []
    for key in latest.keys() | stored.keys():
        status = ("missing" if key not in stored else "no_reading" if key not in latest
                  else "current" if all(t == latest[key] for t in stored[key]) else "stale")
        expected.append((key, len(stored.get(key, [])), latest.get(key), status))
    _same(monitoring.sql_table_reconciliation(spark, small_dir), expected)


def test_late_window_corrections(spark, small_dir):
    rows = [(r["seq"], r["id"], r["timestamp"], r["temperature"]) for r in _rows(small_dir, "sensor_readings")
            if None not in (r["id"], r["timestamp"], r["temperature"])]
    classes = brute.classify(rows)
    windows = defaultdict(lambda: ([], []))
    for seq, key, ts, t in rows:
        windows[key, classes[seq][0]][classes[seq][2] == "too_late"].append(((t != t, 0.0 if t != t else t, seq), (seq, ts, t)))
    expected = []
    for (key, end), (accepted, late) in windows.items():
        if late and (not accepted or min(late)[0] < min(accepted)[0]):
            expected.append((key, end, min(accepted)[1][2] if accepted else None, *min(late)[1]))
    assert expected
    _same(monitoring.late_window_corrections(spark, small_dir), expected)


def test_topic_partition_lag_report(spark, small_dir):
    seen, report = set(), defaultdict(lambda: [0, 0, 0])
    for r in sorted(_rows(small_dir, "sensor_messages"), key=lambda r: (r["partition"], r["offset"])):
        content = (r["topic"], r["partition"], r["key"], r["value"])
        minute = int(r["timestamp"].timestamp()) // 60 * 60_000
        counts = report[r["topic"], r["partition"], minute]
        counts[0] += 1
        counts[1] += bool(r["value"]) and content in seen
        counts[2] += r["value"] is None
        seen.add(content)
    _same(monitoring.topic_partition_lag_report(spark, small_dir), [(*k, *v) for k, v in report.items()])

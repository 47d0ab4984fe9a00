import pyarrow.parquet as pq
import pytest

import brute
from thermoflow.operators import lateness

BASE = 1547718000
# A made-up arrival sequence with late and too-late rows (times in seconds after BASE).
TRACE = [(1, "a", 199, 35.8), (2, "a", 211, 34.0), (3, "a", 209, 32.8), (4, "b", 212, 20.0), (5, "a", 205, 31.0),
         (6, "a", 206, 31.0), (7, "b", 271, 21.0), (8, "c", 200, 5.0), (9, "b", 272, 22.0), (10, "a", 203, 10.0),
         (11, "a", 204, 9.0), (12, "a", 215, 33.0)]


@pytest.fixture()
def trace(spark):
    return spark.createDataFrame([(s, k, BASE + t, v) for s, k, t, v in TRACE],
                                 "seq long, id string, timestamp long, temperature double")


def test_classes_of_trace(trace):
    got = {r.seq: r["class"] for r in lateness.classify(trace).collect()}
    assert [got[i] for i in range(1, 13)] == [
        "on_time", "on_time", "on_time", "on_time", "late_accepted", "late_accepted", "on_time",
        "late_accepted", "on_time", "too_late", "too_late", "late_accepted"]


def test_firings_of_trace(trace):
    got = sorted(((r.id, (r.window_end_ms // 1000) - BASE, r.fire_seq, r.late, r.temperature)
                  for r in lateness.firings(trace).collect()), key=lambda x: (x[2] is None, x[2] or 0, x[0]))
    assert got == [
        ("a", 210, 4, False, 32.8), ("a", 210, 5, True, 31.0), ("a", 210, 6, True, 31.0),
        ("a", 225, 7, False, 34.0), ("b", 225, 7, False, 20.0), ("c", 210, 8, True, 5.0),
        ("a", 225, 12, True, 33.0), ("b", 285, None, False, 21.0)]
    tie = [r for r in lateness.firings(trace).collect() if r.fire_seq == 6][0]
    assert tie.seq == 5


@pytest.mark.parametrize("rows_per_bucket", [4_000_000, 2_000])
def test_lateness_matches_row_model(spark, odd_dir, rows_per_bucket):
    table = pq.read_table(f"{odd_dir}/sensor_readings.parquet").to_pylist()
    comp = [(r["seq"], r["id"], r["timestamp"], r["temperature"]) for r in table
            if r["id"] is not None and r["timestamp"] is not None and r["temperature"] is not None]
    df = spark.createDataFrame(comp, "seq long, id string, timestamp long, temperature double")
    exp = brute.classify(comp)
    got = {r.seq: (r.window_end_ms, r.watermark_ms, r["class"])
           for r in lateness.classify(df, rows_per_bucket=rows_per_bucket).collect()}
    assert got == exp
    exp_f = {(f[0], f[1], f[2]): f[3:] for f in brute.firings(comp)}
    got_f = {(r.id, r.window_end_ms, r.fire_seq): (r.late, r.seq, r.timestamp, r.temperature)
             for r in lateness.firings(df, rows_per_bucket=rows_per_bucket).collect()}
    assert set(got_f) == set(exp_f)
    for k, v in exp_f.items():
        g = got_f[k]
        assert g[:3] == v[:3] and (g[3] == v[3] or (g[3] != g[3] and v[3] != v[3]))

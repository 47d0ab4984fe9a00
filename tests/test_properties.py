"""Property tests: random readings with ties, NaN and disorder agree with the row-at-a-time model,
whatever the input partitioning and bucket size."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from thermoflow.operators import lateness, rolling

BASE = 1_700_000_000
SCHEMA = "seq long, id string, timestamp long, temperature double"

# Made-up readings: few keys, few distinct temperatures (ties), NaN, and times that jump back and forth.
readings = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=400),
              st.sampled_from([1.0, 2.5, 2.5, 30.0, 31.0, float("nan")])),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(data):
    return [(i * 3 + 1, k, BASE + t, v) for i, (k, t, v) in enumerate(data)]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if isinstance(a, (tuple, list)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@SETTINGS
@given(data=readings, parts=st.integers(min_value=1, max_value=4), bucket=st.sampled_from([7, 1_000_000]))
def test_rolling_properties(spark, data, parts, bucket):
    rows = _rows(data)
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    for mode, fn, cols in [("max", rolling.rolling_max, ["id", "timestamp", "temperature"]),
                           ("max_by", rolling.rolling_max_by, ["id", "max_seq", "timestamp", "temperature"])]:
        exp = brute.rolling(rows, mode)
        got = {r["seq"]: tuple(r[c] for c in cols) for r in fn(df, rows_per_bucket=bucket).collect()}
        assert set(got) == set(exp)
        assert all(_same(exp[k], got[k]) for k in exp)


@SETTINGS
@given(data=readings, parts=st.integers(min_value=1, max_value=4), bucket=st.sampled_from([5, 1_000_000]))
def test_lateness_properties(spark, data, parts, bucket):
    rows = _rows(data)
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    exp = brute.classify(rows, 15_000, 2_000, 60_000)
    got = {r.seq: (r.window_end_ms, r.watermark_ms, r["class"])
           for r in lateness.classify(df, rows_per_bucket=bucket).collect()}
    assert got == exp
    exp_f = {(f[0], f[1], f[2]): f[3:] for f in brute.firings(rows)}
    got_f = {(r.id, r.window_end_ms, r.fire_seq): (r.late, r.seq, r.timestamp, r.temperature)
             for r in lateness.firings(df, rows_per_bucket=bucket).collect()}
    assert set(got_f) == set(exp_f)
    assert all(_same(exp_f[k], got_f[k]) for k in exp_f)

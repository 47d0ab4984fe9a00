import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from thermoflow.operators import rolling


def _by_seq(df, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_three_running_maxima_on_sample(sample):
    mx = _by_seq(rolling.rolling_max(sample), ["timestamp", "temperature"])
    mb = _by_seq(rolling.rolling_max_by(sample), ["max_seq", "timestamp", "temperature"])
    rd = _by_seq(rolling.rolling_reduce_max(sample), ["timestamp", "temperature"])
    # Row 6 tells the three apart: first timestamp, record of the max, own timestamp.
    assert mx[6] == (1547718199, 36.3)
    assert mb[6] == (5, 1547718207, 36.3)
    assert rd[6] == (1547718209, 36.3)
    assert mx[7] == (1547718199, 37.1) and mb[7] == (7, 1547718212, 37.1)
    assert mx[2] == (1547718201, 15.4)


def test_keyed_count_and_count_window(spark, sample):
    counts = _by_seq(rolling.keyed_running_count(sample), ["count"])
    assert [counts[i][0] for i in range(1, 8)] == [1, 1, 1, 1, 2, 3, 4]
    avg = _by_seq(rolling.count_window_average(sample), ["avg_temperature"])
    assert set(avg) == {5, 7}
    assert avg[5][0] == pytest.approx(36.05) and avg[7][0] == pytest.approx(35.5)
    rows = [(i, "k", i) for i in range(1, 14)]
    one = spark.createDataFrame([(s, k, float(v)) for s, k, v in rows], "seq long, id string, temperature double")
    got = [r.avg_temperature for r in rolling.count_window_average(one).orderBy("seq").collect()]
    assert got == [1.5, 2.5, 3.5, 4.5, 5.5, 7.5]


def test_max_by_ties_and_nan(spark):
    # Made-up readings: equal maxima (earliest wins) and a NaN that dominates.
    rows = [(1, "a", 10, 5.0), (2, "a", 11, 5.0), (3, "a", 12, 4.0), (4, "b", 1, float("nan")), (5, "b", 2, 9.0)]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    mb = _by_seq(rolling.rolling_max_by(df), ["max_seq", "temperature"])
    assert mb[2] == (1, 5.0) and mb[3] == (1, 5.0)
    assert mb[5][0] == 4 and math.isnan(mb[5][1])


@pytest.mark.parametrize("rows_per_bucket", [4_000_000, 1_500])
def test_rolling_matches_brute_force(spark, odd_dir, rows_per_bucket):
    table = pq.read_table(f"{odd_dir}/sensor_readings.parquet").to_pylist()
    comp = [(r["seq"], r["id"], r["timestamp"], r["temperature"]) for r in table
            if r["id"] is not None and r["timestamp"] is not None and r["temperature"] is not None]
    df = spark.createDataFrame(comp, "seq long, id string, timestamp long, temperature double")

    def same(a, b):
        return all((isinstance(x, float) and math.isnan(x) and math.isnan(y)) or x == y for x, y in zip(a, b))

    for mode, fn, cols in [("max", rolling.rolling_max, ["id", "timestamp", "temperature"]),
                           ("reduce", rolling.rolling_reduce_max, ["id", "timestamp", "temperature"]),
                           ("max_by", rolling.rolling_max_by, ["id", "max_seq", "timestamp", "temperature"])]:
        exp = brute.rolling(comp, mode)
        got = _by_seq(fn(df, rows_per_bucket=rows_per_bucket), cols)
        assert len(got) == len(exp)
        assert all(same(exp[k], got[k]) for k in exp), mode
    nn = [(s, k, t) for s, k, _, t in comp]
    exp = brute.last_n(nn, 10)
    got = {r.seq: list(r.history) for r in
           rolling.last_n_values(df.select("seq", "id", "temperature"), 10, rows_per_bucket=rows_per_bucket).collect()}
    assert len(got) == len(exp)
    assert all(same(exp[k], got[k]) for k in exp)
    exp = brute.count_window_avg(nn)
    got = {r.seq: (r.id, r.avg_temperature) for r in
           rolling.count_window_average(df, rows_per_bucket=rows_per_bucket).collect()}
    assert set(got) == set(exp)
    assert all(same(exp[k], got[k]) for k in exp)
    exp = brute.running_count([(s, k) for s, k, _, _ in comp])
    got = _by_seq(rolling.keyed_running_count(df, rows_per_bucket=rows_per_bucket), ["count"])
    assert {k: v[0] for k, v in got.items()} == exp


def test_global_count_is_distributed_and_exact(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7).alias("seq"))
    got = rolling.global_running_count(df, rows_per_bucket=300).orderBy("seq").collect()
    assert [r["count"] for r in got] == list(range(1, 5001))


def test_global_prefix_over_several_spans_of_buckets(spark, monkeypatch):
    from thermoflow.operators import prefix

    monkeypatch.setattr(prefix, "BUCKETS_PER_SPAN", 7)
    df = spark.range(0, 3000).select((F.col("id") * 5 - 4000).alias("seq"), F.pmod(F.col("id") * 37, F.lit(1009)).alias("v"))
    got = prefix.running(df, [], ["seq"], [prefix.count("n"), prefix.max_of("top", F.col("v")), prefix.first_of("first", F.col("v"))],
                         rows_per_bucket=50).orderBy("seq").collect()
    top = 0
    for i, r in enumerate(got):
        top = max(top, i * 37 % 1009)
        assert (r["n"], r["top"], r["first"]) == (i + 1, top, 0)


def test_buckets_stay_balanced_when_arrivals_cluster(spark):
    from thermoflow.operators import prefix

    # A third of the rows arrive in a narrow burst of arrival numbers.
    spread = spark.range(0, 10_000).select((F.col("id") * 1000).alias("seq"))
    burst = spark.range(0, 5_000).select((F.lit(20_000_000) + F.col("id")).alias("seq"))
    df = spread.unionByName(burst).withColumn("id", F.lit("hot"))
    sizes = [r["count"] for r in prefix.with_bucket(df, "seq", 1_000).groupBy("_bucket").count().collect()]
    assert max(sizes) <= 1_000 and sum(sizes) == 15_000
    got = rolling.keyed_running_count(df, rows_per_bucket=1_000).orderBy("seq").collect()
    assert [r["count"] for r in got] == list(range(1, 15_001))

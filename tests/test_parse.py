import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import brute
from thermoflow.functions import parse
from thermoflow.functions.text import number_text, record_text, split_dropping_trailing


def _parse(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "seq long, line string")
    return {r.seq: (r.reason, r.id, r.timestamp, r.temperature) for r in parse.with_parsed(df).collect()}


def test_edge_lines(spark):
    # Hand-made lines covering each rule of the parser.
    lines = ["a,1,2.0,extra", "a,1", "a,1.5,2.0", "", "a,1,", " a ,+7, -3.5e1\r", "x,1,NaN", "x,1,-Infinity",
             "x,99999999999999999999,1", "x,1,22.5C", "x,1,N/A", "x, 1,2", ",1,2", "a;1;2", "x,1,5.", "x,1,.5,,,"]
    got = _parse(spark, lines)
    assert got[0] == (None, "a", 1, 2.0)
    assert got[1][0] == "too_few_fields"
    assert got[2][0] == "bad_timestamp"
    assert got[3][0] == "too_few_fields"
    assert got[4][0] == "too_few_fields"
    assert got[5] == (None, " a ", 7, -35.0)
    assert got[6][0] is None and math.isnan(got[6][3])
    assert got[7] == (None, "x", 1, float("-inf"))
    assert got[8][0] == "bad_timestamp"
    assert got[9][0] == "bad_temperature"
    assert got[10][0] == "bad_temperature"
    assert got[11][0] == "bad_timestamp"
    assert got[12] == (None, "", 1, 2.0)
    assert got[13][0] == "too_few_fields"
    assert got[14] == (None, "x", 1, 5.0)
    assert got[15] == (None, "x", 1, 0.5)


def test_parse_matches_brute_force_on_odd_lines(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/sensor_lines.parquet", columns=["seq", "line"]).to_pylist()
    df = spark.read.parquet(f"{odd_dir}/sensor_lines.parquet").select("seq", "line")
    got = {r.seq: (r.reason, r.id, r.timestamp, r.temperature) for r in parse.with_parsed(df).collect()}
    for r in rows:
        exp = brute.parse_line(r["line"])
        g = got[r["seq"]]
        assert g[:3] == exp[:3], r
        if exp[0] is None:
            assert (math.isnan(g[3]) and math.isnan(exp[3])) or g[3] == exp[3]
    good = parse.good_readings(df).count()
    assert good == sum(1 for r in rows if brute.parse_line(r["line"])[0] is None)


def test_split_like_java(spark):
    vals = ["a  b ", " a", "", "  ", "a,,b,,", ",,,"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.s for r in df.select(split_dropping_trailing(F.col("v"), " ").alias("s")).collect()]
    assert got[:4] == [["a", "", "b"], ["", "a"], [""], []]
    got = [r.s for r in df.select(split_dropping_trailing(F.col("v"), ",").alias("s")).collect()]
    assert got[4:] == [["a", "", "b"], []]


def test_number_text_is_java_form(spark, odd_dir):
    fixed = [30.0, 22.52, 1e7, 1e-4, 0.001, 9999999.0, 12345678.9, float("nan"), float("inf"), -float("inf"), -0.0,
             100.0, 33.8]
    df = spark.createDataFrame([(x,) for x in fixed], "x double")
    got = [r.s for r in df.select(number_text(F.col("x")).alias("s")).collect()]
    assert got == [brute.java_double(x) for x in fixed]
    temps = [r.temperature for r in spark.read.parquet(f"{odd_dir}/sensor_readings.parquet")
             .where("temperature is not null").select("temperature").collect()]
    df = spark.createDataFrame([(x,) for x in temps], "x double")
    for r in df.select("x", number_text(F.col("x")).alias("s")).collect():
        assert r.s == brute.java_double(r.x)


def test_record_text(sample):
    first = sample.orderBy("seq").select(record_text(F.col("id"), F.col("timestamp"), F.col("temperature"))).first()[0]
    assert first == "SensorReading{id='sensor_1', timestamp=1547718199, temperature=35.8}"

import json
import os
import sqlite3
import tempfile

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from thermoflow.operators import rolling, udf
from thermoflow.sinks import keyvalue, sqltable
from thermoflow.plans import custom


def test_latest_fields_and_hash_writer(spark, sample):
    class FileHash:
        """A made-up key-value client for tests: one JSON file per hash field write."""

        def __init__(self, folder):
            self.folder = folder

        def hset(self, name, mapping):
            for k, v in mapping.items():
                with open(os.path.join(self.folder, f"{name}.{k}.json"), "w") as fh:
                    json.dump([k, v], fh)

    fields = {r.field: r.value for r in keyvalue.latest_fields(sample).collect()}
    assert fields == {"sensor_1": "37.1", "sensor_6": "15.4", "sensor_7": "6.7", "sensor_10": "38.1"}
    folder = tempfile.mkdtemp(prefix="hash-test-")
    keyvalue.write_hash(keyvalue.latest_fields(sample), lambda: FileHash(folder))
    keyvalue.write_hash(keyvalue.latest_fields(sample), lambda: FileHash(folder))
    stored = dict(json.load(open(os.path.join(folder, f))) for f in os.listdir(folder))
    assert stored == fields


def test_upsert_payload_and_sql_writer(spark, sample):
    current = spark.createDataFrame([("sensor_1", 1.0), ("sensor_1", 2.0), ("old", None)], "id string, temp double")
    winners = sqltable.latest_finite(sample)
    table = sorted((r.id, r.temp) for r in sqltable.upserted(current, winners).collect())
    assert table == [("old", None), ("sensor_1", 37.1), ("sensor_1", 37.1), ("sensor_10", 38.1),
                     ("sensor_6", 15.4), ("sensor_7", 6.7)]
    db = os.path.join(tempfile.mkdtemp(prefix="sql-test-"), "store.db")
    with sqlite3.connect(db) as conn:
        conn.execute("CREATE TABLE sensor_tmp (id TEXT, temp REAL)")
        conn.executemany("INSERT INTO sensor_tmp VALUES (?, ?)", [("sensor_1", 1.0), ("sensor_1", 2.0), ("old", None)])
    for _ in range(2):
        sqltable.upsert_partitions(winners.coalesce(1), lambda: sqlite3.connect(db))
    with sqlite3.connect(db) as conn:
        rows = sorted(conn.execute("SELECT id, temp FROM sensor_tmp").fetchall(), key=str)
    assert rows == sorted(table, key=str)


def test_user_functions_equal_native_twins(spark, small_dir):
    from thermoflow.plans import readings, words as word_plans
    fold = custom.udf_ordered_fold(spark, small_dir)
    native = readings.rolling_reduce_max_temp(spark, small_dir)
    assert fold.exceptAll(native).count() == 0 and native.exceptAll(fold).count() == 0
    flat = custom.udtf_flatmap(spark, small_dir)
    toks = word_plans.words_with_position(spark, small_dir)
    assert flat.exceptAll(toks).count() == 0 and toks.exceptAll(flat).count() == 0
    acc = {(r.id, r.window_end_ms): r.avg_temperature for r in custom.udaf_accumulator(spark, small_dir).collect()}
    nat = {(r.id, r.window_end_ms): r.avg_temperature for r in readings.sensor_window_summary(spark, small_dir)
           .where("min_temperature is not null").collect()}
    assert set(nat) <= set(acc)
    assert all(abs(acc[k] - v) < 1e-9 for k, v in nat.items())
    counts = {(r.id, r.window_end_ms): r["count"] for r in custom.udf_window_function(spark, small_dir).collect()}
    hl = {(r.id, r.window_end_ms): r.high_count + r.low_count
          for r in readings.high_low_counts_per_window(spark, small_dir).collect()}
    assert counts == hl


def test_ordered_fold_in_chunks(spark, sample):
    def keep_max(acc, row):
        return {"temperature": max(acc["temperature"], row["temperature"]), "timestamp": row["timestamp"]}
    got = udf.ordered_fold(sample, "id", "seq", keep_max, ["timestamp", "temperature"],
                           "seq long, id string, timestamp long, temperature double", rows_per_bucket=2)
    native = rolling.rolling_reduce_max(sample)
    assert got.exceptAll(native).count() == 0 and native.exceptAll(got).count() == 0


@pytest.mark.parametrize("rows_per_bucket", [3, 1_000_000])
def test_ordered_fold_refuses_a_reduce_that_is_not_associative(spark, rows_per_bucket):
    def smooth(acc, row):
        return {"v": 0.5 * acc["v"] + 0.5 * row["v"]}

    df = spark.createDataFrame([(i, "a", float(i)) for i in range(8)], "seq long, id string, v double")
    with pytest.raises(PythonException, match="not associative"):
        udf.ordered_fold(df, "id", "seq", smooth, ["v"], "seq long, id string, v double", rows_per_bucket).collect()


def test_accumulators_are_handed_on_when_a_task_has_many_keys(spark):
    df = spark.range(0, 1000, 1, 2).select((F.col("id") % 50).alias("k"), F.col("id").cast("double").alias("temperature"))
    got = udf.aggregate_with(df, ["k"], custom.MeanAccumulator(), ["temperature"], "mean", "double", accumulators=7)
    assert {r.k: r["mean"] for r in got.collect()} == {k: k + 475.0 for k in range(50)}


def test_partition_views(spark, small_dir):
    df = custom.shuffle_and_key_partitioning(spark, small_dir, n=3)
    assert df.where("partition_index < 0 or partition_index >= 3").count() == 0
    keyed = df.where("branch = 'keyBy'").groupBy("value").agg(F.countDistinct("partition_index").alias("n"))
    assert keyed.where("n > 1").count() == 0
    for b in ["input", "shuffle", "keyBy"]:
        part = df.where(F.col("branch") == b)
        assert part.count() == part.select("seq").distinct().count()
    tagged = custom.rich_map_partition_index(spark, small_dir, n=4)
    assert tagged.where("task_index < 0 or task_index >= 4").count() == 0


def test_custom_writer_round_trip(spark, small_dir):
    back = custom.custom_sink_writer(spark, small_dir).drop("task")
    src = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").select("seq", "id", "timestamp", "temperature")
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0


def test_text_sources_and_sinks(spark, sample):
    from thermoflow.functions.text import record_text
    from thermoflow.sinks.text import write_labelled
    from thermoflow.sources.text import from_collection, read_lines

    folder = tempfile.mkdtemp(prefix="text-test-")
    rendered = sample.select(record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("text"))
    write_labelled(rendered.coalesce(1), f"{folder}/out", label="data")
    back = read_lines(spark, f"{folder}/out")
    texts = sorted(r.value for r in back.collect())
    assert len(texts) == 7 and texts[0].startswith("data> SensorReading{id='sensor_1'")
    assert sorted(r.line_no for r in back.collect()) == list(range(1, 8))
    with open(f"{folder}/two.txt", "w") as fh:
        fh.write("a,1,2.0\n\nb,2,3.0\n")
    lines = sorted((r.line_no, r.value) for r in read_lines(spark, f"{folder}/two.txt").collect())
    assert lines == [(1, "a,1,2.0"), (2, ""), (3, "b,2,3.0")]
    rows = from_collection(spark, [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4)]).collect()
    assert [(r.position, r.id) for r in rows] == [(0, "sensor_1"), (1, "sensor_6")]

"""Jobs that feed topics and stores lose nothing and repeat nothing over stops, new input and replayed micro-batches."""

import sqlite3

import pytest
from pyspark.sql import functions as F

from conftest import replay_last
from thermoflow.plans import readings, streams, topic_streams, topics
from thermoflow.streaming import clock_windows, continued

ORDER = {"sensor_messages": "timestamp", "sensor_lines": "seq", "sensor_readings": "seq"}


def land(spark, source, target, table, part):
    """One third of a stored table, by arrival, as a new file of the table in ``target``."""
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    order = F.col(ORDER[table]).cast("double")
    low, high = rows.select(order.alias("at")).approxQuantile("at", [1 / 3, 2 / 3], 0.001)
    third = F.when(order <= low, 0).when(order <= high, 1).otherwise(2)
    rows.where(third == part).coalesce(1).write.mode("append").parquet(f"{target}/{table}.parquet")


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0


@pytest.mark.parametrize("name", ["topic_to_topic_etl", "high_temperature_alert_topic"])
def test_messages_are_published_once(spark, odd_dir, tmp_path, name):
    tables, folder, sent = str(tmp_path / "tables"), str(tmp_path / "job"), []
    job = getattr(topic_streams, name)
    for part in range(3):
        land(spark, odd_dir, tables, "sensor_messages", part)
        job(spark, tables, folder=folder, publish=lambda messages: sent.extend(r.value for r in messages.collect()))
    replay_last(folder)
    got = job(spark, tables, folder=folder, publish=lambda messages: sent.extend(r.value for r in messages.collect()))
    expected = getattr(topics, name)(spark, odd_dir)
    assert same(got, expected)
    assert sorted(sent) == sorted(r.value for r in expected.collect())


@pytest.mark.parametrize("name", ["topic_source_print", "topic_ingest_to_table", "topic_processing_window_count"])
def test_topic_jobs_go_on_from_their_offsets(spark, odd_dir, tmp_path, name):
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    for part in range(3):
        land(spark, odd_dir, tables, "sensor_messages", part)
        got = getattr(topic_streams, name)(spark, tables, folder=folder)
    assert same(got, getattr(topics, name)(spark, odd_dir))


def test_hash_is_written_from_the_stream(spark, odd_dir, tmp_path):
    tables, folder, db = str(tmp_path / "tables"), str(tmp_path / "job"), str(tmp_path / "store.db")
    with sqlite3.connect(db) as store:
        store.execute("CREATE TABLE hashes (name TEXT, field TEXT, value TEXT, PRIMARY KEY (name, field))")

    class Client:
        """Made-up key-value client that keeps its hashes in a file."""

        def hset(self, name, mapping):
            with sqlite3.connect(db, timeout=60) as store:
                store.executemany("INSERT OR REPLACE INTO hashes VALUES (?, ?, ?)", [(name, f, v) for f, v in mapping.items()])

    for part in (1, 0, 2):  # older records that land later must not win
        land(spark, odd_dir, tables, "sensor_messages", part)
        topic_streams.topic_latest_temperature(spark, tables, folder=folder, connect=Client)
    replay_last(folder)
    topic_streams.topic_latest_temperature(spark, tables, folder=folder, connect=Client)
    with sqlite3.connect(db) as store:
        held = store.execute("SELECT name, field, value FROM hashes").fetchall()
    expected = topics.topic_latest_temperature(spark, odd_dir).collect()
    assert sorted(held) == sorted(("sensor_temp", r.field, r.value) for r in expected)


def test_sql_table_is_merged_from_the_stream(spark, odd_dir, tmp_path):
    tables, folder, db = str(tmp_path / "tables"), str(tmp_path / "job"), str(tmp_path / "store.db")
    spark.read.parquet(f"{odd_dir}/sensor_tmp.parquet").write.parquet(f"{tables}/sensor_tmp.parquet")
    with sqlite3.connect(db) as store:
        store.execute("CREATE TABLE sensor_tmp (id TEXT, temp REAL)")
        store.executemany("INSERT INTO sensor_tmp VALUES (?, ?)", [tuple(r) for r in spark.read.parquet(f"{odd_dir}/sensor_tmp.parquet").collect()])
    for part in range(3):
        land(spark, odd_dir, tables, "sensor_readings", part)
        streams.stream_sql_upsert_latest(spark, tables, folder, connect=lambda: sqlite3.connect(db, timeout=60))
    replay_last(folder)
    got = streams.stream_sql_upsert_latest(spark, tables, folder, connect=lambda: sqlite3.connect(db, timeout=60))
    with sqlite3.connect(db) as store:
        held = store.execute("SELECT id, temp FROM sensor_tmp").fetchall()
    order = lambda r: (r[0], r[1] is None, r[1] or 0)
    assert sorted(held, key=order) == sorted(map(tuple, got.collect()), key=order)
    assert same(got, streams.stream_sql_upsert_latest(spark, odd_dir))


def test_windows_are_written_when_they_close(spark, odd_dir, tmp_path):
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    for part in range(3):
        land(spark, odd_dir, tables, "sensor_lines", part)
        got = streams.processing_time_window_count(spark, tables, folder)
        clock = spark.read.parquet(f"{tables}/sensor_lines.parquet").agg(F.unix_millis(F.max("arrived_at"))).first()[0]
        closed = spark.read.parquet(f"{folder}/windows").where("closed")
        assert 0 < closed.count() and closed.agg(F.max("window_end_ms")).first()[0] <= clock
    assert same(got, readings.arrival_window_count(spark, odd_dir))
    assert spark.read.parquet(f"{folder}/windows/epoch=2").where("NOT closed").agg(F.min("window_end_ms")).first()[0] > clock
    replay_last(folder)
    assert same(streams.processing_time_window_count(spark, tables, folder), readings.arrival_window_count(spark, odd_dir))
    assert clock_windows.still_open(spark, folder, 3).count() == 0  # the end of the input has closed them all


def test_larger_micro_batches_have_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(continued, "TASK_BYTES", 1024**2)
    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(advisory)
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    rows = spark.range(400_000).select(F.col("id").alias("seq"), F.md5(F.col("id").cast("string")).alias("id"),
                                       F.lit(0).cast("bigint").alias("timestamp"), F.lit(1.0).alias("temperature"))
    rows.write.parquet(f"{tables}/sensor_readings.parquet")
    assert streams.resumable_keyed_count(spark, tables, folder=folder).where("count = 1").count() == 400_000
    tasks = list((tmp_path / "job" / "out" / "epoch=0").glob("part-*.parquet"))
    assert len(tasks) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spark.conf.get(advisory) == before

"""Streams over tables that land in several files equal the batch jobs, also when a job stops and goes on."""

import pytest
from pyspark.sql import functions as F

from thermoflow.operators import lateness, rolling
from thermoflow.plans import lines, readings, streams, words
from thermoflow.plans.lines import good_lines
from thermoflow.streaming import continued, late_windows
from thermoflow.streaming.replay import replay_stream
from thermoflow.streaming.runs import run_job, table_stream

ORDER = {"sensor_lines": "seq", "sensor_readings": "seq", "text_lines": "line_id"}
PARTS = 3


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(spark, source, target, table, part):
    """One third of a stored table, by arrival, as a new file of the table in ``target``."""
    rows = spark.read.parquet(f"{source}/{table}.parquet")
    cuts = rows.approxQuantile(ORDER[table], [i / PARTS for i in range(1, PARTS)], 0.01)
    low, high = ([float("-inf")] + cuts)[part], (cuts + [float("inf")])[part]
    order = F.col(ORDER[table])
    rows.where((order > low) & (order <= high)).coalesce(1).write.mode("append").parquet(f"{target}/{table}.parquet")


@pytest.fixture(scope="module")
def landed(spark, small_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("landed"))
    for table in ORDER:
        for part in range(PARTS):
            _land(spark, small_dir, target, table, part)
    return target


CASES = {
    "stream_rolling_max": readings.rolling_max,
    "stream_rolling_max_by_record": readings.rolling_max_by_record,
    "stream_rolling_reduce": readings.rolling_reduce_max_temp,
    "stream_keyed_last_n": readings.keyed_last_n_values,
    "resumable_keyed_count": readings.keyed_running_count,
    "keyed_state_running_count": lambda s, d: rolling.keyed_running_count(good_lines(s, d).select("seq", "id")),
    "operator_state_running_count": lambda s, d: rolling.global_running_count(good_lines(s, d).select("seq")),
    "count_window_average": lambda s, d: rolling.count_window_average(good_lines(s, d).select("seq", "id", "temperature")),
    "stream_word_count": words.running_word_count,
    "stream_word_count_totals": words.file_word_count,
    "event_time_window_min_late": lambda s, d: lateness.firings(good_lines(s, d)),
    "processing_time_window_count": readings.arrival_window_count,
    "landing_folder_incremental_ingest": lines.bulk_ingest_sensor_lines,
}


@pytest.mark.parametrize("name", CASES)
def test_micro_batches_equal_one_batch(spark, small_dir, landed, name):
    # A limit of one byte makes each file a micro-batch of its own.
    assert _same(getattr(streams, name)(spark, landed, batch_bytes=1), CASES[name](spark, small_dir))


@pytest.mark.parametrize("name", ["resumable_keyed_count", "stream_rolling_reduce"])
def test_a_stopped_job_goes_on_with_what_landed_since(spark, small_dir, tmp_path, name):
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    seen = 0
    for part in range(PARTS):
        _land(spark, small_dir, tables, "sensor_readings", part)
        got = getattr(streams, name)(spark, tables, folder)
        assert got.count() > seen
        seen = got.count()
    assert _same(got, CASES[name](spark, small_dir))


def test_stream_takes_a_reduce_function_of_the_user(spark, small_dir, landed):
    def latest_minimum(acc, row):
        return {"timestamp": row["timestamp"], "temperature": min(acc["temperature"], row["temperature"])}

    got = streams.stream_rolling_reduce(spark, landed, batch_bytes=1, reduce_fn=latest_minimum)
    one = got.where("id = 'sensor_7'").orderBy("seq").collect()
    rows = readings.rolling_reduce_max_temp(spark, small_dir).where("id = 'sensor_7'").orderBy("seq").collect()
    assert [(r.seq, r.timestamp) for r in one] == [(r.seq, r.timestamp) for r in rows]
    temperatures = [r.temperature for r in one if r.temperature == r.temperature]
    assert temperatures == sorted(temperatures, reverse=True)


def test_replay_source_sees_rows_that_land_while_it_runs(spark, small_dir, tmp_path):
    tables = str(tmp_path / "tables")
    _land(spark, small_dir, tables, "sensor_readings", 0)
    stream = replay_stream(spark, f"{tables}/sensor_readings.parquet", streams.READINGS_SCHEMA, rows_per_slice=500)
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "checkpoint")).start())
    try:
        for part in range(1, PARTS):
            query.processAllAvailable()
            _land(spark, small_dir, tables, "sensor_readings", part)
        query.processAllAvailable()
    finally:
        query.stop()
    assert _same(spark.read.parquet(str(tmp_path / "out")), spark.read.parquet(f"{small_dir}/sensor_readings.parquet"))


def test_late_windows_compute_each_reading_once(spark, tmp_path):
    computed, folder = spark.sparkContext.accumulator(0), str(tmp_path / "job")

    def at(timestamp):
        computed.add(1)
        return timestamp

    # Made-up readings: some late, some too late, an empty id, NaN, and every 17th one sent twice.
    sent = [(seq, f"sensor_{seq % 3}" if seq % 7 else "", 3 * seq - 40 * (seq % 5 == 0) - 300 * (seq % 11 == 0),
             float("nan") if seq % 13 == 0 else seq % 10 / 2) for seq in range(200) for _ in range(2 if seq % 17 == 0 else 1)]
    all_rows = spark.createDataFrame(sent, streams.READINGS_SCHEMA)
    for epoch, seqs in enumerate(["seq < 0", "seq < 90", "seq >= 90"]):  # the first has no readings
        batch = all_rows.where(seqs).withColumn("timestamp", F.udf(at, "long")("timestamp"))
        late_windows.process_batch(batch, epoch, folder)
    late_windows.flush(spark, folder)

    firings, too_late = lateness.firings_and_side_output(all_rows)
    assert _same(late_windows.firings(spark, folder), firings)
    assert _same(late_windows.side_output(spark, folder), too_late) and too_late.count() > 0
    assert firings.where("late").count() > 0
    assert computed.value == len(sent)


def test_count_windows_compute_their_rows_before_they_read_them(spark, small_dir, tmp_path):
    """Readers that start together would each compute rows that are not held yet."""
    computed, before_reading = spark.sparkContext.accumulator(0), []

    def at(timestamp):
        computed.add(1)
        return timestamp

    def windows(rows):
        before_reading.append(computed.value)
        return rolling.count_window_average(rows)

    stream = table_stream(spark, small_dir, "sensor_readings", streams.READINGS_SCHEMA).withColumn("timestamp", F.udf(at, "long")("timestamp"))
    run_job(stream.where("id IS NOT NULL"), "windows", lambda rows, place: continued.continue_windows(rows, place, windows, 10, 2), str(tmp_path))
    sent = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").where("id IS NOT NULL").count()
    assert before_reading == [sent] and computed.value == sent

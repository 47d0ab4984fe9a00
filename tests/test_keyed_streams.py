"""Jobs that keep state per sensor equal plain Python, over several micro-batches and after a stop."""

import collections
import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import READINGS_DDL, replay_last
from thermoflow.operators import episodes, udf
from thermoflow.operators.routing import is_high
from thermoflow.plans import keyed_streams
from thermoflow.sinks import custom
from thermoflow.streaming import continued, whole_windows

INF = float("inf")


def land(spark, folder, rows):
    spark.createDataFrame(rows, READINGS_DDL).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_readings.parquet")


def stored(spark, folder):
    return sorted(map(tuple, spark.read.parquet(f"{folder}/sensor_readings.parquet").collect()), key=lambda r: r[0])


def by_sensor(rows, keep):
    found = collections.defaultdict(list)
    for row in rows:
        if row[1] is not None and keep(row):
            found[row[1]].append(row)
    return found


def finite(row):
    return row[3] is not None and abs(row[3]) < INF


def plain_jumps(rows):
    for key, own in by_sensor(rows, finite).items():
        for k, (seq, _, _, t) in enumerate(own):
            if k and abs(t - own[k - 1][3]) > 2:
                yield seq, key, own[k - 1][3], t, tuple(r[3] for r in own[max(0, k - 10):k])


def plain_ranges(rows):
    for key, own in by_sensor(rows, finite).items():
        for k in range(1, len(own), 2):
            last = [r[3] for r in own[max(0, k - 9):k + 1]]
            yield key, own[k][0], max(last) - min(last)


def plain_episodes(rows):
    for key, own in by_sensor(rows, lambda r: r[2] is not None and r[3] is not None).items():
        for high, run in itertools.groupby(own, lambda r: r[3] > 30):
            run = list(run)
            if high:
                yield key, run[0][0], run[-1][0], len(run), max(r[3] for r in run), run[-1] is own[-1]


CASES = {"keyed_state_user_function": plain_jumps, "count_window_user_aggregate": plain_ranges, "high_temperature_episodes": plain_episodes}


def found(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", CASES)
def test_over_micro_batches_and_a_stop(spark, odd_dir, tmp_path, name):
    """The odd readings land in four files; the job takes three, one by one, stops, and takes the last."""
    rows = stored(spark, odd_dir)
    cut = len(rows) // 4
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    for part in range(3):
        land(spark, tables, rows[part * cut:(part + 1) * cut])
    job = getattr(keyed_streams, name)
    assert found(job(spark, tables, folder, batch_bytes=1)) == sorted(CASES[name](rows[:3 * cut]))
    land(spark, tables, rows[3 * cut:])
    assert found(job(spark, tables, folder, batch_bytes=1)) == sorted(CASES[name](rows))


def test_an_episode_across_three_micro_batches_is_one_row(spark, tmp_path):
    tables = str(tmp_path)
    for part in ([(1, "a", 1, 31.0), (2, "b", 1, 31.0)], [(3, "a", 2, 40.0), (4, "a", None, 1.0)], [(5, "a", 3, INF), (6, "a", 4, 30.0), (7, "a", 5, 33.0)]):
        land(spark, tables, part)
    got = found(keyed_streams.high_temperature_episodes(spark, tables, batch_bytes=1))
    assert got == [("a", 1, 5, 3, INF, False), ("a", 7, 7, 1, 33.0, True), ("b", 2, 2, 1, 31.0, True)]


def test_functions_and_aggregates_of_the_user(spark, odd_dir):
    def every_third(key, rows, state):
        for row in rows:
            state["n"] = state.get("n", 0) + 1
            state.setdefault("seen", []).append(row["seq"])
            if state["n"] % 3 == 0:
                yield {"id": key, "seqs": state.pop("seen")}

    class InOrder(udf.Accumulator):
        """Depends on the order of the rows and can't take one out again."""

        def create(self):
            return ()

        def add(self, acc, row):
            return (*acc, row["timestamp"])

        def merge(self, a, b):
            return a + b

        def result(self, acc):
            return list(acc)

    own = by_sensor(stored(spark, odd_dir), finite)
    got = keyed_streams.keyed_state_user_function(spark, odd_dir, function=every_third, schema="id string, seqs array<long>")
    assert found(got) == sorted((k, tuple(r[0] for r in rows[n - 3:n])) for k, rows in own.items() for n in range(3, len(rows) + 1, 3))
    got = keyed_streams.count_window_user_aggregate(spark, odd_dir, aggregate=InOrder(), result="times", result_type="array<long>", size=5, slide=3)
    assert {r.seq: r.times for r in got.collect()} == {
        rows[n - 1][0]: [r[2] for r in rows[max(0, n - 5):n]] for rows in own.values() for n in range(3, len(rows) + 1, 3)}


def test_the_aggregate_reads_rows_that_are_held_whole(spark, odd_dir, monkeypatch):
    """Stages that start together would each read the input for rows that are not held yet."""
    held, sliding = [], udf.aggregate_sliding

    def reading(rows, *args):
        held.append([r.numCachedPartitions() == r.numPartitions() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()])
        return sliding(rows, *args)

    monkeypatch.setattr(udf, "aggregate_sliding", reading)
    got = keyed_streams.count_window_user_aggregate(spark, odd_dir)
    assert found(got) == sorted(plain_ranges(stored(spark, odd_dir)))
    assert held == [[True]]


def test_a_sensor_with_all_rows_spreads_over_tasks(spark):
    """One sensor sends everything; small chunks give its rows to several tasks, with the same results."""
    rows = [(k, "a", k, float(k * 7919 % 61)) for k in range(4000)]
    readings = spark.createDataFrame(rows, READINGS_DDL)
    got = udf.aggregate_sliding(readings, "id", "seq", keyed_streams.TemperatureRange(), ["temperature"], 10, 2, "r", "double", rows_per_bucket=250)
    assert found(got.select("id", "seq", "r")) == sorted(plain_ranges(rows))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which would put small chunks together again
    try:
        assert got.groupBy(F.spark_partition_id()).count().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    none = spark.createDataFrame([], episodes.PARTS)
    got = episodes.runs(readings, is_high(F.col("temperature")), none, rows_per_bucket=250).where("readings > 0")
    assert found(got.select("id", "start_seq", "end_seq", "readings", "peak_temperature", ~F.col("broken"))) == sorted(plain_episodes(rows))


@pytest.mark.parametrize("size,slide", [(1, 1), (1, 3), (4, 1), (3, 5), (10, 2)])
def test_kept_rows_continue_the_windows(spark, size, slide):
    """Whatever number of rows came before, the kept ones give later windows the same place and content."""
    for n in range(0, 17, 2):
        rows = spark.createDataFrame([(k, "a") for k in range(n)], "seq long, id string")
        kept = continued.last_rows(rows, size, slide).orderBy("seq").collect()
        assert len(kept) % slide == n % slide and len(kept) >= min(n, size - 1)
        assert [r.seq for r in kept] == list(range(-len(kept), 0))


def plain_window_means(rows):
    """Late rows by a row-at-a-time watermark; then each window's temperatures, each weighted by the seconds that it holds."""
    windows, late, reached = collections.defaultdict(list), [], None
    for row in rows:
        if row[1] is None or row[2] is None or not finite(row):
            continue
        end = (row[2] // 15 + 1) * 15_000
        if reached is not None and reached * 1000 - 2000 >= end - 1 + 60_000:
            late.append(row)
        else:
            windows[row[1], end].append((row[2], row[0], row[3]))
        reached = row[2] if reached is None else max(reached, row[2])
    means = {}
    for (key, end), own in windows.items():
        own.sort()
        until = [r[0] for r in own[1:]] + [end // 1000]
        means[key, end] = len(own), sum(r[2] * (t - r[0]) for r, t in zip(own, until)) / (end // 1000 - own[0][0])
    return means, late


def test_whole_windows_over_micro_batches_and_a_stop(spark, odd_dir, tmp_path):
    rows = stored(spark, odd_dir)
    cut = len(rows) // 4
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    for legs in ((0, 1, 2), (3,)):
        for part in legs:
            land(spark, tables, rows[part * cut:(part + 1) * cut if part < 3 else None])
        got = {(r.id, r.window_end_ms): (r.readings, r.mean_temperature) for r in
               keyed_streams.stream_window_user_function(spark, tables, folder, batch_bytes=1).collect()}
        means, late = plain_window_means(rows[:(legs[-1] + 1) * cut] if legs[-1] < 3 else rows)
        assert got.keys() == means.keys()
        assert all(n == means[k][0] and m == pytest.approx(means[k][1]) for k, (n, m) in got.items())
    assert late and found(whole_windows.side_output(spark, folder)) == sorted(late)
    assert spark.read.parquet(f"{folder}/out").count() > 0.5 * len(means)  # most were worked out when they closed


def test_stream_to_a_user_writer(spark, odd_dir, tmp_path):
    """Rows come into the store once, over three micro-batches, a stop and a micro-batch that is delivered again."""
    rows = stored(spark, odd_dir)
    cut = len(rows) // 3
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    for part in range(3):
        land(spark, tables, rows[part * cut:(part + 1) * cut if part < 2 else None])
        if part:
            keyed_streams.stream_custom_sink_writer(spark, tables, folder, batch_bytes=1)
    replay_last(folder)
    got = keyed_streams.stream_custom_sink_writer(spark, tables, folder, batch_bytes=1)
    expected = spark.read.parquet(f"{tables}/sensor_readings.parquet")
    assert got.count() == len(rows) and got.exceptAll(expected).count() == 0
    assert sorted(os.listdir(f"{folder}/store/commits")) == ["batch-0.json", "batch-1.json", "batch-2.json"]


def test_a_failed_micro_batch_leaves_nothing(spark, tmp_path):
    class Refusing(custom.JsonLinesStore):
        """Made-up store whose connection breaks once the rows are sent."""

        @classmethod
        def name(cls):
            return "refusing"

        def streamWriter(self, schema, overwrite):
            class Writer(custom.StreamWriter):
                def write(self, iterator):
                    super().write(iterator)
                    raise OSError("connection lost")

            return Writer(self.options["path"])

    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    land(spark, tables, [(k, "a", k, 1.0) for k in range(5)])
    with pytest.raises(StreamingQueryException):
        keyed_streams.stream_custom_sink_writer(spark, tables, folder, store=Refusing)
    assert custom.stored_rows(spark, f"{folder}/store", READINGS_DDL).count() == 0
    assert keyed_streams.stream_custom_sink_writer(spark, tables, folder).count() == 5  # and the next attempt adds it whole

"""Streaming jobs that watch each sensor by itself: jumps, unsteady sensors, high-temperature alarms.

Like all streaming jobs, each processes what has landed, keeps its state beside
its output, and goes on from an earlier run when it is given that run's folder.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.streaming import DataStreamWriter

from thermoflow.operators import episodes, routing, udf
from thermoflow.plans.streams import READINGS_SCHEMA
from thermoflow.sinks import custom
from thermoflow.streaming import continued, epochs, keyed_functions, whole_windows
from thermoflow.streaming.runs import BATCH_BYTES, run_job, table_stream

FINITE = "id IS NOT NULL AND abs(temperature) < double('Infinity')"


class Jumps:
    """Alerts where a sensor's temperature differs from its previous one by more than ``jump``, with the last ``n`` before it."""

    def __init__(self, jump: float, n: int):
        self.jump, self.n = jump, n

    def __call__(self, key: str, rows: Iterator[dict], state: dict) -> Iterator[dict]:
        history = state.setdefault("history", [])
        for row in rows:
            temperature, previous = row["temperature"], state.get("previous")
            if previous is not None and abs(temperature - previous) > self.jump:
                yield {"seq": row["seq"], "id": key, "previous_temperature": previous, "temperature": temperature, "history": history[:]}
            state["previous"] = temperature
            history.append(temperature)
            del history[:-self.n]


def keyed_state_user_function(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                              function: keyed_functions.StateFunction | None = None,
                              schema: str = "seq long, id string, previous_temperature double, temperature double, history array<double>",
                              ) -> DataFrame:
    """What a user's function finds in each sensor's readings, with state of its own per sensor; by default, jumps of over 2 degrees."""
    stream = table_stream(spark, tables_dir, "sensor_readings", READINGS_SCHEMA, batch_bytes).where(FINITE)
    function = function or Jumps(2.0, 10)
    folder = run_job(stream, "keyed_state_user_function",
                     lambda rows, place: keyed_functions.continue_function(rows, place, function, schema), folder)
    return keyed_functions.results(spark.read.parquet(f"{folder}/steps"))


class TemperatureRange(udf.Accumulator):
    """Greatest minus lowest temperature."""

    def create(self) -> tuple[float, float]:
        return float("inf"), float("-inf")

    def add(self, acc: tuple[float, float], row: dict) -> tuple[float, float]:
        return min(acc[0], row["temperature"]), max(acc[1], row["temperature"])

    def merge(self, a: tuple[float, float], b: tuple[float, float]) -> tuple[float, float]:
        return min(a[0], b[0]), max(a[1], b[1])

    def result(self, acc: tuple[float, float]) -> float:
        return acc[1] - acc[0]


def count_window_user_aggregate(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                                aggregate: udf.Accumulator | None = None, result: str = "temperature_range",
                                result_type: str = "double", size: int = 10, slide: int = 2) -> DataFrame:
    """A user's aggregate of each sensor's last ten readings at every second one; by default, the range of their temperatures."""
    stream = table_stream(spark, tables_dir, "sensor_readings", READINGS_SCHEMA, batch_bytes).where(FINITE)
    aggregate = aggregate or TemperatureRange()

    def windows(rows: DataFrame) -> DataFrame:
        return udf.aggregate_sliding(rows, "id", "seq", aggregate, ["timestamp", "temperature"], size, slide, result, result_type)

    folder = run_job(stream, "count_window_user_aggregate",
                     lambda rows, place: continued.continue_windows(rows, place, windows, size, slide), folder)
    return spark.read.parquet(f"{folder}/out").select("id", "seq", result)


def high_temperature_episodes(spark: SparkSession, tables_dir: str, folder: str | None = None,
                              batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row for each unbroken run of a sensor's readings above 30 degrees, with its length and peak.

    A run is written when a reading ends it; one that still goes on is state,
    and is listed as open.
    """
    stream = table_stream(spark, tables_dir, "sensor_readings", READINGS_SCHEMA, batch_bytes)

    def build(rows: DataFrame, place: str) -> DataStreamWriter:
        def step(batch: DataFrame, epoch: int) -> None:
            going = epochs.previous(batch.sparkSession, f"{place}/episodes", epoch, episodes.PARTS).where("NOT broken")
            epochs.write(episodes.runs(batch, routing.is_high(F.col("temperature")), going), f"{place}/episodes", epoch)

        complete = "id IS NOT NULL AND timestamp IS NOT NULL AND temperature IS NOT NULL"
        return rows.where(complete).writeStream.foreachBatch(step)

    folder = run_job(stream, "high_temperature_episodes", build, folder)
    found = spark.read.parquet(f"{folder}/episodes")
    last = found.agg(F.max("epoch")).first()[0]
    return found.where((F.col("broken") | (F.col("epoch") == last)) & (F.col("readings") > 0)).select(
        "id", "start_seq", "end_seq", "readings", "peak_temperature", (~F.col("broken")).alias("open"))


def time_weighted_mean(key: str, start_ms: int, end_ms: int, rows: Iterator[dict]) -> list[dict]:
    """Mean temperature of a window in which each reading holds until the next one, the last until the end."""
    mean, n, since, latest = 0.0, 0, None, None
    low, high = float("inf"), float("-inf")
    for row in rows:
        at = row["event_time_ms"]
        if n:
            mean += latest * ((at - since) / (end_ms - first))
        else:
            first = at
        since, latest, n = at, row["temperature"], n + 1
        low, high = min(low, latest), max(high, latest)
    mean += latest * ((end_ms - since) / (end_ms - first))
    return [{"id": key, "window_end_ms": end_ms, "readings": n, "mean_temperature": min(max(mean, low), high)}]  # despite rounding


def stream_window_user_function(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                                function: whole_windows.WindowFunction = time_weighted_mean,
                                schema: str = "id string, window_end_ms long, readings long, mean_temperature double") -> DataFrame:
    """A user's function on each sensor's closed 15-second windows; by default, the time-weighted mean temperature."""
    stream = table_stream(spark, tables_dir, "sensor_readings", READINGS_SCHEMA, batch_bytes).where(FINITE).where("timestamp IS NOT NULL")
    folder = run_job(stream, "stream_window_user_function",
                     lambda rows, place: whole_windows.apply_when_closed(rows, place, function, schema), folder)
    return whole_windows.results(spark, folder, function, schema)


def stream_custom_sink_writer(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                              store: type[DataSource] = custom.JsonLinesStore) -> DataFrame:
    """Stored readings streamed through a user's writer, each micro-batch committed once, and read back from the store."""
    stream = table_stream(spark, tables_dir, "sensor_readings", READINGS_SCHEMA, batch_bytes)
    folder = run_job(stream, "stream_custom_sink_writer", lambda rows, place: custom.stream_rows(rows, f"{place}/store", store), folder)
    return custom.stored_rows(spark, f"{folder}/store", READINGS_SCHEMA)

"""Structured Streaming jobs: keyed state, restartable counts, incremental ingest, upserts.

Each job reads a stored table as its files land, processes all that is there
and returns what its sink holds then.  Given the ``folder`` of an earlier run,
it goes on from that run's checkpoint.  Jobs that need one value across all
keys, a table merge or a running value of a hot key use ``foreachBatch`` and
write per-epoch outputs, so a replayed micro-batch overwrites exactly what it
wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from thermoflow.functions import parse
from thermoflow.operators import prefix, rolling, udf, words
from thermoflow.sinks import sqltable
from thermoflow.sources import tables
from thermoflow.streaming import clock_windows, continued, epochs, late_windows
from thermoflow.streaming.replay import replay_stream
from thermoflow.streaming.runs import BATCH_BYTES, run_job, table_stream

LINES_SCHEMA = "seq long, source_file string, line string, arrived_at timestamp"
READINGS_SCHEMA = "seq long, id string, timestamp long, temperature double"
TEXT_SCHEMA = "line_id long, file_name string, line_no int, value string"


def _parquet_sink(df: DataFrame, folder: str):
    return df.writeStream.format("parquet").option("path", f"{folder}/out").outputMode("append")


def _parsed_lines(stream: DataFrame, keep=("seq",)) -> DataFrame:
    return parse.good_readings(stream, "line", keep)


# ---------------------------------------------------------------- keyed state

def _keyed_counts(ids: DataFrame, job: str, folder: str | None) -> DataFrame:
    """How many rows its id has sent up to each row of ``ids``."""
    def count(rows: DataFrame) -> DataFrame:
        counted = prefix.running(rows, ["id"], ["seq"], [prefix.sum_of("_so_far", F.col("count"))])
        return counted.select("seq", "id", F.col("_so_far").alias("count"))

    ids = ids.select("seq", "id", F.lit(1).cast("bigint").alias("count"))
    folder = run_job(ids, job, lambda rows, place: continued.continue_running(rows, place, count, continued.last_count), folder)
    return ids.sparkSession.read.parquet(f"{folder}/out").select("seq", "id", "count")


def keyed_state_running_count(spark: SparkSession, tables_dir: str, folder: str | None = None,
                              batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streamed good lines with each id's running count, kept as restartable keyed state."""
    stream = table_stream(spark, tables_dir, "sensor_lines", LINES_SCHEMA, batch_bytes)
    return _keyed_counts(_parsed_lines(stream), "keyed_state_running_count", folder)


def resumable_keyed_count(spark: SparkSession, tables_dir: str, folder: str | None = None,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Per-sensor running count over stored readings that land in several runs, resumed each time."""
    stream = table_stream(spark, tables_dir, "sensor_readings", READINGS_SCHEMA, batch_bytes)
    return _keyed_counts(stream.where("id IS NOT NULL"), "resumable_keyed_count", folder)


def count_window_average(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         batch_bytes: int = BATCH_BYTES, size: int = 10, slide: int = 2) -> DataFrame:
    """Streamed good lines: every second line of an id, the mean of its last ten temperatures."""
    stream = _parsed_lines(table_stream(spark, tables_dir, "sensor_lines", LINES_SCHEMA, batch_bytes)).select("seq", "id", "temperature")
    folder = run_job(stream, "count_window_average", lambda rows, place: continued.continue_windows(
        rows, place, lambda held: rolling.count_window_average(held, size, slide), size, slide), folder)
    return spark.read.parquet(f"{folder}/out").select("id", "seq", "avg_temperature")


def _continued(spark: SparkSession, tables_dir: str, job: str, columns: list[str], operator, carried, folder: str | None,
               batch_bytes: str) -> DataFrame:
    """What ``operator`` gives for each stored reading that has all ``columns``, continued over micro-batches."""
    stream = table_stream(spark, tables_dir, "sensor_readings", READINGS_SCHEMA, batch_bytes).select(*columns).dropna(subset=["id"])
    for name in columns[2:]:  # NaN is a value here, and dropna would drop it
        stream = stream.where(F.col(name).isNotNull())
    folder = run_job(stream, job, lambda rows, place: continued.continue_running(rows, place, operator, carried), folder)
    return spark.read.parquet(f"{folder}/out").drop("epoch")


READING = ["seq", "id", "timestamp", "temperature"]


def stream_rolling_max(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streaming running maximum per sensor, one row per reading, restartable."""
    return _continued(spark, tables_dir, "stream_rolling_max", READING, rolling.rolling_max, continued.last_record, folder, batch_bytes)


def stream_rolling_max_by_record(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """After every streamed reading, the earliest whole reading that holds its sensor's maximum so far."""
    return _continued(spark, tables_dir, "stream_rolling_max_by_record", READING, rolling.rolling_max_by, continued.last_record,
                      folder, batch_bytes)


def stream_rolling_reduce(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                          reduce_fn: Callable[[dict, dict], dict] | None = None) -> DataFrame:
    """Each sensor's streamed readings reduced to one record so far, after every reading.

    ``reduce_fn`` takes and returns records of ``timestamp`` and ``temperature``
    and must be associative.  Without one, the record is the maximum
    temperature so far with the current reading's own timestamp.
    """
    def fold(readings: DataFrame) -> DataFrame:
        return udf.ordered_fold(readings, "id", "seq", reduce_fn, ["timestamp", "temperature"], READINGS_SCHEMA)

    return _continued(spark, tables_dir, "stream_rolling_reduce", READING, fold if reduce_fn else rolling.rolling_reduce_max,
                      continued.last_record, folder, batch_bytes)


def stream_keyed_last_n(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                        n: int = 10) -> DataFrame:
    """With every streamed reading, its sensor's last ``n`` temperatures, oldest first."""
    return _continued(spark, tables_dir, "stream_keyed_last_n", ["seq", "id", "temperature"],
                      lambda readings: rolling.last_n_values(readings, n), continued.last_values, folder, batch_bytes)


def stream_word_count(spark: SparkSession, tables_dir: str, folder: str | None = None,
                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streaming word count emitting, for every token, its word's running count; restartable.

    The most common word holds about a tenth of all tokens, so a micro-batch
    is numbered with the bucketed running count (no word sits whole in one
    task) and offset by the word totals saved by earlier epochs; the new
    totals are saved under the batch's epoch.
    """
    stream = table_stream(spark, tables_dir, "text_lines", TEXT_SCHEMA, batch_bytes)

    def build(stream, folder):
        def step(batch: DataFrame, epoch: int):
            spark_ = batch.sparkSession
            toks = words.tokens(batch.select("line_id", "value"))
            stage = f"{folder}/stage/epoch={epoch}"
            toks.write.mode("overwrite").parquet(stage)
            toks = spark_.read.parquet(stage)
            prior = epochs.previous(spark_, f"{folder}/totals", epoch, "word string, total long")
            counted = words.running_word_count(toks, ["line_id", "position"])
            out = counted.join(prior, "word", "left").select(
                "line_id", "position", "word",
                (F.col("count") + F.coalesce(F.col("total"), F.lit(0))).cast("bigint").alias("count"))
            out.write.mode("overwrite").parquet(f"{folder}/out/epoch={epoch}")
            batch_totals = toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            totals = prior.join(batch_totals, "word", "full_outer").select(
                "word", (F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).alias("total"))
            totals.write.mode("overwrite").parquet(f"{folder}/totals/epoch={epoch}")

        return stream.writeStream.foreachBatch(step)

    folder = run_job(stream, "stream_word_count", build, folder)
    return spark.read.parquet(f"{folder}/out").select("line_id", "position", "word", "count")


# ---------------------------------------------------------------- foreachBatch jobs

def upserted_totals(totals: DataFrame, keys: list[str], job: str, folder: str | None = None) -> DataFrame:
    """The latest ``count`` of each of the ``keys`` that a streaming aggregate gives.

    Each micro-batch's changed totals are written under its own epoch,
    overwriting on replay, so a replayed batch never counts twice; the table's
    content is each key's total from its latest epoch.
    """
    def build(stream, folder):
        def upsert(batch: DataFrame, epoch: int):
            epochs.write(batch, f"{folder}/changes", epoch)

        return stream.writeStream.outputMode("update").foreachBatch(upsert)

    folder = run_job(totals, job, build, folder)
    changes = totals.sparkSession.read.parquet(f"{folder}/changes")
    return changes.groupBy(*keys).agg(F.max_by("count", "epoch").alias("count"))


def stream_word_count_totals(spark: SparkSession, tables_dir: str, folder: str | None = None,
                             batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Current total per word, from Spark's streaming aggregation, upserted each micro-batch."""
    lines = table_stream(spark, tables_dir, "text_lines", TEXT_SCHEMA, batch_bytes)
    totals = words.tokens(lines.select("line_id", "value")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return upserted_totals(totals, ["word"], "stream_word_count_totals", folder)


def operator_state_running_count(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Running total of streamed good lines; the count is saved per micro-batch and restored as their sum.

    Each micro-batch numbers its own rows with the bucketed global prefix
    and adds the sum of the counts saved by earlier epochs (the saved
    parts), then saves its own count.  Both writes are per epoch, so a
    replayed batch rewrites the same values.
    """
    stream = table_stream(spark, tables_dir, "sensor_lines", LINES_SCHEMA, batch_bytes)

    def build(stream, folder):
        good = _parsed_lines(stream).select("seq")

        def step(batch: DataFrame, epoch: int):
            spark_ = batch.sparkSession
            try:
                saved = spark_.read.parquet(f"{folder}/state").where(F.col("epoch") < epoch)
                before = saved.agg(F.sum("rows")).first()[0] or 0
            except AnalysisException:
                before = 0
            counted = prefix.running(batch, [], ["seq"], [prefix.count("count")])
            out = counted.select("seq", (F.col("count") + F.lit(before)).cast("bigint").alias("count"))
            out.write.mode("overwrite").parquet(f"{folder}/out/epoch={epoch}")
            n = spark_.read.parquet(f"{folder}/out/epoch={epoch}").count()
            spark_.createDataFrame([(epoch, n)], "epoch long, rows long").write.mode("overwrite") \
                .parquet(f"{folder}/state/epoch={epoch}")

        return good.writeStream.foreachBatch(step)

    folder = run_job(stream, "operator_state_running_count", build, folder)
    return spark.read.parquet(f"{folder}/out").select("seq", "count")


def landing_folder_incremental_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                      batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed lines ingested incrementally, each exactly once across stops: the readings table.

    Good rows and quarantined lines are appended per micro-batch under the
    batch's epoch (overwritten on replay), so the final tables equal one
    batch ingest however the input is split.
    """
    stream = table_stream(spark, tables_dir, "sensor_lines", LINES_SCHEMA, batch_bytes)

    def build(stream, folder):
        def ingest(batch: DataFrame, epoch: int):
            parsed = parse.with_parsed(batch.select("seq", "source_file", "line"), "line")
            parsed.where(F.col("reason").isNull()).select("seq", "source_file", "id", "timestamp", "temperature") \
                .write.mode("overwrite").parquet(f"{folder}/readings/epoch={epoch}")
            parsed.where(F.col("reason").isNotNull()).select("seq", "source_file", "line", "reason") \
                .write.mode("overwrite").parquet(f"{folder}/quarantine/epoch={epoch}")

        return stream.writeStream.foreachBatch(ingest)

    folder = run_job(stream, "landing_folder_incremental_ingest", build, folder)
    return spark.read.parquet(f"{folder}/readings").select("seq", "source_file", "id", "timestamp", "temperature")


def stored_readings_replay_source(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stored readings replayed through the seq-range stream source, every row exactly once."""
    stream = replay_stream(spark, tables.table_path(tables_dir, "sensor_readings"), READINGS_SCHEMA)
    folder = run_job(stream, "stored_readings_replay_source", _parquet_sink, folder)
    return spark.read.parquet(f"{folder}/out").select("seq", "id", "timestamp", "temperature")


def stream_sql_upsert_latest(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                             connect: Callable[[], object] | None = None) -> DataFrame:
    """Streaming upsert of each sensor's latest finite reading into ``sensor_tmp``.

    Each micro-batch is reduced to one row per id.  Given ``connect``, which
    opens a connection to the database, these rows are merged into its table.
    The job's folder keeps the table's content as well, under the batch's epoch.
    A replayed batch sets the same values again, in both places.
    """
    stream = table_stream(spark, tables_dir, "sensor_readings", READINGS_SCHEMA, batch_bytes)

    def build(stream, folder):
        def merge(batch: DataFrame, epoch: int):
            spark_ = batch.sparkSession
            epochs.write(sqltable.latest_finite(batch), f"{folder}/winners", epoch)
            winners = spark_.read.parquet(f"{folder}/winners/epoch={epoch}")
            if connect:
                sqltable.upsert_partitions(winners, connect)
            current = (epochs.previous(spark_, f"{folder}/table", epoch, "id string, temp double") if epoch
                       else tables.sensor_tmp(spark_, tables_dir))
            epochs.write(sqltable.upserted(current, winners), f"{folder}/table", epoch)

        return stream.writeStream.foreachBatch(merge)

    folder = run_job(stream, "stream_sql_upsert_latest", build, folder)
    return epochs.latest(spark, f"{folder}/table", "id string, temp double").select("id", "temp")


def event_time_window_min_late(spark: SparkSession, tables_dir: str, folder: str | None = None,
                               batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streamed good lines: 15-second coldest-reading windows, 2 s watermark, 60 s lateness, late side output.

    Firings and the side output go to separate sinks in the job's folder;
    the result is the firing log, including the end-of-input firings.
    """
    stream = table_stream(spark, tables_dir, "sensor_lines", LINES_SCHEMA, batch_bytes)

    def build(stream, folder):
        good = _parsed_lines(stream)

        def step(batch: DataFrame, epoch: int):
            late_windows.process_batch(batch, epoch, folder)

        return good.writeStream.foreachBatch(step)

    folder = run_job(stream, "event_time_window_min_late", build, folder)
    late_windows.flush(spark, folder)
    return late_windows.firings(spark, folder).select(
        "id", "window_end_ms", "fire_seq", "late", "seq", "timestamp", "temperature")


def closed_windows(rows: DataFrame, job: str, folder: str | None) -> DataFrame:
    """Count ``rows`` per id and 15-second window of their clock up to the end of the input."""
    folder = run_job(rows, job, clock_windows.count_windows, folder)
    clock_windows.close_all(rows.sparkSession, folder)
    return clock_windows.written(rows.sparkSession, folder)


def processing_time_window_count(spark: SparkSession, tables_dir: str, folder: str | None = None,
                                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Streamed good lines counted per id and 15-second window of the arrival clock, each window written when it closes."""
    lines = table_stream(spark, tables_dir, "sensor_lines", LINES_SCHEMA, batch_bytes).select("line", "arrived_at")
    rows = parse.with_parsed(lines).select("id", F.lit("landing").alias("source"), F.col("arrived_at").alias("time"))
    return closed_windows(rows, "processing_time_window_count", folder)

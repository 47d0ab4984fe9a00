"""Streaming jobs that bring several inputs together: both feeds of readings, and a feed with the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermoflow.functions import parse
from thermoflow.functions.timecols import event_time_ms, window_end_ms
from thermoflow.operators import prefix
from thermoflow.plans.keyed_streams import FINITE
from thermoflow.plans.streams import LINES_SCHEMA
from thermoflow.plans.topic_streams import record_stream
from thermoflow.sources import tables, topic
from thermoflow.streaming import clock_windows, epochs
from thermoflow.streaming.runs import BATCH_BYTES, run_job, table_stream

CLOCKS = "file_ms long, topic_ms long"
FEED_WINDOWS = "id string, window_end_ms long, file_readings long, topic_readings long, min_temperature double, closed boolean"


def merged_windows(parts: DataFrame) -> DataFrame:
    """One row for each window, from all the parts that its readings came in."""
    return parts.groupBy("id", "window_end_ms").agg(
        F.sum("file_readings").alias("file_readings"), F.sum("topic_readings").alias("topic_readings"),
        F.min("min_temperature").alias("min_temperature"))


def windows_of_feeds(readings: DataFrame, folder: str, size_ms: int = 15_000, delay_ms: int = 2_000) -> DataStreamWriter:
    """Windows over ``readings`` (``from_file, id, timestamp, temperature``) of both feeds, written once both are past them.

    A feed is as far as its latest event time, and a window waits for the
    slower one, also for a feed that has sent nothing yet.  A reading that comes
    after its window was written adds a further part to it.
    """
    def step(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        at = event_time_ms(F.col("timestamp"))
        found = batch.groupBy("id", window_end_ms(at, size_ms).alias("window_end_ms")).agg(
            F.count_if("from_file").alias("file_readings"), F.count_if(~F.col("from_file")).alias("topic_readings"),
            F.min("temperature").alias("min_temperature"),
            F.max(F.when(F.col("from_file"), at)).alias("file_ms"), F.max(F.when(~F.col("from_file"), at)).alias("topic_ms"))
        epochs.write(found, f"{folder}/found", epoch)
        found = spark.read.schema(found.schema).parquet(f"{folder}/found/epoch={epoch}")

        clocks = found.select("file_ms", "topic_ms").unionByName(epochs.previous(spark, f"{folder}/clocks", epoch, CLOCKS))
        epochs.write(clocks.agg(F.max("file_ms").alias("file_ms"), F.max("topic_ms").alias("topic_ms")), f"{folder}/clocks", epoch)
        clock = spark.read.parquet(f"{folder}/clocks/epoch={epoch}").first()
        passed = None if None in clock else min(clock) - delay_ms

        still_open = clock_windows.still_open(spark, folder, epoch, FEED_WINDOWS)
        windows = merged_windows(found.drop("file_ms", "topic_ms").unionByName(still_open))
        closed = F.coalesce(F.col("window_end_ms") <= F.lit(passed), F.lit(False))
        epochs.write(windows.withColumn("closed", closed), f"{folder}/windows", epoch)

    return readings.writeStream.foreachBatch(step)


def all_feeds_window_min(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                         bootstrap_servers: str | None = None) -> DataFrame:
    """Per sensor and 15-second window, the readings that each feed brought and the lowest temperature of both.

    Landed lines and topic records are one stream with one checkpoint, so both
    go on where they stopped.  The result doesn't depend on which is ahead.
    """
    lines = table_stream(spark, tables_dir, "sensor_lines", LINES_SCHEMA, batch_bytes)
    records = topic.lines_of(record_stream(spark, tables_dir, bootstrap_servers, batch_bytes))
    columns = ("from_file", "id", "timestamp", "temperature")
    feeds = [parse.good_readings(rows.select("line", F.lit(is_file).alias("from_file")), "line", ("from_file",)).select(*columns)
             for rows, is_file in ((lines, True), (records, False))]
    folder = run_job(feeds[0].unionByName(feeds[1]), "all_feeds_window_min", windows_of_feeds, folder)
    clock_windows.close_all(spark, folder)
    written = spark.read.parquet(f"{folder}/windows").where("closed").drop("closed", "epoch")
    return merged_windows(written.unionByName(spark.read.parquet(f"{folder}/ends").drop("epoch")))


HIGHS = "partition int, id string, temperature double"


def live_record_highs(spark: SparkSession, tables_dir: str, folder: str | None = None, batch_bytes: int = BATCH_BYTES,
                      bootstrap_servers: str | None = None) -> DataFrame:
    """Topic records that beat their sensor's highest temperature so far, that of the stored readings included.

    The highest stored temperatures are saved in the job's folder before its
    first record; a later run goes on with them and the highs it has seen since.
    Records are in order within their topic partition only, so each partition
    has highs of its own.  Output: ``partition, offset, id, temperature, previous_high``.
    """
    def build(records: DataFrame, place: str) -> DataStreamWriter:
        if not epochs.exists(spark, f"{place}/history", 0):
            stored = tables.sensor_readings(spark, tables_dir).where(FINITE)
            epochs.write(stored.groupBy("id").agg(F.max("temperature").alias("stored_high")), f"{place}/history", 0)

        def step(batch: DataFrame, epoch: int) -> None:
            session = batch.sparkSession
            before = epochs.previous(session, f"{place}/highs", epoch, HIGHS)
            rows = batch.dropDuplicates(["partition", "offset"]).unionByName(before.withColumn("offset", F.lit(-1).cast("bigint")))
            seen = prefix.running(rows, ["partition", "id"], ["offset"], [prefix.max_of("seen_high", F.col("temperature"))], inclusive=False)
            # Few records beat those before them, so few are joined with the history.
            risen = seen.where("offset >= 0 AND (seen_high IS NULL OR temperature > seen_high)")
            highs = (risen.join(session.read.parquet(f"{place}/history/epoch=0"), "id", "left")
                     .withColumn("previous_high", F.greatest("seen_high", "stored_high")).where("temperature > previous_high"))
            epochs.write(highs.select("partition", "offset", "id", "temperature", "previous_high"), f"{place}/out", epoch)
            epochs.write(rows.groupBy("partition", "id").agg(F.max("temperature").alias("temperature")), f"{place}/highs", epoch)

        return records.writeStream.foreachBatch(step)

    records = topic.lines_of(record_stream(spark, tables_dir, bootstrap_servers, batch_bytes))
    readings = parse.good_readings(records, "line", ("partition", "offset")).where(FINITE).select("partition", "offset", "id", "temperature")
    folder = run_job(readings, "live_record_highs", build, folder)
    return spark.read.parquet(f"{folder}/out").drop("epoch")

"""Jobs that watch the feed and correct what was stored from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermoflow.operators import lateness, prefix
from thermoflow.plans.lines import good_lines
from thermoflow.sinks import sqltable
from thermoflow.sinks.folders import write_table
from thermoflow.sources import tables
from thermoflow.streaming import epochs

MINUTE_MS = 60_000
LONGEST = (1 << 63) - 1


def deduplicated_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings of the landed lines, re-sent ones once at their first arrival, written as a table.

    Copies have the same id, time and temperature as parsed values.
    Output: ``seq, id, timestamp, temperature, copies``.
    """
    found = good_lines(spark, tables_dir).groupBy("id", "timestamp", "temperature").agg(
        F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"))
    return write_table(found.select("seq", "id", "timestamp", "temperature", "copies"), "deduplicated_readings", out_dir)


def sensor_silences(spark: SparkSession, tables_dir: str, gap: int = 600) -> DataFrame:
    """Stretches of more than ``gap`` seconds of event time in which a sensor that had been sending sent nothing.

    A silence that lasts to the end of the feed has no ``silent_until``.
    Output: ``id, silent_from, silent_until, silent_seconds``.
    """
    times = (tables.sensor_readings(spark, tables_dir).where("id IS NOT NULL AND timestamp IS NOT NULL")
             .select("id", "timestamp").distinct())
    before = prefix.running(times, ["id"], ["timestamp"], [prefix.max_of("silent_from", F.col("timestamp"))], inclusive=False)
    within = before.select("id", "silent_from", F.col("timestamp").alias("silent_until"), F.col("timestamp").alias("until"))
    last = times.groupBy("id").agg(F.max("timestamp").alias("silent_from"))
    to_end = last.select("id", "silent_from", F.lit(None).cast("bigint").alias("silent_until"),
                         last.agg(F.max("silent_from")).scalar().alias("until"))
    # Times can be so far apart that their difference is no 64-bit number.
    length = F.coalesce(F.try_subtract("until", "silent_from"), F.lit(LONGEST))
    return (within.where("silent_from IS NOT NULL").unionByName(to_end).withColumn("silent_seconds", length)
            .where(F.col("silent_seconds") > gap).select("id", "silent_from", "silent_until", "silent_seconds"))


def sensor_minute_series(spark: SparkSession, tables_dir: str, gap: int = 600, out_dir: str | None = None) -> DataFrame:
    """An even series per sensor, written as a table: each minute's readings and their mean temperature.

    Minutes without readings repeat the mean before them, if the minutes with
    readings around them start at most ``gap`` seconds apart.
    Output: ``id, minute_start, readings, avg_temperature``.
    """
    time = F.col("timestamp")
    minute = F.coalesce(F.try_subtract(time, F.pmod(time, F.lit(60))), time)
    finite = "id IS NOT NULL AND timestamp IS NOT NULL AND abs(temperature) < double('Infinity')"
    minutes = (tables.sensor_readings(spark, tables_dir).where(finite).groupBy("id", minute.alias("first"))
               .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")))
    following = F.lead("first").over(Window.partitionBy("id").orderBy("first"))  # a sensor has one row a minute here
    filled = F.expr(f"if(try_subtract(following, first) <= {int(gap)}, sequence(first, following - 60, 60L), array(first))")
    series = minutes.withColumn("following", following).select("*", F.explode(filled).alias("minute_start")).select(
        "id", "minute_start", F.expr("if(minute_start = first, readings, 0L)").alias("readings"), "avg_temperature")
    return write_table(series, "sensor_minute_series", out_dir)


def sql_table_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, whether table ``sensor_tmp`` holds its latest finite temperature.

    ``status`` is ``missing`` (not in the table), ``no_reading`` (only there),
    ``current`` (all of its rows hold the latest temperature) or ``stale``.
    """
    latest = sqltable.latest_finite(tables.sensor_readings(spark, tables_dir)).withColumnRenamed("temp", "latest_temperature")
    stored = tables.sensor_tmp(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("table_rows"), F.count("temp").alias("filled"), F.min("temp").alias("low"), F.max("temp").alias("high"))
    current = (F.col("filled") == F.col("table_rows")) & (F.col("low") == F.col("latest_temperature")) & (F.col("high") == F.col("latest_temperature"))
    status = (F.when(F.col("table_rows").isNull(), "missing").when(F.col("latest_temperature").isNull(), "no_reading")
              .when(current, "current").otherwise("stale"))
    return latest.join(stored, "id", "full_outer").select(
        "id", F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"), "latest_temperature", status.alias("status"))


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished 15-second windows whose coldest reading came too late for them, with the temperature stored until then."""
    record = F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("timestamp").alias("ts"))
    too_late = F.col("class") == lateness.TOO_LATE
    coldest = lateness.classify(tables.complete_readings(spark, tables_dir)).groupBy("id", "window_end_ms").agg(
        F.min(F.when(~too_late, record)).alias("old"), F.min(F.when(too_late, record)).alias("new"))
    changed = coldest.where("new IS NOT NULL AND (old IS NULL OR new < old)")
    return changed.select("id", "window_end_ms", F.col("old.t").alias("old_temperature"), F.col("new.s").alias("seq"),
                          F.col("new.ts").alias("timestamp"), F.col("new.t").alias("temperature"))


def topic_partition_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition and minute of create time: records, retried duplicates and null values.

    A record is a duplicate if one at a lower offset of its partition has the
    same key and value.  Records are reduced to one row per content, partition
    and minute before their first offsets are compared.
    """
    minute = F.unix_millis("timestamp")
    records = tables.sensor_messages(spark, tables_dir).select(
        "topic", "partition", "offset", "key", "value", (minute - F.pmod(minute, F.lit(MINUTE_MS))).alias("minute_start_ms"))
    content = ["topic", "partition", "key", "value"]
    reduced = records.groupBy(*content, "minute_start_ms").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("own"))
    first = F.min("own").over(Window.partitionBy(*content))
    repeats = F.when(F.octet_length("value") > 0, F.col("n") - (F.col("own") == F.col("first")).cast("bigint")).otherwise(0)
    return reduced.withColumn("first", first).groupBy("topic", "partition", "minute_start_ms").agg(
        F.sum("n").alias("records"), F.sum(repeats).alias("retried_duplicates"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_values"))


def saved_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each sensor's count in the saved state of a stopped counting job, beside the last count that it wrote.

    ``folder`` is that of a keyed count (``resumable_keyed_count`` or
    ``keyed_state_running_count``).  It is only read, so the job can go on.
    """
    saved = epochs.latest(spark, f"{folder}/state", "seq long, id string, count long").select("id", F.col("count").alias("saved_count"))
    written = spark.read.parquet(f"{folder}/out").groupBy("id").agg(F.max("count").alias("written_count"))
    both = saved.join(written, "id", "full_outer").na.fill(0, ["saved_count", "written_count"])
    return both.withColumn("matches", F.col("saved_count") == F.col("written_count"))

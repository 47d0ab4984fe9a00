"""Jobs that run user-written logic and show data placement.

Each shows one adapter of :mod:`thermoflow.operators.udf` on the real
tables, with user logic that has a native twin elsewhere in the library,
so the adapter's result can be checked against it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import number_text, record_text
from thermoflow.functions.timecols import event_time_ms, window_end_ms
from thermoflow.operators import lateness, partitioning, prefix, routing, udf, windows
from thermoflow.plans.lines import good_lines
from thermoflow.session import run_folder
from thermoflow.sinks import custom, keyvalue
from thermoflow.sinks.folders import write_table
from thermoflow.sources import tables, topic

DEFAULT_PARALLELISM = 4


# ---------------------------------------------------------------- task context and placement

def _open_counter(ctx):
    """Per-task resource: a row counter, created before the task's first row."""
    return {"task": ctx.partitionId(), "rows": 0}


def _close_counter(resource):
    """Per-task teardown: the resource is released after the last row."""
    resource.clear()


def rich_map_partition_index(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARALLELISM,
                             out_dir: str | None = None) -> DataFrame:
    """Each good line's id and the index of the task (of ``n``) that mapped it."""
    good = good_lines(spark, tables_dir).select("seq", "id")

    def tag(batch: pd.DataFrame, resource, ctx) -> pd.DataFrame:
        resource["rows"] += len(batch)
        return pd.DataFrame({"seq": batch["seq"], "id": batch["id"],
                             "task_index": np.full(len(batch), resource["task"], dtype="int32")})

    tagged = udf.map_with_lifecycle(partitioning.shuffled(good, n), tag, "seq long, id string, task_index int",
                                    _open_counter, _close_counter)
    return write_table(tagged, "rich_map_partition_index", out_dir)


def shuffle_and_key_partitioning(spark: SparkSession, tables_dir: str, n: int = DEFAULT_PARALLELISM,
                                 out_dir: str | None = None) -> DataFrame:
    """Lines as read, after a round-robin shuffle, and after keying by parsed id, with partition indexes.

    Each of the three is written to its own folder.  Partitions of a large
    input are spread over several tasks each.
    """
    lines = tables.sensor_lines(spark, tables_dir, ["seq", "line"])
    tasks = partitioning.tasks_for(lines, n)
    read = partitioning.with_partition_index(partitioning.as_read(lines, tasks), n=n).select(
        F.lit("input").alias("branch"), "seq", F.col("line").alias("value"), "partition_index")
    spread = partitioning.with_partition_index(partitioning.shuffled(lines, tasks), n=n).select(
        F.lit("shuffle").alias("branch"), "seq", F.col("line").alias("value"), "partition_index")
    keyed = partitioning.with_partition_index(partitioning.by_key(good_lines(spark, tables_dir), tasks, "id"), n=n).select(
        F.lit("keyBy").alias("branch"), "seq", F.col("id").alias("value"), "partition_index")
    return write_table(read.unionByName(spread).unionByName(keyed), "shuffle_and_key_partitioning", out_dir, branch="branch")


def udf_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user map with open/close hooks: every line's length, with the task and attempt that measured it."""
    lines = tables.sensor_lines(spark, tables_dir, ["seq", "line"])

    def measure(batch: pd.DataFrame, resource, ctx) -> pd.DataFrame:
        resource["rows"] += len(batch)
        return pd.DataFrame({"seq": batch["seq"], "length": batch["line"].str.len().astype("int32"),
                             "task_index": np.full(len(batch), ctx.partitionId(), dtype="int32"),
                             "attempt": np.full(len(batch), ctx.attemptNumber(), dtype="int32")})

    return udf.map_with_lifecycle(tables.spread(lines, "seq"), measure,
                                  "seq long, length int, task_index int, attempt int",
                                  _open_counter, _close_counter)


# ---------------------------------------------------------------- user functions per row

def _threshold_tags(temperature: pd.Series) -> pd.Series:
    """User tag selector: ``['high']`` above 30 degrees, else ``['low']`` (NaN is not above)."""
    high = (temperature > routing.DEFAULT_THRESHOLD).fillna(False)
    return pd.Series([["high"] if h else ["low"] for h in high])


def udf_scalar_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings tagged by a user-written vectorised selector (a pandas UDF)."""
    tags = udf.scalar_udf(_threshold_tags, "array<string>")
    r = tables.sensor_readings(spark, tables_dir).where(F.col("temperature").isNotNull())
    return r.select("seq", "id", "temperature", tags(F.col("temperature")).alias("tags"))


def _split_words(rec):
    """User flat-map: one ``(line_id, position, word)`` per space-separated token."""
    line_id, value = rec
    if value == "":
        parts = [""]
    else:
        parts = value.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
    for i, w in enumerate(parts):
        yield (line_id, i, w)


def udtf_flatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user function returning zero or more rows per note line: its tokens with positions."""
    lines = tables.spread(tables.text_lines(spark, tables_dir), "line_id")
    return udf.flat_map(lines, _split_words, "line_id long, position int, word string", ["line_id", "value"])


def _max_with_latest_timestamp(acc: dict, row: dict) -> dict:
    """User reduce: greatest temperature so far (NaN above numbers), latest row's timestamp."""
    a, b = acc["temperature"], row["temperature"]
    if np.isnan(a) or np.isnan(b):
        best = float("nan")
    else:
        best = max(a, b)
    return {"temperature": best, "timestamp": row["timestamp"]}


def udf_ordered_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's readings folded in arrival order with a user reduce, every step emitted."""
    r = tables.complete_readings(spark, tables_dir)
    return udf.ordered_fold(r, "id", "seq", _max_with_latest_timestamp, ["timestamp", "temperature"],
                            "seq long, id string, timestamp long, temperature double")


class MeanAccumulator(udf.Accumulator):
    """User accumulator: (sum, count) of real temperatures, result their mean."""

    def create(self):
        return (0.0, 0)

    def add(self, acc, row):
        t = row["temperature"]
        return acc if t is None or np.isnan(t) else (acc[0] + t, acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return None if acc[1] == 0 else acc[0] / acc[1]


def udaf_accumulator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature per sensor and 15-second window through a user mergeable accumulator."""
    r = windows.with_window_end(tables.complete_readings(spark, tables_dir), windows.FIFTEEN_SECONDS_MS)
    return udf.aggregate_with(r, ["id", "window_end_ms"], MeanAccumulator(), ["temperature"],
                              "avg_temperature", "double")


def _count_window(key, start_ms, end_ms, rows) -> list[dict]:
    """User window function: the key, the window's bounds and its number of rows (streamed, not held)."""
    return [{"id": key, "window_start_ms": start_ms, "window_end_ms": end_ms, "count": sum(1 for _ in rows)}]


def udf_window_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user function over all rows of each sensor's 15-second window, given the bounds."""
    r = windows.with_window_end(tables.complete_readings(spark, tables_dir), windows.FIFTEEN_SECONDS_MS)
    return udf.apply_to_windows(r.select("id", "window_end_ms", "seq", "temperature"), "id", "window_end_ms",
                                windows.FIFTEEN_SECONDS_MS, _count_window,
                                "id string, window_start_ms long, window_end_ms long, count long")


# ---------------------------------------------------------------- sinks with user writers

def custom_sink_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings sent through a user writer (one connection per task), read back from the store."""
    store = run_folder(spark, "custom_sink_writer")
    custom.write_rows(tables.sensor_readings(spark, tables_dir), store)
    return custom.stored_rows(spark, store, "seq long, id string, timestamp long, temperature double, task int")


def fan_out_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parse of the landed lines feeding three sinks: record text, alerts and the latest value per id.

    The parsed readings are written once, and the three sinks fed from there;
    the result is what the three sinks hold.
    """
    folder = run_folder(spark, "fan_out_branches")
    parsed = write_table(good_lines(spark, tables_dir), "fan_out_branches", f"{folder}/parsed")
    parsed.select(F.col("seq").cast("string").alias("key"),
                  record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value")) \
        .write.parquet(f"{folder}/records")
    high = parsed.where(routing.is_high(F.col("temperature")))
    high.select(F.col("seq").cast("string").alias("key"),
                F.concat(F.lit("("), F.col("id"), F.lit(","), number_text(F.col("temperature")),
                         F.lit(",High Warning)")).alias("value")) \
        .write.parquet(f"{folder}/alerts")
    keyvalue.latest_fields(parsed).select(F.col("field").alias("key"), "value").write.parquet(f"{folder}/latest")
    return (spark.read.parquet(f"{folder}/records").withColumn("branch", F.lit("records"))
            .unionByName(spark.read.parquet(f"{folder}/alerts").withColumn("branch", F.lit("alerts")))
            .unionByName(spark.read.parquet(f"{folder}/latest").withColumn("branch", F.lit("latest")))
            .select("branch", "key", "value"))


# ---------------------------------------------------------------- event-time windows on the topic

def topic_event_window_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firings of the 15-second coldest-reading window over the topic, plus its late side output.

    Arrival order across partitions is (create time, partition, offset);
    delivered copies of one record are kept once.  The numbered readings are
    written once to the work folder, which cuts the lineage the firing log
    and the side output both read.  ``output`` is ``main`` for firings and
    ``late`` for too-late records.
    """
    records = topic.stored_records(spark, tables_dir).dropDuplicates(["partition", "offset"])
    good = topic.good_records(records).withColumn("arrival_ms", F.unix_millis("record_time"))
    # Records of one millisecond are a range of their own, as any number can share a few of them.
    numbered = prefix.running(good.select("arrival_ms", "partition", "offset", "id", "timestamp", "temperature"), [],
                              ["arrival_ms", "partition", "offset"], [prefix.count("seq")], rows_per_bucket=1)
    readings = write_table(numbered.select("seq", "id", "timestamp", "temperature"), "topic_event_window_min")
    fired, side = lateness.firings_and_side_output(readings)
    late = side.select(F.lit("late").alias("output"), "id",
                       window_end_ms(event_time_ms(F.col("timestamp")), lateness.WINDOW_MS).alias("window_end_ms"),
                       F.lit(None).cast("bigint").alias("fire_seq"), F.lit(None).cast("boolean").alias("late"),
                       "seq", "timestamp", "temperature")
    return fired.withColumn("output", F.lit("main")).unionByName(late)


def number_words(row: dict, state: dict) -> Iterator[dict]:
    """The words of a line, numbered on from the lines before."""
    for _, _, word in _split_words((row["line_id"], row["value"])):
        state["words"] = state.get("words", 0) + 1
        yield {"file_name": row["file_name"], "word_no": state["words"], "line_id": row["line_id"], "word": word}


def sql_table_function_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of each note file with their number in the file, by a user's flat map that SQL calls by name."""
    udf.table_function(spark, "number_words", number_words, "file_name string, word_no long, line_id long, word string")
    return spark.sql("""
        SELECT * FROM number_words(TABLE(SELECT file_name, line_no, line_id, value FROM {lines})
                                   PARTITION BY file_name ORDER BY (line_no, line_id))""", lines=tables.text_lines(spark, tables_dir))


def balanced_key_partitions(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Stored readings grouped by sensor into ``n`` partitions of nearly equal size: ``seq, id, partition_index``."""
    rows = tables.sensor_readings(spark, tables_dir).where("id IS NOT NULL").select("seq", "id")
    return partitioning.with_partition_index(partitioning.balanced(rows, n, "id"))

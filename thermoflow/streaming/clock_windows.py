"""Counts per key and tumbling window of a clock that the rows themselves move on, each window written when it closes.

Every source (a topic partition, or the one feed of landed lines) has a clock:
the latest time that any of its rows has.  A window closes when the clocks of
all sources have reached its end; it is written then and leaves the state.  Rows
that come later still count: they add a further part to the window.  What is
open at the end of the input is written by :func:`close_all`.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermoflow.functions.timecols import timestamp_ms, window_end_ms
from thermoflow.streaming import epochs

CLOCKS = "source string, latest_ms long"
WINDOWS = "id string, window_end_ms long, count long, closed boolean"


def count_windows(rows: DataFrame, folder: str, size_ms: int = 15_000) -> DataStreamWriter:
    """Count ``rows`` (``id, source, time``) per id and window; rows without an id only move the clock."""
    def step(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("id", F.col("source").cast("string").alias("source"), timestamp_ms(F.col("time")).alias("ms")).persist()
        try:
            earlier = epochs.previous(spark, f"{folder}/clocks", epoch, CLOCKS)
            latest = earlier.unionByName(batch.select("source", F.col("ms").alias("latest_ms")))
            epochs.write(latest.groupBy("source").agg(F.max("latest_ms").alias("latest_ms")), f"{folder}/clocks", epoch)
            clock = spark.read.parquet(f"{folder}/clocks/epoch={epoch}").agg(F.min("latest_ms")).first()[0]

            counts = batch.where("id IS NOT NULL").select("id", window_end_ms(F.col("ms"), size_ms).alias("window_end_ms"),
                                                          F.lit(1).cast("long").alias("count"))
            counts = counts.unionByName(still_open(spark, folder, epoch)).groupBy("id", "window_end_ms").agg(F.sum("count").alias("count"))
            closed = F.coalesce(F.col("window_end_ms") <= F.lit(clock), F.lit(False))
            epochs.write(counts.withColumn("closed", closed), f"{folder}/windows", epoch)
        finally:
            batch.unpersist()

    return rows.writeStream.foreachBatch(step)


def still_open(spark: SparkSession, folder: str, epoch: int, schema: str = WINDOWS) -> DataFrame:
    """The windows that were open when ``epoch`` began: none if the input had ended before it."""
    found = epochs.previous(spark, f"{folder}/windows", epoch, schema).where("NOT closed").drop("closed")
    return found.limit(0) if epochs.exists(spark, f"{folder}/ends", epoch - 1) else found


def close_all(spark: SparkSession, folder: str) -> None:
    """Write the windows that are open at the end of the input."""
    last = epochs.last(spark, f"{folder}/windows")
    if last is not None:
        epochs.write(spark.read.parquet(f"{folder}/windows/epoch={last}").where("NOT closed").drop("closed"), f"{folder}/ends", last)


def written(spark: SparkSession, folder: str) -> DataFrame:
    """All windows written so far, their parts added up: ``id, window_end_ms, count``."""
    parts = spark.createDataFrame([], WINDOWS).drop("closed")
    for table, wanted in (("windows", "closed"), ("ends", "true")):
        try:
            parts = parts.unionByName(spark.read.parquet(f"{folder}/{table}").where(wanted).select(*parts.columns))
        except AnalysisException:  # nothing has been written there yet
            pass
    return parts.groupBy("id", "window_end_ms").agg(F.sum("count").alias("count"))

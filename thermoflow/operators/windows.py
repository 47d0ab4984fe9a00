"""Keyed tumbling windows over event time or arrival time.

All of these are plain grouped aggregates on ``(key, window_end_ms)``:
Spark plans a partial aggregate before the shuffle, so a hot sensor is
combined map-side and never reaches one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.timecols import event_time_ms, window_end_ms
from thermoflow.operators.routing import DEFAULT_THRESHOLD, is_high

FIFTEEN_SECONDS_MS = 15_000


def with_window_end(df: DataFrame, size_ms: int, time_ms: Column | None = None) -> DataFrame:
    """Add ``window_end_ms``; by default event time is ``timestamp`` in seconds."""
    t = time_ms if time_ms is not None else event_time_ms(F.col("timestamp"))
    return df.withColumn("window_end_ms", window_end_ms(t, size_ms))


def coldest_per_window(readings: DataFrame, size_ms: int = FIFTEEN_SECONDS_MS,
                       key: str = "id") -> DataFrame:
    """The coldest whole reading per key and window; ties go to the lowest seq.

    ``min(struct(temperature, seq, timestamp))`` picks the row in one
    aggregate: temperature decides (Spark orders NaN above every number),
    then seq.
    """
    w = with_window_end(readings, size_ms)
    agg = w.groupBy(key, "window_end_ms").agg(
        F.min(F.struct("temperature", "seq", "timestamp")).alias("m"))
    return agg.select(key, "window_end_ms", F.col("m.seq").alias("seq"),
                      F.col("m.timestamp").alias("timestamp"), F.col("m.temperature").alias("temperature"))


def window_summary(readings: DataFrame, size_ms: int = FIFTEEN_SECONDS_MS, key: str = "id") -> DataFrame:
    """Readings per key and window, with min, max and mean of the real temperatures."""
    w = with_window_end(readings, size_ms)
    real = F.when(~F.isnan("temperature"), F.col("temperature"))
    return w.groupBy(key, "window_end_ms").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(real).alias("min_temperature"),
        F.max(real).alias("max_temperature"),
        F.avg(real).alias("avg_temperature"),
    )


def high_low_counts(readings: DataFrame, size_ms: int = FIFTEEN_SECONDS_MS,
                    threshold: float = DEFAULT_THRESHOLD, key: str = "id") -> DataFrame:
    """Per key and window, the number of high and of low readings."""
    w = with_window_end(readings, size_ms)
    high = F.when(is_high(F.col("temperature"), threshold), 1).otherwise(0)
    return (w.groupBy(key, "window_end_ms")
             .agg(F.sum(high).cast("bigint").alias("high_count"), F.count(F.lit(1)).alias("n"))
             .select(key, "window_end_ms", "high_count", (F.col("n") - F.col("high_count")).alias("low_count")))


def count_per_window(df: DataFrame, time_ms: Column, size_ms: int = FIFTEEN_SECONDS_MS,
                     key: str = "id") -> DataFrame:
    """Rows per key and tumbling window of ``time_ms`` (arrival or producer time)."""
    w = with_window_end(df, size_ms, time_ms)
    return w.groupBy(key, "window_end_ms").agg(F.count(F.lit(1)).alias("count"))

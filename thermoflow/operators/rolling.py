"""Per-record running aggregates of keyed readings.

Each operator emits one row per input row, in the spirit of a keyed
stream's rolling aggregate: a key's first row passes through unchanged and
every later row carries the aggregate so far.  Arrival order is ``seq``.
Temperatures compare numerically with NaN above every number, which is
Spark's own double ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermoflow.operators import prefix

R = prefix.DEFAULT_ROWS_PER_BUCKET


def rolling_max(readings: DataFrame, key: str = "id", order: str = "seq", rows_per_bucket: int = R) -> DataFrame:
    """Running maximum temperature; other fields stay those of the key's first row."""
    out = prefix.running(
        readings, [key], [order],
        [prefix.max_of("_max", F.col("temperature")), prefix.first_of("_first_ts", F.col("timestamp"))],
        rows_per_bucket=rows_per_bucket)
    return out.select(order, key, F.col("_first_ts").alias("timestamp"), F.col("_max").alias("temperature"))


def rolling_reduce_max(readings: DataFrame, key: str = "id", order: str = "seq",
                       rows_per_bucket: int = R) -> DataFrame:
    """Running maximum temperature paired with the current row's own timestamp."""
    out = prefix.running(readings, [key], [order], [prefix.max_of("_max", F.col("temperature"))],
                         rows_per_bucket=rows_per_bucket)
    return out.select(order, key, "timestamp", F.col("_max").alias("temperature"))


def rolling_max_by(readings: DataFrame, key: str = "id", order: str = "seq", rows_per_bucket: int = R) -> DataFrame:
    """The whole record holding the running maximum; the earliest wins ties.

    ``max(struct(temperature, -seq, timestamp))``: temperature decides and,
    among equal maxima, the smaller seq is the larger ``-seq``.
    """
    rec = F.struct(F.col("temperature").alias("t"), (-F.col(order)).alias("neg_seq"), F.col("timestamp").alias("ts"))
    out = prefix.running(readings, [key], [order], [prefix.max_of("_best", rec)], rows_per_bucket=rows_per_bucket)
    return out.select(order, key, (-F.col("_best.neg_seq")).alias("max_seq"),
                      F.col("_best.ts").alias("timestamp"), F.col("_best.t").alias("temperature"))


def keyed_running_count(df: DataFrame, key: str = "id", order: str = "seq", rows_per_bucket: int = R) -> DataFrame:
    """Number of the key's rows up to and including each row."""
    out = prefix.running(df, [key], [order], [prefix.count("count")], rows_per_bucket=rows_per_bucket)
    return out.select(order, key, F.col("count").cast("bigint").alias("count"))


def global_running_count(df: DataFrame, order: str = "seq", rows_per_bucket: int = R,
                         extra_order: list[str] | None = None) -> DataFrame:
    """Number of rows up to and including each row, over all keys.

    ``extra_order`` breaks ties of ``order``; together they must be unique.
    """
    cols = [order, *(extra_order or [])]
    out = prefix.running(df, [], cols, [prefix.count("count")], rows_per_bucket=rows_per_bucket)
    return out.select(*cols, F.col("count").cast("bigint").alias("count"))


def in_chunks(df: DataFrame, key: str, order: str, n: int, rows_per_bucket: int) -> DataFrame:
    """Rows with their number in their key (``_k``) and the ``_chunk`` in which their last ``n`` rows stand together.

    The bucketed running count numbers each key's rows, which are cut into
    chunks of ``rows_per_bucket``; the last ``n - 1`` rows of a chunk are copied
    into the next chunk as a halo, so no key needs a single task.  Halo copies
    are marked ``_halo``.
    """
    counted = prefix.running(df, [key], [order], [prefix.count("_k")], rows_per_bucket=rows_per_bucket)
    chunk = max(rows_per_bucket, n)
    counted = counted.withColumn("_chunk", F.floor((F.col("_k") - 1) / F.lit(chunk)).cast("bigint"))
    in_tail = F.pmod(F.col("_k") - 1, F.lit(chunk)) >= F.lit(chunk - (n - 1))
    copies = F.when(in_tail, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (counted.withColumn("_halo", F.explode(copies))
            .withColumn("_chunk", F.col("_chunk") + F.col("_halo").cast("bigint")))


def _last_rows_frame(df: DataFrame, key: str, order: str, n: int, rows_per_bucket: int):
    """Return ``(frame_df, window)`` so that ``agg.over(window)`` sees each row's last ``n`` rows."""
    return in_chunks(df, key, order, n, rows_per_bucket), Window.partitionBy(key, "_chunk").orderBy("_k").rowsBetween(-(n - 1), 0)


def last_n_values(readings: DataFrame, n: int = 10, key: str = "id", order: str = "seq",
                  value: str = "temperature", rows_per_bucket: int = R) -> DataFrame:
    """For every row, the key's last ``n`` values up to it, oldest first."""
    framed, w = _last_rows_frame(readings, key, order, n, rows_per_bucket)
    out = framed.withColumn("history", F.collect_list(F.col(value)).over(w))
    return out.where(~F.col("_halo")).select(order, key, "history")


def count_window_average(readings: DataFrame, size: int = 10, slide: int = 2, key: str = "id",
                         order: str = "seq", value: str = "temperature", rows_per_bucket: int = R) -> DataFrame:
    """Sliding count window: at every ``slide``-th row of a key, the mean of its last ``size`` values.

    Partial windows fire; rows between firings emit nothing.
    """
    framed, w = _last_rows_frame(readings, key, order, size, rows_per_bucket)
    out = framed.withColumn("avg_temperature", F.avg(F.col(value)).over(w))
    fired = out.where(~F.col("_halo") & (F.pmod(F.col("_k"), F.lit(slide)) == 0))
    return fired.select(key, order, "avg_temperature")

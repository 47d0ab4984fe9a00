"""A user's function on whole event-time windows of a stream, called once a window can get no more rows.

The watermark is the greatest event time of all earlier rows minus a delay, as
in :mod:`thermoflow.operators.lateness`.  A row is too late for its window when
the watermark has passed the window's end by the allowed lateness; then it goes
to a side output.  All other rows are kept until that moment comes for their
window.  What is open at the end of the input is worked out without being
closed, so a job that goes on later gives such a window its further rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermoflow.operators import lateness, udf
from thermoflow.streaming import epochs

WindowFunction = Callable[[object, int, int, Iterator[dict]], list[dict]]


def apply_when_closed(stream: DataFrame, folder: str, function: WindowFunction, schema: str) -> DataStreamWriter:
    """Call ``function(id, start_ms, end_ms, rows)`` for each closed window of readings ``seq, id, timestamp, temperature``."""
    def step(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        columns = batch.columns
        # The row with the greatest time so far comes first, so the watermark goes on from it.
        latest = epochs.previous(spark, f"{folder}/latest", epoch, batch.schema)
        classified = lateness.classify(batch.unionByName(latest)).where("seq >= 0").withColumn("too_late", F.col("class") == lateness.TOO_LATE)
        epochs.write(classified.select(*columns, "event_time_ms", "window_end_ms", "too_late"), f"{folder}/rows", epoch)
        rows = spark.read.parquet(f"{folder}/rows/epoch={epoch}")

        newest = latest.unionByName(rows.select(*columns)).groupBy().agg(F.max_by(F.struct(*columns), "timestamp").alias("row"))
        epochs.write(newest.where("row IS NOT NULL").select("row.*").withColumn("seq", F.lit(-1).cast("long")), f"{folder}/latest", epoch)

        reached = spark.read.parquet(f"{folder}/latest/epoch={epoch}").select(lateness.event_time_ms(F.col("timestamp"))).first()
        closed = F.lit(reached[0] - lateness.DELAY_MS if reached else None) >= F.col("window_end_ms") - 1 + lateness.LATENESS_MS
        held = epochs.previous(spark, f"{folder}/open", epoch, rows.drop("too_late").schema)
        held = held.unionByName(rows.where("NOT too_late").drop("too_late")).withColumn("closed", F.coalesce(closed, F.lit(False)))
        epochs.write(called(held.where("closed"), function, schema), f"{folder}/out", epoch)
        epochs.write(held.where("NOT closed").drop("closed"), f"{folder}/open", epoch)

    return stream.writeStream.foreachBatch(step)


def called(rows: DataFrame, function: WindowFunction, schema: str) -> DataFrame:
    """The function's rows for the windows of ``rows``, each read in the order of (timestamp, seq)."""
    return udf.apply_to_windows(rows, "id", "window_end_ms", lateness.WINDOW_MS, function, schema, ["timestamp", "seq"])


def results(spark: SparkSession, folder: str, function: WindowFunction, schema: str) -> DataFrame:
    """The function's rows for all windows, those still open at the end of the input included."""
    last = epochs.last(spark, f"{folder}/latest")
    found = spark.read.parquet(f"{folder}/out").drop("epoch")
    return found if last is None else found.unionByName(called(spark.read.parquet(f"{folder}/open/epoch={last}"), function, schema))


def side_output(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that came too late, unchanged."""
    return spark.read.parquet(f"{folder}/rows").where("too_late").select("seq", "id", "timestamp", "temperature")

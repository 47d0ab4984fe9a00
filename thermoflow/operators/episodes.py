"""Unbroken runs of readings, found without holding any sensor's readings together.

The readings that break a run are counted along each sensor's arrival order, so
all readings of one run share a count, and a run is a plain group.  Groups are
summarised before the shuffle, and a run that is cut anywhere adds up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.operators import prefix

PARTS = "id string, breaks long, start_seq long, end_seq long, readings long, peak_temperature double, broken boolean"


def runs(readings: DataFrame, high: Column, earlier: DataFrame, rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """The runs of ``high`` readings per ``id`` in ``seq`` order, in the columns of ``PARTS``.

    ``breaks`` numbers the gaps between a sensor's runs; ``broken`` says that
    a reading has ended the run.  A run that is not broken has no reading when
    the last reading was not high.  ``earlier`` holds the unbroken runs of the
    readings before these, one for each sensor, which may go on here.
    """
    rows = readings.select("seq", "id", "temperature", high.alias("high"), (~high).cast("long").alias("breaking"))
    going = earlier.select(F.lit(-1).cast("long").alias("seq"), "id", F.lit(None).cast("double").alias("temperature"),
                           F.lit(None).cast("boolean").alias("high"), F.col("breaks").alias("breaking"))
    counted = prefix.running(rows.unionByName(going), ["id"], ["seq"], [prefix.sum_of("breaks", F.col("breaking"))],
                             rows_per_bucket=rows_per_bucket)
    # A reading that is not high ends the run before it and opens the next one.
    sides = F.explode(F.when(~F.col("high"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("broken")
    seq, temperature = (F.when(F.col("high"), F.col(c)) for c in ("seq", "temperature"))
    parts = counted.select("id", "breaks", "high", "seq", "temperature", sides).select(
        "id", (F.col("breaks") - F.col("broken").cast("long")).alias("breaks"), seq.alias("start_seq"), seq.alias("end_seq"),
        F.coalesce(F.col("high").cast("long"), F.lit(0)).alias("readings"), temperature.alias("peak_temperature"), "broken")
    found = parts.unionByName(earlier.select(*parts.columns)).groupBy("id", "breaks").agg(
        F.min("start_seq").alias("start_seq"), F.max("end_seq").alias("end_seq"), F.sum("readings").alias("readings"),
        F.max("peak_temperature").alias("peak_temperature"), F.max("broken").alias("broken"))
    return found.where("readings > 0 OR NOT broken")

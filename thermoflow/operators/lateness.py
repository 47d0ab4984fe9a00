"""Watermarks, lateness classes and the firing log of event-time windows.

The batch model replays rows in arrival order (``seq``):

* the watermark before a row is the greatest event time of all earlier
  rows minus a delay; it spans every key and never decreases;
* a row whose window ends at ``e`` (ms, exclusive) is ``on_time`` while
  there is no watermark or ``wm < e - 1``; ``late_accepted`` while
  ``wm < e - 1 + lateness``; and ``too_late`` after that;
* a window fires once, on time, after the first row that lifts the
  watermark to ``e - 1`` (or at the end of input); each late-accepted row
  joins its window and fires it again at once.

The watermark is a global prefix maximum, computed with the bucketed
prefix of :mod:`thermoflow.operators.prefix`, so no step puts all rows on
one task.  Classification is then a per-row projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.timecols import event_time_ms, window_end_ms
from thermoflow.operators import prefix
from thermoflow.session import checkpoint_root

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"

# Defaults of the event-time window job: 15 s windows, 2 s delay, 60 s lateness.
WINDOW_MS = 15_000
DELAY_MS = 2_000
LATENESS_MS = 60_000

R = prefix.DEFAULT_ROWS_PER_BUCKET


def with_watermark(df: DataFrame, delay_ms: int = DELAY_MS, order: str = "seq", time_col: str = "event_time_ms",
                   rows_per_bucket: int = R) -> DataFrame:
    """Add ``max_before`` (greatest earlier event time) and ``watermark_ms``.

    Both are null for the first row in ``order``.
    """
    out = prefix.running(df, [], [order], [prefix.max_of("max_before", F.col(time_col))],
                         inclusive=False, rows_per_bucket=rows_per_bucket)
    return out.withColumn("watermark_ms", F.col("max_before") - F.lit(delay_ms))


def lateness_class(watermark: F.Column, end_ms: F.Column, lateness_ms: int = LATENESS_MS) -> F.Column:
    """``on_time``, ``late_accepted`` or ``too_late`` for a row whose window ends at ``end_ms``."""
    return (F.when(watermark.isNull() | (watermark < end_ms - 1), F.lit(ON_TIME))
             .when(watermark < end_ms - 1 + F.lit(lateness_ms), F.lit(LATE_ACCEPTED))
             .otherwise(F.lit(TOO_LATE)))


def classify(readings: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
             lateness_ms: int = LATENESS_MS, rows_per_bucket: int = R) -> DataFrame:
    """Label every reading with its window end, the watermark before it and its class.

    Input columns: ``seq, id, timestamp`` (epoch seconds) and any others;
    the output adds ``event_time_ms, window_end_ms, watermark_ms, class``.
    """
    timed = readings.withColumn("event_time_ms", event_time_ms(F.col("timestamp")))
    timed = timed.withColumn("window_end_ms", window_end_ms(F.col("event_time_ms"), window_ms))
    marked = with_watermark(timed, delay_ms, rows_per_bucket=rows_per_bucket)
    return marked.withColumn("class", lateness_class(F.col("watermark_ms"), F.col("window_end_ms"), lateness_ms))


def fire_points(ends: DataFrame, rows: DataFrame, delay_ms: int, rows_per_bucket: int = R) -> DataFrame:
    """``window_end_ms, fire_seq``: for each of the ``ends``, the seq of the row that fires it on time.

    That row is the first in arrival order (``seq``) whose ``event_time_ms``
    reaches ``e - 1 + delay``; the lookup is a suffix minimum of seq over event
    time (descending), again through the bucketed prefix, so no pairs of rows
    and ends are formed.  It runs over distinct times, so an odd time far from
    the others only adds a range of its own.  Ends that no row reaches get a
    null fire seq.
    """
    per_time = (rows.groupBy("event_time_ms").agg(F.min("seq").alias("mseq"))
                .select((-F.col("event_time_ms")).alias("_ord"), F.lit(0).alias("_typ"),
                        F.col("mseq"), F.lit(None).cast("bigint").alias("window_end_ms")))
    probes = (ends.select("window_end_ms").distinct()
              .select((-(F.col("window_end_ms") - 1 + F.lit(delay_ms))).alias("_ord"), F.lit(1).alias("_typ"),
                      F.lit(None).cast("bigint").alias("mseq"), F.col("window_end_ms")))
    probe = prefix.running(per_time.unionByName(probes), [], ["_ord", "_typ"],
                           [prefix.min_of("fire_seq", F.col("mseq"))], rows_per_bucket=rows_per_bucket)
    return probe.where(F.col("_typ") == 1).select("window_end_ms", "fire_seq")


def firings(readings: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
            lateness_ms: int = LATENESS_MS, rows_per_bucket: int = R) -> DataFrame:
    """Every firing of the keyed event-time minimum window (see :func:`firings_and_side_output`)."""
    return firings_and_side_output(readings, window_ms, delay_ms, lateness_ms, rows_per_bucket)[0]


def firings_and_side_output(readings: DataFrame, window_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS,
                            lateness_ms: int = LATENESS_MS, rows_per_bucket: int = R) -> tuple[DataFrame, DataFrame]:
    """Every firing of the keyed event-time minimum window.

    One row per firing: ``id, window_end_ms, fire_seq, late`` and the
    ``seq, timestamp, temperature`` of the window's coldest row so far
    (lowest seq on ties, NaN above numbers).  ``fire_seq`` is the seq of the
    row that caused the firing, null for a firing at the end of input.  The
    side output holds the too-late rows unchanged (``seq, id, timestamp,
    temperature``).  Both come from one classification of the rows.
    """
    c = classify(readings, window_ms, delay_ms, lateness_ms, rows_per_bucket).select(
        "seq", "id", "timestamp", "temperature", "event_time_ms", "window_end_ms", "class")
    # Three branches read the classified rows; checkpoint them once to the shared
    # checkpoint folder so the watermark is computed a single time.
    checkpoint_root(readings.sparkSession)
    c = c.checkpoint(eager=True)
    rec = F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("timestamp").alias("ts"))

    on_time = (c.where(F.col("class") == ON_TIME)
                .groupBy("id", "window_end_ms").agg(F.min(rec).alias("first_min")))

    on_time_firings = on_time.join(fire_points(on_time, c, delay_ms, rows_per_bucket), "window_end_ms", "left").select(
        "id", "window_end_ms", "fire_seq", F.lit(False).alias("late"), F.col("first_min").alias("m"))

    late = c.where(F.col("class") == LATE_ACCEPTED).withColumn("_rec", rec)
    late_running = prefix.running(late, ["id", "window_end_ms"], ["seq"],
                                  [prefix.min_of("_run_min", F.col("_rec"))], rows_per_bucket=rows_per_bucket)
    late_firings = late_running.join(on_time, ["id", "window_end_ms"], "left").select(
        "id", "window_end_ms", F.col("seq").alias("fire_seq"), F.lit(True).alias("late"),
        F.least(F.col("_run_min"), F.col("first_min")).alias("m"))

    both = on_time_firings.unionByName(late_firings)
    fired = both.select("id", "window_end_ms", "fire_seq", "late",
                        F.col("m.s").alias("seq"), F.col("m.ts").alias("timestamp"), F.col("m.t").alias("temperature"))
    side = c.where(F.col("class") == TOO_LATE).select("seq", "id", "timestamp", "temperature")
    return fired, side


def audit(classified: DataFrame) -> DataFrame:
    """Per key, the number of rows in each lateness class."""
    def n(cls):
        return F.sum(F.when(F.col("class") == cls, 1).otherwise(0)).cast("bigint").alias(cls)
    return classified.groupBy("id").agg(n(ON_TIME), n(LATE_ACCEPTED), n(TOO_LATE))

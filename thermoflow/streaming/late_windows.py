"""Streaming event-time minimum windows with allowed lateness and a late side output.

The watermark spans all keys and advances after every row, so the operator
works on whole micro-batches (contiguous, increasing seq ranges) with the
batch operators of :mod:`thermoflow.operators.lateness`, carrying three
small tables between batches:

* ``max``    the greatest event time seen so far (one row);
* ``open``   windows holding on-time rows that have not fired yet, with
  their coldest row;
* ``active`` windows that fired and can still take late rows, with their
  coldest row so far; a window leaves once the watermark passes its end
  plus the allowed lateness.

Every output and state table is written under the micro-batch's epoch and
overwritten when Spark replays that epoch, so a restart from the
checkpoint gives the same result as an uninterrupted run.  When the input
ends, :func:`flush` fires the windows still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.timecols import event_time_ms, window_end_ms
from thermoflow.operators import lateness, prefix
from thermoflow.sinks.folders import side_by_side
from thermoflow.streaming import epochs

REC = "struct<t:double,s:bigint,ts:bigint>"
# Epoch label of the firings made when the input ends.
END_EPOCH = 1 << 62


def _rec() -> F.Column:
    return F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("timestamp").alias("ts"))


def _latest_state(spark: SparkSession, folder: str, name: str, epoch: int, schema: str) -> DataFrame:
    """The state table ``name`` written by the latest epoch before ``epoch`` (empty if none)."""
    return epochs.previous(spark, f"{folder}/state/{name}", epoch, schema)


def _save(df: DataFrame, folder: str, name: str, epoch: int) -> None:
    epochs.write(df, f"{folder}/state/{name}", epoch)


def process_batch(batch: DataFrame, epoch: int, folder: str, window_ms: int = lateness.WINDOW_MS,
                  delay_ms: int = lateness.DELAY_MS, lateness_ms: int = lateness.LATENESS_MS) -> None:
    """Advance the operator by one micro-batch of readings ``seq, id, timestamp, temperature``."""
    spark = batch.sparkSession
    win_schema = f"id string, window_end_ms bigint, m {REC}"
    prev_max = _latest_state(spark, folder, "max", epoch, "max_t bigint").agg(F.max("max_t")).first()[0]
    open_prev = _latest_state(spark, folder, "open", epoch, win_schema)
    active_prev = _latest_state(spark, folder, "active", epoch, win_schema)

    # Each class of rows gets files of its own, as most steps read only one class.
    stage = f"{folder}/stage/epoch={epoch}"
    with epochs.computed_once(batch.select("seq", "id", "timestamp", "temperature")) as rows, side_by_side(spark):
        timed = (rows.withColumn("event_time_ms", event_time_ms(F.col("timestamp")))
                 .withColumn("window_end_ms", window_end_ms(F.col("event_time_ms"), window_ms)))
        marked = prefix.running(timed, [], ["seq"], [prefix.max_of("max_before", F.col("event_time_ms"))],
                                inclusive=False)
        before = F.greatest(F.col("max_before"), F.lit(prev_max).cast("bigint"))
        classified = marked.select(*timed.columns, lateness.lateness_class(
            before - F.lit(delay_ms), F.col("window_end_ms"), lateness_ms).alias("class"))
        classified.write.mode("overwrite").partitionBy("class").parquet(stage)
    c = spark.read.schema(classified.schema).parquet(stage)

    # Windows holding on-time rows: state plus this batch, with their coldest row.
    on_time_b = c.where(F.col("class") == lateness.ON_TIME).groupBy("id", "window_end_ms") \
        .agg(F.min(_rec()).alias("m_b"))
    candidates = (open_prev.join(on_time_b, ["id", "window_end_ms"], "full_outer")
                  .select("id", "window_end_ms", F.least("m", "m_b").alias("m")))

    # When a window fires depends on times alone, so one row for each event time is enough.
    times = c.groupBy("event_time_ms", "window_end_ms").agg(
        F.min("seq").alias("seq"), F.bool_or(F.col("class") == lateness.ON_TIME).alias("on_time"))
    joined = f"{folder}/joined/epoch={epoch}"
    with epochs.computed_once(times) as times:
        batch_max = times.agg(F.max("event_time_ms")).first()[0]
        ends = times.where("on_time").select("window_end_ms").unionByName(open_prev.select("window_end_ms"))
        # The first row of this batch whose event time reaches end - 1 + delay fires the window.
        with_fire = candidates.join(lateness.fire_points(ends, times, delay_ms), "window_end_ms", "left")
        # Firings, open and active windows all derive from these, so they are written once.
        with_fire.write.mode("overwrite").parquet(joined)
    with_fire = spark.read.parquet(joined)

    known = [v for v in (prev_max, batch_max) if v is not None]
    new_max = max(known) if known else None
    wm_end = None if new_max is None else new_max - delay_ms

    fired_now = with_fire.where(F.col("fire_seq").isNotNull())
    still_open = with_fire.where(F.col("fire_seq").isNull()).select("id", "window_end_ms", "m")

    on_time_firings = fired_now.select("id", "window_end_ms", "fire_seq", F.lit(False).alias("late"), "m")

    # Late rows refire their window with the coldest row so far.  A window fires on time once, so it has one seed.
    seeds = active_prev.unionByName(fired_now.select("id", "window_end_ms", "m")).withColumnRenamed("m", "seed")
    late = c.where(F.col("class") == lateness.LATE_ACCEPTED).withColumn("_rec", _rec())
    late_running = prefix.running(late, ["id", "window_end_ms"], ["seq"], [prefix.min_of("_run", F.col("_rec"))])
    late_firings = late_running.join(seeds, ["id", "window_end_ms"], "left").select(
        "id", "window_end_ms", F.col("seq").alias("fire_seq"), F.lit(True).alias("late"),
        F.least("_run", "seed").alias("m"))

    firings = on_time_firings.unionByName(late_firings).select(
        "id", "window_end_ms", "fire_seq", "late",
        F.col("m.s").alias("seq"), F.col("m.ts").alias("timestamp"), F.col("m.t").alias("temperature"))
    firings.write.mode("overwrite").parquet(f"{folder}/out/epoch={epoch}")
    c.where(F.col("class") == lateness.TOO_LATE).select("seq", "id", "timestamp", "temperature") \
        .write.mode("overwrite").parquet(f"{folder}/late/epoch={epoch}")

    late_mins = late.groupBy("id", "window_end_ms").agg(F.min("_rec").alias("lm"))
    if wm_end is not None:  # few windows can still take late rows, so the others are left out before the join
        takes_late = F.col("window_end_ms") > F.lit(wm_end + 1 - lateness_ms)
        seeds, late_mins = seeds.where(takes_late), late_mins.where(takes_late)
    active = (seeds.join(late_mins, ["id", "window_end_ms"], "full_outer")
              .select("id", "window_end_ms", F.least("seed", "lm").alias("m")))
    _save(spark.createDataFrame([(new_max,)], "max_t bigint"), folder, "max", epoch)
    _save(still_open, folder, "open", epoch)
    _save(active, folder, "active", epoch)


def flush(spark: SparkSession, folder: str) -> None:
    """At the end of input, fire every window still open (fire seq null)."""
    final = _latest_state(spark, folder, "open", END_EPOCH, f"id string, window_end_ms bigint, m {REC}")
    final.select("id", "window_end_ms", F.lit(None).cast("bigint").alias("fire_seq"), F.lit(False).alias("late"),
                 F.col("m.s").alias("seq"), F.col("m.ts").alias("timestamp"), F.col("m.t").alias("temperature")) \
        .write.mode("overwrite").parquet(f"{folder}/out/epoch={END_EPOCH}")


def firings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/out").drop("epoch")


def side_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/late").drop("epoch")

from pyspark.sql import functions as F

from thermoflow.functions.timecols import event_time_ms, window_end_ms


def test_farthest_times_do_not_stop_a_job(spark):
    """Timestamps at both ends of the 64-bit range are made up for the test."""
    times = [0, 1772438400, -5, None, 2 ** 63 - 1, -(2 ** 63)]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    found = df.select(event_time_ms(F.col("t")).alias("ms"), window_end_ms(event_time_ms(F.col("t")), 15_000).alias("end")).collect()
    assert [r.ms for r in found] == [0, 1772438400000, -5000, None, 9 * 10 ** 18, -9 * 10 ** 18]
    assert all(r.end > r.ms for r in found if r.ms is not None)

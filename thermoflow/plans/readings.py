"""Jobs over stored or parsed readings: rendering, routing, windows, running aggregates, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.timecols import event_time_ms
from thermoflow.functions.text import labelled, record_text
from thermoflow.functions.timecols import DAY_MS, timestamp_ms
from thermoflow.operators import lateness, prefix, rolling, routing, windows
from thermoflow.plans.lines import good_lines
from thermoflow.sinks.folders import write_table, write_text
from thermoflow.sources import tables

# ---------------------------------------------------------------- rendering


def format_reading_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record text of every stored reading; missing values are written ``null``."""
    r = tables.sensor_readings(spark, tables_dir)
    return r.select("seq", record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("text"))


def labelled_text_sink(spark: SparkSession, tables_dir: str, label: str = "data", out_dir: str | None = None) -> DataFrame:
    """Every reading written to a text folder as ``label> record text`` (no prefix for an empty label)."""
    r = tables.sensor_readings(spark, tables_dir)
    text = labelled(label, record_text(F.col("id"), F.col("timestamp"), F.col("temperature"))).alias("text")
    return write_text(r.select("seq", text), "labelled_text_sink", out_dir)


def collection_source_print(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete readings numbered by their 0-based position in arrival order, printed with label ``data``.

    The position is the global running count minus one, computed on the
    cluster, so the readings never travel through the driver as a list.
    """
    r = tables.complete_readings(spark, tables_dir)
    out = prefix.running(r, [], ["seq"], [prefix.count("count")])
    return out.select((F.col("count") - 1).cast("bigint").alias("position"), "id", "timestamp", "temperature",
                      labelled("data", record_text(F.col("id"), F.col("timestamp"), F.col("temperature")))
                      .alias("text"))


# ---------------------------------------------------------------- routing


def threshold_tags(spark: SparkSession, tables_dir: str, threshold: float = routing.DEFAULT_THRESHOLD) -> DataFrame:
    """Every reading with a temperature, tagged ``high`` above the threshold, else ``low``."""
    return routing.tag_readings(tables.sensor_readings(spark, tables_dir), threshold)


def select_high_readings(spark: SparkSession, tables_dir: str, threshold: float = routing.DEFAULT_THRESHOLD,
                         wanted=(routing.HIGH,)) -> DataFrame:
    """The branch of tagged readings whose tag is wanted (by default only ``high``)."""
    tagged = routing.tag_readings(tables.sensor_readings(spark, tables_dir), threshold)
    return routing.select_tags(tagged, wanted).select("seq", "id", "timestamp", "temperature")


def threshold_split_select(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed lines split at the threshold into ``high``, ``low`` and ``all`` branches, each in its own folder."""
    rows = routing.split_branches(good_lines(spark, tables_dir)).select("branch", "seq", "id", "timestamp", "temperature")
    return write_table(rows, "threshold_split_select", out_dir, branch="branch")


def threshold_connect_warnings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed lines as ``High Warning`` or ``Normal`` rows, merged into one table."""
    rows = routing.connect_warnings(good_lines(spark, tables_dir)).select("seq", "id", "temperature", "status")
    return write_table(rows, "threshold_connect_warnings", out_dir)


def connect_mixed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High readings keep their temperature (``high warning``); low ones lose it (``normal``)."""
    r = tables.sensor_readings(spark, tables_dir).where(F.col("temperature").isNotNull())
    return routing.connect_mixed(r).select("seq", "id", "temperature", "status")


# ---------------------------------------------------------------- windows


def event_window_min_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest whole reading per sensor and 15-second event-time window, however late it arrived."""
    return windows.coldest_per_window(tables.complete_readings(spark, tables_dir), windows.FIFTEEN_SECONDS_MS)


def events_readings_day_window_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest reading per sensor and UTC day, over readings derived from ``events``."""
    r = tables.readings_from_events(spark, tables_dir).where(F.col("temperature").isNotNull())
    return windows.coldest_per_window(r, DAY_MS)


def sensor_window_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 15-second window: readings, and min, max, mean of the real temperatures."""
    r = tables.sensor_readings(spark, tables_dir).where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    return windows.window_summary(r)


def high_low_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and 15-second window, the number of high and of low readings."""
    return windows.high_low_counts(tables.complete_readings(spark, tables_dir))


def arrival_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines per parsed id and 15-second window of the arrival clock (batch)."""
    good = good_lines(spark, tables_dir, keep=("seq", "arrived_at"))
    return windows.count_per_window(good, timestamp_ms(F.col("arrived_at")))


# ---------------------------------------------------------------- running aggregates


def rolling_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the running maximum after every reading, with the key's first timestamp."""
    return rolling.rolling_max(tables.complete_readings(spark, tables_dir))


def rolling_max_by_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, after every reading, the earliest whole reading holding the maximum so far."""
    return rolling.rolling_max_by(tables.complete_readings(spark, tables_dir))


def rolling_reduce_max_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the maximum so far paired with the current reading's own timestamp."""
    return rolling.rolling_reduce_max(tables.complete_readings(spark, tables_dir))


def file_rolling_max(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running maximum per parsed id over landed lines, keeping the key's first timestamp, written as a table."""
    return write_table(rolling.rolling_max(good_lines(spark, tables_dir)), "file_rolling_max", out_dir)


def file_rolling_reduce(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running maximum per parsed id over landed lines, with each line's own timestamp, written as a table."""
    return write_table(rolling.rolling_reduce_max(good_lines(spark, tables_dir)), "file_rolling_reduce", out_dir)


def keyed_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored reading with an id, the number of its sensor's readings so far."""
    r = tables.sensor_readings(spark, tables_dir).where(F.col("id").isNotNull()).select("seq", "id")
    return rolling.keyed_running_count(r)


def keyed_last_n_values(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For every reading, its sensor's last ``n`` temperatures, oldest first."""
    r = tables.sensor_readings(spark, tables_dir).where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
    return rolling.last_n_values(r.select("seq", "id", "temperature"), n)


def count_window_avg_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each sensor's last ten temperatures at its every second reading."""
    r = tables.sensor_readings(spark, tables_dir).where(F.col("id").isNotNull() & F.col("temperature").isNotNull())
    return rolling.count_window_average(r.select("seq", "id", "temperature"))


# ---------------------------------------------------------------- watermarks and late data


def watermark_bounded(spark: SparkSession, tables_dir: str, delay_ms: int = lateness.DELAY_MS) -> DataFrame:
    """Event time and the bounded-out-of-orderness watermark before every reading."""
    r = tables.sensor_readings(spark, tables_dir).where(F.col("timestamp").isNotNull())
    r = r.select("seq", "id", event_time_ms(F.col("timestamp")).alias("event_time_ms"))
    marked = lateness.with_watermark(r, delay_ms)
    behind = F.coalesce(F.col("event_time_ms") <= F.col("watermark_ms"), F.lit(False))
    return marked.select("seq", "id", "event_time_ms", "watermark_ms", behind.alias("behind"))


def watermark_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watermark for input assumed in time order (1 ms behind the greatest time), with violations flagged."""
    r = tables.sensor_readings(spark, tables_dir).where(F.col("timestamp").isNotNull())
    r = r.select("seq", "id", event_time_ms(F.col("timestamp")).alias("event_time_ms"))
    marked = lateness.with_watermark(r, 1)
    out_of_order = F.coalesce(F.col("event_time_ms") < F.col("max_before"), F.lit(False))
    return marked.select("seq", "id", "event_time_ms", "watermark_ms", out_of_order.alias("out_of_order"))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness.classify(tables.complete_readings(spark, tables_dir))


def lateness_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete reading labelled on_time, late_accepted or too_late (15 s windows, 2 s delay, 60 s lateness)."""
    return _classified(spark, tables_dir).select("seq", "id", "timestamp", "window_end_ms", "watermark_ms", "class")


def late_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings too late for their window even with the allowed lateness, unchanged."""
    c = _classified(spark, tables_dir)
    return c.where(F.col("class") == lateness.TOO_LATE).select("seq", "id", "timestamp", "temperature")


def late_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, how many readings were on time, late but accepted, or too late."""
    return lateness.audit(_classified(spark, tables_dir))


def allowed_lateness_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every firing of the 15-second coldest-reading window with 2 s delay and 60 s allowed lateness."""
    return lateness.firings(tables.complete_readings(spark, tables_dir))


def landed_lines_late_firings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firings of the 15-second coldest-reading window over the good landed lines, in arrival order (batch)."""
    return lateness.firings(good_lines(spark, tables_dir))

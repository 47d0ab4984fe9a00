"""Jobs over landed reading lines: reading, parsing, quality reports, exports.

Each job takes ``(spark, tables_dir)`` and returns its result DataFrame; the
folder-writing forms live beside them and take explicit output paths.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.timecols import event_time_ms
from thermoflow.functions import parse
from thermoflow.functions.text import record_text, split_dropping_trailing
from thermoflow.session import run_folder
from thermoflow.sinks.folders import side_by_side, write_table, write_text
from thermoflow.sources import tables

DEFAULT_PREFIX = "sensor_1"


def utf16_length(col: F.Column) -> F.Column:
    """Length in UTF-16 code units, as Java's ``String.length`` counts."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / F.lit(2)).cast("int")


def text_file_source_print(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every landed line, good or bad, written unchanged to a text folder: ``seq, source_file, line``."""
    return write_text(tables.sensor_lines(spark, tables_dir, ["seq", "source_file", "line"]),
                      "text_file_source_print", out_dir, "line")


def line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of every raw line in UTF-16 code units (a trailing CR counts)."""
    lines = tables.sensor_lines(spark, tables_dir, ["seq", "line"])
    return lines.select("seq", utf16_length(F.col("line")).alias("length"))


def line_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated field of every raw line, with its 0-based position."""
    lines = tables.spread(tables.sensor_lines(spark, tables_dir, ["seq", "line"]), "seq")
    return lines.select("seq", F.posexplode(split_dropping_trailing(F.col("line"), ",")).alias("position", "field")) \
        .select("seq", F.col("position").cast("int").alias("position"), "field")


def lines_with_prefix(spark: SparkSession, tables_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Raw lines that begin with ``prefix``, compared literally (the filter reaches the Parquet scan)."""
    lines = tables.sensor_lines(spark, tables_dir, ["seq", "line"])
    return lines.where(F.col("line").startswith(prefix))


def fanout_rows(lines: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Three branches from one scan: ``map`` (length), ``flatMap`` (fields), ``filter`` (prefix).

    Each line is turned into an array of branch rows and exploded once, so
    the input is read a single time however many branches there are.
    """
    line = F.col("line")
    fields = split_dropping_trailing(line, ",")
    row_type = "struct<branch:string,position:int,value:string>"
    mapped = F.array(F.struct(F.lit("map").alias("branch"), F.lit(None).cast("int").alias("position"),
                              utf16_length(line).cast("string").alias("value")))
    flat = F.transform(fields, lambda x, i: F.struct(F.lit("flatMap").alias("branch"), i.cast("int").alias("position"),
                                                     x.alias("value")))
    kept = F.when(line.startswith(prefix),
                  F.array(F.struct(F.lit("filter").alias("branch"), F.lit(None).cast("int").alias("position"),
                                   line.alias("value")))).otherwise(F.array().cast(f"array<{row_type}>"))
    rows = lines.select("seq", F.explode(F.concat(mapped.cast(f"array<{row_type}>"), flat.cast(f"array<{row_type}>"),
                                                  kept)).alias("r"))
    return rows.select(F.col("r.branch").alias("branch"), "seq", F.col("r.position").alias("position"),
                       F.col("r.value").alias("value"))


def line_transform_fanout(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Line lengths, comma fields and prefixed lines of one scan, each branch written to its own folder."""
    rows = fanout_rows(tables.spread(tables.sensor_lines(spark, tables_dir, ["seq", "line"]), "seq"))
    return write_table(rows, "line_transform_fanout", out_dir, branch="branch")


def parsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with the parse verdict: ``seq, source_file, line, reason, id, timestamp, temperature``."""
    lines = tables.spread(tables.sensor_lines(spark, tables_dir, ["seq", "source_file", "line"]), "seq")
    return parse.with_parsed(lines, "line")


def good_lines(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Readings from the lines that parse: ``keep + (id, timestamp, temperature)``."""
    lines = tables.spread(tables.sensor_lines(spark, tables_dir, list(dict.fromkeys([*keep, "line"]))), "seq")
    return parse.good_readings(lines, "line", keep)


def bulk_ingest_sensor_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed readings from every line that parses: ``seq, source_file, id, timestamp, temperature``.

    They are what the readings table in ``out_dir`` holds after the job; lines
    that do not parse go to the quarantine table beside it.
    """
    out_dir = out_dir or f"{run_folder(spark, 'bulk_ingest_sensor_lines')}/tables"
    ingest_to_tables(parsed_lines(spark, tables_dir), out_dir)
    return ingested(spark, out_dir, "readings").select("seq", "source_file", "id", "timestamp", "temperature")


def quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that fail the parse rule, unchanged, with seq, source file and reason."""
    lines = tables.spread(tables.sensor_lines(spark, tables_dir, ["seq", "source_file", "line"]), "seq")
    return parse.bad_lines(lines, "line", keep=("seq", "source_file"))


INGESTED = "seq bigint, source_file string, id string, timestamp bigint, temperature double, line string, reason string, `table` string"


def ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The ``readings`` or the ``quarantine`` table that :func:`ingest_to_tables` keeps in ``out_dir``."""
    return spark.read.schema(INGESTED).parquet(out_dir).where(F.col("table") == table)


def ingest_to_tables(parsed: DataFrame, out_dir: str) -> None:
    """Append parsed lines to the tables in ``out_dir``: ``table=readings`` and ``table=quarantine``.

    Both are written by one pass that commits as a whole.  Landing files that
    are in either table already are skipped, so a rerun never repeats them.
    """
    good = F.col("reason").isNull()
    rows = parsed.select("seq", "source_file", "id", "timestamp", "temperature", F.when(~good, F.col("line")).alias("line"),
                         "reason", F.when(good, "readings").otherwise("quarantine").alias("table"))
    try:
        seen = parsed.sparkSession.read.schema(INGESTED).parquet(out_dir).select(F.col("source_file").alias("seen")).distinct()
        rows = rows.join(seen, F.col("source_file").eqNullSafe(F.col("seen")), "left_anti")
    except AnalysisException:  # nothing has been ingested yet
        pass
    with side_by_side(parsed.sparkSession):
        rows.write.mode("append").partitionBy("table").parquet(out_dir)


def parse_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad lines per landing file and first failing check."""
    return (quarantine_lines(spark, tables_dir)
            .groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("bad_lines")))


def sensor_row_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines per parsed id and their share of all good lines (a key-skew profile).

    The total is an uncorrelated scalar subquery over the per-id counts,
    evaluated once and inlined; it shares the counting shuffle with the main
    query, so the lines are parsed once and no row is paired with anything.
    """
    good = good_lines(spark, tables_dir, keep=("seq",)).select("id")
    per_id = good.groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    total = per_id.agg(F.sum("rows")).scalar()
    return per_id.select("id", "rows", (F.col("rows") / total).cast("double").alias("share"))


def bulk_export_formatted_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record text of every line that parses, written to a text folder: ``seq, text``."""
    good = good_lines(spark, tables_dir)
    text = record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("text")
    return write_text(good.select("seq", text), "bulk_export_formatted_readings", out_dir)


def watermark_delay_profile(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per parsed id, how late good lines arrive after their event time, for choosing a watermark delay.

    ``delay_ms = arrived_at - timestamp * 1000``.  Output: ``id, rows``, the
    50th, 95th and 99th delay percentiles (approximate, mergeable sketches,
    so a hot sensor is combined map-side), the greatest delay, the share of
    lines more than 2 s late, and the share arriving before their event time.
    """
    good = good_lines(spark, tables_dir, keep=("seq", "arrived_at"))
    delay = (F.unix_millis("arrived_at") - event_time_ms(F.col("timestamp"))).alias("delay_ms")
    d = good.select("id", delay)
    pct = F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy)
    agg = d.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), pct.alias("p"), F.max("delay_ms").alias("max_delay_ms"),
        F.avg(F.when(F.col("delay_ms") > 2000, 1.0).otherwise(0.0)).alias("late_share_2s"),
        F.avg(F.when(F.col("delay_ms") < 0, 1.0).otherwise(0.0)).alias("early_share"))
    return agg.select("id", "rows", F.col("p")[0].alias("p50_delay_ms"), F.col("p")[1].alias("p95_delay_ms"),
                      F.col("p")[2].alias("p99_delay_ms"), "max_delay_ms", "late_share_2s", "early_share")


def resend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file, how many lines repeat a line that arrived earlier, and how much later.

    A line is a repeat when the exact same text arrived before it (smaller
    seq) in any file; its delay is the time since that text first arrived.
    Lines are reduced to one row per text and file before any join, so a text
    that a large share of all lines repeat (an empty or a header line) crosses
    the shuffle once per file.  That relies on ``arrived_at`` rising with seq
    within a file.
    Output: ``source_file, lines, repeats, repeat_share, max_repeat_delay_ms``.
    """
    rows = tables.sensor_lines(spark, tables_dir, ["seq", "source_file", "line", "arrived_at"])
    per_file = rows.groupBy("line", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("seq", "arrived_at")).alias("own"), F.max("arrived_at").alias("last"))
    first = per_file.groupBy("line").agg(F.min("own").alias("first"))
    marked = per_file.join(first, "line").select(
        "source_file", "n", (F.col("n") - (F.col("own.seq") == F.col("first.seq")).cast("bigint")).alias("repeats"),
        (F.unix_millis("last") - F.unix_millis("first.arrived_at")).alias("delay_ms"))
    return marked.groupBy("source_file").agg(F.sum("n").alias("lines"), F.sum("repeats").alias("repeats"),
                                             F.max(F.when(F.col("repeats") > 0, F.col("delay_ms"))).alias("delay_ms")) \
        .select("source_file", "lines", "repeats", (F.col("repeats") / F.col("lines")).alias("repeat_share"),
                F.col("delay_ms").alias("max_repeat_delay_ms"))

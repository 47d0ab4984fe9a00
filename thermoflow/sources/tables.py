"""Readers for the stored tables the jobs consume.

Every reader selects only the columns a job needs, so Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Give CPU-heavy work at least one partition per core.

    A scan of a few large row groups yields fewer partitions than cores;
    only then are rows redistributed: hashed on ``key`` (a unique column,
    which needs no sort and is retry-safe) or else dealt out round-robin.
    Inputs already split into many partitions (every large table) are
    returned untouched, so this never adds a shuffle at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, F.col(key)) if key else df.repartition(target)
    return df


def sensor_lines(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Landed reading lines: ``seq, source_file, line, arrived_at``."""
    return read_table(spark, tables_dir, "sensor_lines", columns)


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored typed readings: ``seq, id, timestamp, temperature``."""
    return read_table(spark, tables_dir, "sensor_readings", ["seq", "id", "timestamp", "temperature"])


def complete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings with id, timestamp and temperature all present."""
    return sensor_readings(spark, tables_dir).where(
        F.col("id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temperature").isNotNull()
    )


def sensor_messages(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Records of the sensor topic as a topic reader delivers them."""
    return read_table(spark, tables_dir, "sensor_messages", columns)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of note files: ``line_id, file_name, line_no, value``."""
    return read_table(spark, tables_dir, "text_lines", ["line_id", "file_name", "line_no", "value"])


def sensor_tmp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of the SQL table ``sensor_tmp(id, temp)``."""
    return read_table(spark, tables_dir, "sensor_tmp", ["id", "temp"])


def epoch_seconds_of_utc_wall_clock(ts_ntz: str) -> F.Column:
    """Epoch seconds of a TIMESTAMP_NTZ taken as UTC, whatever the session zone."""
    micros = f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', cast({ts_ntz} AS timestamp_ntz))"
    return F.expr(f"({micros} - pmod({micros}, 1000000)) div 1000000").cast("bigint")


def readings_from_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings derived from the shared ``events`` table.

    ``seq = event_id``, ``id = 'sensor_' + user_id``, ``timestamp`` = ``ts``
    as epoch seconds (UTC) and ``temperature = value``.  Rows missing
    ``ts`` or ``user_id`` are dropped.
    """
    ev = read_table(spark, tables_dir, "events", ["event_id", "ts", "user_id", "value"])
    ev = ev.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return ev.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
        epoch_seconds_of_utc_wall_clock("ts").alias("timestamp"),
        F.col("value").cast("double").alias("temperature"),
    )

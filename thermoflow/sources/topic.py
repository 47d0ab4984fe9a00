"""Topic records as DataFrames.

A topic reader delivers ``topic, partition, offset, key, value, timestamp,
timestamp_type``.  The same helpers serve a live subscription
(``format("kafka")``, when the connector is on the classpath) and stored
records of the topic, since both have that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions import parse
from thermoflow.sources import tables


def decoded_value(value: Column) -> Column:
    """A record value as text: UTF-8, invalid byte sequences replaced by U+FFFD.

    Nothing else is changed: byte-order marks and line breaks stay.
    """
    return F.make_valid_utf8(value.cast("string"))


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str = "sensor",
              starting_offsets: str = "latest") -> DataFrame:
    """A streaming subscription to ``topic``; progress is kept in the query checkpoint."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())


def stored_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records of topic ``sensor``."""
    return tables.spread(tables.sensor_messages(spark, tables_dir,
                                                ["topic", "partition", "offset", "key", "value", "timestamp"]), "offset")


def lines_of(records: DataFrame) -> DataFrame:
    """Records with a non-null value, decoded: ``partition, offset, timestamp, line``."""
    return (records.where(F.col("value").isNotNull())
            .select("partition", "offset", "timestamp", decoded_value(F.col("value")).alias("line")))


def parsed_records(records: DataFrame) -> DataFrame:
    """Every record with its parse verdict; null values get reason ``null_value``.

    The record's create time is kept as ``record_time``; ``timestamp`` is the
    reading's own time parsed from the line.
    """
    decoded = records.select("partition", "offset", F.col("timestamp").alias("record_time"), "value",
                             decoded_value(F.col("value")).alias("line"))
    parsed = parse.with_parsed(decoded, "line")
    return parsed.withColumn("reason", F.when(F.col("value").isNull(), F.lit("null_value"))
                             .otherwise(F.col("reason")))


def good_records(records: DataFrame) -> DataFrame:
    """Readings of the records that parse: ``partition, offset, record_time, id, timestamp, temperature``."""
    p = parsed_records(records)
    return p.where(F.col("reason").isNull()).select(
        "partition", "offset", "record_time", "id", "timestamp", "temperature")

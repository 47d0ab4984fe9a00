"""Jobs over the sensor topic: printing, ingest, alerts, ETL, latest values, windows.

Each job is written against a topic-shaped DataFrame, so the same code runs
on a live subscription and on stored records of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.functions.text import number_text, record_text
from thermoflow.functions.timecols import timestamp_ms
from thermoflow.operators import routing, windows
from thermoflow.sources import topic


def topic_source_print(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with a value, decoded as UTF-8 text: ``partition, offset, value``."""
    return topic.lines_of(topic.stored_records(spark, tables_dir)).select(
        "partition", "offset", F.col("line").alias("value"))


def topic_ingest_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the records that parse: ``partition, offset, id, timestamp, temperature``."""
    good = topic.good_records(topic.stored_records(spark, tables_dir))
    return good.select("partition", "offset", "id", "timestamp", "temperature")


def topic_quarantine(records: DataFrame) -> DataFrame:
    """Null and unparsable records with the reason they were set aside."""
    p = topic.parsed_records(records)
    return p.where(F.col("reason").isNotNull()).select("partition", "offset", "record_time", "value", "reason")


def topic_to_topic_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record-text message per good record, for topic ``sinktest``."""
    good = topic.good_records(topic.stored_records(spark, tables_dir))
    return good.select("partition", "offset",
                       record_text(F.col("id"), F.col("timestamp"), F.col("temperature")).alias("value"))


def alert_text(id_col: F.Column, temp_col: F.Column) -> F.Column:
    """Alert message ``(id,temperature,High Warning)``."""
    return F.concat(F.lit("("), id_col, F.lit(","), number_text(temp_col), F.lit(",High Warning)"))


def high_temperature_alert_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``High Warning`` message per record reading above the threshold."""
    good = topic.good_records(topic.stored_records(spark, tables_dir))
    high = good.where(routing.is_high(F.col("temperature")))
    return high.select("partition", "offset", alert_text(F.col("id"), F.col("temperature")).alias("value"))


def topic_latest_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final content of hash ``sensor_temp``: each id's temperature from its latest record.

    Records are ordered by (create time, partition, offset); ``max_by``
    is a partial aggregate, so a hot sensor is reduced before the shuffle.
    """
    good = topic.good_records(topic.stored_records(spark, tables_dir))
    order = F.struct("record_time", "partition", "offset")
    latest = good.groupBy("id").agg(F.max_by("temperature", order).alias("temperature"))
    return latest.select(F.col("id").alias("field"), number_text(F.col("temperature")).alias("value"))


def topic_processing_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good records per id and 15-second window of the record create time."""
    good = topic.good_records(topic.stored_records(spark, tables_dir))
    return windows.count_per_window(good, timestamp_ms(F.col("record_time")))

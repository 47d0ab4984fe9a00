"""Topic jobs as Structured Streaming queries.

With ``bootstrap_servers`` the jobs subscribe to topic ``sensor``; without
it they stream the stored topic records through Spark's file source.  Either
way the checkpoint in the job's folder records what has been read.  Each job
runs its query to the end of the available input and returns what its sink
holds.  Given the ``folder`` of an earlier run, it goes on from that run's
offsets; a first run on a live topic starts at its latest ones.

Jobs that publish hand each micro-batch's messages to ``publish``, a function
that takes a DataFrame with a ``value`` column.  A micro-batch that is replayed
after it was published is not published again; only a stop between the two can
repeat its messages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermoflow.functions.text import number_text, record_text
from thermoflow.operators import routing
from thermoflow.plans.topics import alert_text
from thermoflow.plans.streams import closed_windows
from thermoflow.sinks import keyvalue, text
from thermoflow.sources import topic
from thermoflow.streaming import epochs
from thermoflow.streaming.runs import BATCH_BYTES, run_job, table_stream

RECORD_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, "
                 "timestamp timestamp, timestamp_type int")
HASH_SCHEMA = ("id string, o struct<record_time:timestamp,partition:int,offset:bigint>, "
               "temperature double, sent boolean")


def record_stream(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None,
                  batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The sensor topic as a stream: a live subscription, or the stored records."""
    if bootstrap_servers:
        return topic.subscribe(spark, bootstrap_servers)
    return table_stream(spark, tables_dir, "sensor_messages", RECORD_SCHEMA, batch_bytes)


def _run(spark: SparkSession, tables_dir: str, build, job: str, bootstrap_servers: str | None, folder: str | None) -> str:
    return run_job(record_stream(spark, tables_dir, bootstrap_servers), job, build, folder)


def published(rows: DataFrame, folder: str, publish: Callable[[DataFrame], None] | None) -> DataStreamWriter:
    """Write ``rows`` to ``<folder>/out`` and publish those that have a ``value``."""
    def step(batch: DataFrame, epoch: int) -> None:
        if epochs.exists(batch.sparkSession, f"{folder}/published", epoch):
            return
        epochs.write(batch, f"{folder}/out", epoch)
        messages = batch.sparkSession.read.parquet(f"{folder}/out/epoch={epoch}").where("value IS NOT NULL")
        if publish:
            publish(messages.select("value"))
        epochs.write(messages.limit(0), f"{folder}/published", epoch)

    return rows.writeStream.foreachBatch(step)


def to_topic(bootstrap_servers: str | None, name: str) -> Callable[[DataFrame], None] | None:
    """Publishes to topic ``name`` where there is a live one."""
    return (lambda messages: text.publish(messages, bootstrap_servers, name)) if bootstrap_servers else None


def topic_source_print(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None,
                       folder: str | None = None) -> DataFrame:
    """Every record with a value, decoded as UTF-8: ``partition, offset, value``."""
    def build(stream, folder):
        rows = topic.lines_of(stream).select("partition", "offset", F.col("line").alias("value"))
        return rows.writeStream.format("parquet").option("path", f"{folder}/out").outputMode("append")

    folder = _run(spark, tables_dir, build, "topic_source_print", bootstrap_servers, folder)
    return spark.read.parquet(f"{folder}/out").select("partition", "offset", "value")


def topic_ingest_to_table(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Good records appended to a readings table, null and bad records to a quarantine table, in one pass."""
    def build(stream, folder):
        good = F.col("reason").isNull()
        rows = topic.parsed_records(stream).select(
            "partition", "offset", "id", "timestamp", "temperature", "record_time", F.when(~good, F.col("value")).alias("value"), "reason",
            F.when(good, "readings").otherwise("quarantine").alias("table"))
        return rows.writeStream.format("parquet").option("path", f"{folder}/tables").partitionBy("table").outputMode("append")

    folder = _run(spark, tables_dir, build, "topic_ingest_to_table", bootstrap_servers, folder)
    return spark.read.parquet(f"{folder}/tables").where("table = 'readings'").select("partition", "offset", "id", "timestamp", "temperature")


def topic_to_topic_etl(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None, folder: str | None = None,
                       publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Record-text messages for topic ``sinktest``, one per good record, without key.

    Records that are null or do not parse stay in the job's folder, as they came
    and with the reason.
    """
    def build(stream, folder):
        good = F.col("reason").isNull()
        message = record_text(F.col("id"), F.col("timestamp"), F.col("temperature"))
        rows = topic.parsed_records(stream).select(
            "partition", "offset", F.when(good, message).alias("value"), F.when(~good, F.col("value")).alias("record"), "reason")
        return published(rows, folder, publish or to_topic(bootstrap_servers, "sinktest"))

    folder = _run(spark, tables_dir, build, "topic_to_topic_etl", bootstrap_servers, folder)
    return spark.read.parquet(f"{folder}/out").where("reason IS NULL").select("partition", "offset", "value")


def high_temperature_alert_topic(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None, folder: str | None = None,
                                 publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """One ``High Warning`` message per record reading above 30 degrees, for topic ``alerts``."""
    def build(stream, folder):
        good = topic.good_records(stream).where(routing.is_high(F.col("temperature")))
        rows = good.select("partition", "offset", alert_text(F.col("id"), F.col("temperature")).alias("value"))
        return published(rows, folder, publish or to_topic(bootstrap_servers, "alerts"))

    folder = _run(spark, tables_dir, build, "high_temperature_alert_topic", bootstrap_servers, folder)
    return spark.read.parquet(f"{folder}/out").select("partition", "offset", "value")


def topic_processing_window_count(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None,
                                  folder: str | None = None) -> DataFrame:
    """Good records per id and 15-second window of the record create time, each window written when it closes.

    Create times interleave across topic partitions, so a window closes when
    every partition has reached its end.
    """
    records = topic.parsed_records(record_stream(spark, tables_dir, bootstrap_servers))
    rows = records.select("id", F.col("partition").alias("source"), F.col("record_time").alias("time"))
    return closed_windows(rows, "topic_processing_window_count", folder)


def topic_latest_temperature(spark: SparkSession, tables_dir: str, bootstrap_servers: str | None = None, folder: str | None = None,
                             connect: Callable[[], object] | None = None) -> DataFrame:
    """Hash ``sensor_temp`` kept current from the stream: each id's temperature from its latest record.

    The hash content is carried per epoch with each field's order key
    (create time, partition, offset), so records of a later batch that are
    older than the stored field do not overwrite it.  Given ``connect``, which
    opens a connection to the key-value store, the fields of each micro-batch
    are written there; a replayed batch writes the same values again.
    """
    def build(stream, folder):
        def step(batch: DataFrame, epoch: int):
            spark_ = batch.sparkSession
            good = topic.good_records(batch).select(
                "id", F.struct("record_time", "partition", "offset").alias("o"), "temperature", F.lit(True).alias("sent"))
            prior = epochs.previous(spark_, f"{folder}/hash", epoch, HASH_SCHEMA).withColumn("sent", F.lit(False))
            current = prior.unionByName(good).groupBy("id").agg(
                F.max_by(F.struct("o", "temperature"), "o").alias("w"), F.max("sent").alias("sent"))
            epochs.write(current.select("id", "w.o", "w.temperature", "sent"), f"{folder}/hash", epoch)
            if connect:
                changed = spark_.read.parquet(f"{folder}/hash/epoch={epoch}").where("sent")
                keyvalue.write_hash(fields(changed), connect)

        return stream.writeStream.foreachBatch(step)

    def fields(current: DataFrame) -> DataFrame:
        return current.select(F.col("id").alias("field"), number_text(F.col("temperature")).alias("value"))

    folder = _run(spark, tables_dir, build, "topic_latest_temperature", bootstrap_servers, folder)
    return fields(epochs.latest(spark, f"{folder}/hash", HASH_SCHEMA))

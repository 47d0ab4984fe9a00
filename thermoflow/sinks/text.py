"""Labelled text output and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import labelled


def write_labelled(df: DataFrame, path: str, text_col: str = "text", label: str = "") -> None:
    """Write one ``label> text`` line per row to a folder of text files (one file per task)."""
    df.select(labelled(label, F.col(text_col)).alias("value")).write.mode("overwrite").text(path)


def stream_labelled(df: DataFrame, path: str, checkpoint: str, text_col: str = "text", label: str = ""):
    """Append ``label> text`` lines of a stream to a text folder; returns the started query."""
    return (df.select(labelled(label, F.col(text_col)).alias("value")).writeStream.format("text")
            .option("path", path).option("checkpointLocation", checkpoint).start())


def publish(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value") -> None:
    """Publish each row's ``value_col`` as a message without key (needs the topic connector)."""
    (df.select(F.col(value_col).cast("string").alias("value")).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def stream_publish(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, value_col: str = "value"):
    """Publish a stream's ``value_col`` to ``topic``; progress lives in ``checkpoint``."""
    return (df.select(F.col(value_col).cast("string").alias("value")).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())

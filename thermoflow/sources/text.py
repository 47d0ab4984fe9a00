"""Text sources: in-memory readings, text files read once, and a watched landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

READING_SCHEMA = "position long, id string, timestamp long, temperature double"


def from_collection(spark: SparkSession, readings: Sequence[tuple[str, int, float]]) -> DataFrame:
    """A small in-memory list of ``(id, timestamp, temperature)`` as a DataFrame.

    The list index becomes ``position`` (the arrival order).  Meant for
    literals in code and tests; data that lives in tables is read as tables.
    """
    return spark.createDataFrame([(i, *r) for i, r in enumerate(readings)], READING_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``file, line_no, value`` and the columns that folder names hold.

    Only a line feed ends a line.  Spark cuts large files into blocks, so that
    many tasks read one file; the lines of each block are counted first, and a
    line's number is its place in the block after all lines of earlier blocks.
    """
    read = spark.read.option("lineSep", "\n").text(path)
    # Ids rise by one from line to line of a block, wherever a task starts to count.
    lines = read.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_at"), *read.columns)
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "_block").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return lines.join(blocks, ["file", "_block"]).select(
        "file", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), *read.columns)


def watch_lines(spark: SparkSession, folder: str, files_per_trigger: int = 100) -> DataFrame:
    """A stream of the lines of text files landing in ``folder``; each file is read once.

    Progress (which files were read) is kept in the query's checkpoint, so
    a restarted query continues with the files that landed since.
    """
    return (spark.readStream.option("maxFilesPerTrigger", files_per_trigger).text(folder)
            .withColumn("file", F.input_file_name()))

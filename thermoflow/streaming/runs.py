"""Stored tables as streams, and streaming jobs run to the end of what has landed.

A stored table is a folder that files keep landing in.  Spark's file source
reads it: every file once, in the order of landing, with as many tasks as the
data needs, and the checkpoint records which files are done.  Operators that
depend on arrival order take files in that order and rows within a micro-batch
by their arrival number.

A stateful query keeps as many state partitions as
``spark.sql.shuffle.partitions`` says when it first starts; the checkpoint
fixes that number, so set it for the size that the cluster will have.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermoflow.session import run_folder
from thermoflow.sources.tables import table_path

# The most input that one micro-batch takes, but at least one file.
BATCH_BYTES = 64 * 1024**3


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The rows of table ``name`` as their files land."""
    path = table_path(tables_dir, name)
    # The file source takes folders and patterns, and a pattern also matches a table that is a single file.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{path[:-1]}[{path[-1]}]")


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``, process all input, stop."""
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_job(stream: DataFrame, job: str, build: Callable[[DataFrame, str], DataStreamWriter], folder: str | None = None) -> str:
    """Run ``build(stream, folder)`` until it has processed all that has landed; return the folder of its outputs.

    The folder also holds the checkpoint: a job that is given the folder of an
    earlier run goes on where that one stopped.
    """
    folder = folder or run_folder(stream.sparkSession, job)
    run_available(build(stream, folder), f"{folder}/checkpoint")
    return folder

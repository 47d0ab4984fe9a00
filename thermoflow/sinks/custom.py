"""A user-written writer as a Spark data source: one connection for each task, committed as a whole.

:class:`JsonLinesStore` stands for an external system that accepts rows over a
connection; a writer for another system replaces its connection.  Each task
opens one connection, sends its rows in Arrow batches to a file of its own, and
reports that file.  A job's rows, or a micro-batch's, are in the store once
its commit names these files, which happens in one step.  So a retried task
leaves no copies, a job that fails leaves nothing, and a micro-batch that is
delivered again finds its commit there and adds nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.streaming import DataStreamWriter

from thermoflow.session import local_path, ship_library

FORMAT = "thermoflow_jsonlines"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path there: a local folder, or an address such as ``hdfs://...``."""
    return fs.FileSystem.from_uri(local_path(path))


class Connection:
    """A connection to the store: a file that is open for writing."""

    def __init__(self, path: str):
        store, place = _store(path)
        self.handle = store.open_output_stream(place)

    def send(self, rows: list[dict]) -> None:
        self.handle.write("".join(json.dumps(row, allow_nan=True) + "\n" for row in rows).encode())

    def close(self) -> None:
        self.handle.close()


class Sent(WriterCommitMessage):
    """What a task tells the commit: the file with its rows."""

    def __init__(self, file: str):
        self.file = file


class _Tasks:
    """What tasks and commits do, in jobs as in streams."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Sent:
        file = f"rows-{uuid.uuid4().hex}.jsonl"
        task = TaskContext.get().partitionId()
        connection = Connection(f"{self.path}/{file}")
        try:
            for batch in iterator:
                connection.send([{**row, "task": task} for row in batch.to_pylist()])
        finally:
            connection.close()
        return Sent(file)

    def accept(self, messages: list[Sent | None], name: str) -> None:
        """Take the tasks' files into the store under ``name``; if that is there already, the rows came before."""
        store, place = _store(self.path)
        commit = f"{place}/commits/{name}.json"
        if store.get_file_info(commit).type == fs.FileType.File:
            self.abort(messages)
            return
        store.create_dir(f"{place}/commits", recursive=True)
        draft = f"{place}/{uuid.uuid4().hex}.draft"
        with store.open_output_stream(draft) as out:
            out.write(json.dumps({"files": [m.file for m in messages if m]}).encode())
        store.move(draft, commit)

    def abort(self, messages: list[Sent | None], *_) -> None:
        """Remove the files that tasks of this job wrote."""
        store, place = _store(self.path)
        for message in filter(None, messages):
            store.delete_file(f"{place}/{message.file}")


class JobWriter(_Tasks, DataSourceArrowWriter):
    def commit(self, messages: list[Sent | None]) -> None:
        self.accept(messages, f"job-{uuid.uuid4().hex}")


class StreamWriter(_Tasks, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Sent | None], batch_id: int) -> None:
        self.accept(messages, f"batch-{batch_id}")


class JsonLinesStore(DataSource):
    """Write-only data source; option ``path`` names the store's folder, which all workers share."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema, overwrite) -> JobWriter:
        return JobWriter(self.options["path"])

    def streamWriter(self, schema, overwrite) -> StreamWriter:
        return StreamWriter(self.options["path"])


def _ready(spark: SparkSession, path: str, source: type[DataSource]) -> str:
    ship_library(spark)
    spark.dataSource.register(source)
    store, place = _store(path)
    store.create_dir(place, recursive=True)
    return source.name()


def write_rows(df: DataFrame, path: str, source: type[DataSource] = JsonLinesStore) -> None:
    """Send every row of ``df`` to the store at ``path``."""
    df.write.format(_ready(df.sparkSession, path, source)).option("path", path).mode("append").save()


def stream_rows(df: DataFrame, path: str, source: type[DataSource] = JsonLinesStore) -> DataStreamWriter:
    """Send every row of a stream to the store at ``path``."""
    return df.writeStream.format(_ready(df.sparkSession, path, source)).option("path", path).outputMode("append")


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the store holds: the rows of committed files."""
    store, place = _store(path)
    if store.get_file_info(f"{place}/commits").type == fs.FileType.NotFound:
        return spark.createDataFrame([], schema)
    commits = spark.read.schema("files array<string>").json(f"{path}/commits").select(F.explode("files").alias("file"))
    files = [f"{path}/{row.file}" for row in commits.collect()]
    return spark.read.schema(schema).json(files) if files else spark.createDataFrame([], schema)

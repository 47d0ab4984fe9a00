"""Results written to a folder, as a table or as text lines, and read back from there.

Without ``out_dir`` a result gets a new folder of its own under the shared
work folder.  A given ``out_dir`` must not exist yet: nothing is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from thermoflow.session import run_folder

#: Folders whose files a task writes side by side; it sorts the rows of any further ones.
OPEN_FILES = 16


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let tasks that write to several folders keep a file open in each, instead of sorting all their rows by folder first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(rows: DataFrame, job: str, out_dir: str | None = None, branch: str | None = None) -> DataFrame:
    """Write ``rows`` as a table and return what it holds.

    With ``branch``, the rows of each of that column's values go to their own
    folder ``<branch>=<value>``, all in one pass.
    """
    path = out_dir or f"{run_folder(rows.sparkSession, job)}/table"
    with side_by_side(rows.sparkSession):
        rows.write.partitionBy(*[branch] if branch else []).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_text(rows: DataFrame, job: str, out_dir: str | None = None, text: str = "text") -> DataFrame:
    """Write the ``text`` column as text lines, and return the rows they came from.

    The rows are written as a table first, so they are computed once.
    """
    folder = run_folder(rows.sparkSession, job)
    rows = write_table(rows, job, f"{folder}/table")
    rows.select(text).write.text(out_dir or f"{folder}/text")
    return rows

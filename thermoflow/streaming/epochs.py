"""Per-epoch tables for ``foreachBatch`` operators.

An operator writes its outputs and state under ``<base>/epoch=<id>`` of the
micro-batch that made them, overwriting on replay.  Micro-batch ids run
consecutively, across restarts too, so the state a batch continues from is
the one written by ``epoch - 1``; only if that folder is missing is the
latest earlier epoch looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Hold ``rows`` for all that read them inside this block, on disk where memory is short.

    They are computed before the first reader starts: stages that run side by
    side would each compute the rows that are not held yet.
    """
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def write(df: DataFrame, base: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{base}/epoch={epoch}")


def previous(spark: SparkSession, base: str, epoch: int, schema: str) -> DataFrame:
    """The table written by the latest epoch before ``epoch``; empty (with ``schema``) if none."""
    if epoch > 0:
        try:
            return spark.read.parquet(f"{base}/epoch={epoch - 1}")
        except AnalysisException:
            pass
    try:
        saved = spark.read.parquet(base)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    last = saved.where(F.col("epoch") < epoch).agg(F.max("epoch")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return saved.where(F.col("epoch") == last).drop("epoch")


def exists(spark: SparkSession, base: str, epoch: int) -> bool:
    """Whether ``epoch`` has written its table."""
    try:
        spark.read.parquet(f"{base}/epoch={epoch}")
    except AnalysisException:
        return False
    return True


def last(spark: SparkSession, base: str) -> int | None:
    """The last epoch that has written rows."""
    try:
        return spark.read.parquet(base).agg(F.max("epoch")).first()[0]
    except AnalysisException:
        return None


def latest(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """The table written by the last epoch (after the stream has stopped)."""
    try:
        saved = spark.read.parquet(base)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    last = saved.agg(F.max("epoch")).first()[0]
    return saved.where(F.col("epoch") == last).drop("epoch")

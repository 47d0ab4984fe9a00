"""Running aggregates of the batch operators, continued from micro-batch to micro-batch.

After a micro-batch each key's latest result is kept.  The next one takes it in
as rows that come before its own, so the batch operator itself goes on where it
stopped, with its guard against hot keys.  Results and state are written under
the micro-batch's epoch, so a replayed epoch overwrites what it wrote.
Arrival numbers (``seq``) are 0 or more; carried rows have negative ones.

Tasks sort their rows, so a micro-batch is cut into tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermoflow.streaming import epochs

#: Shuffled data that one task of a micro-batch takes, compressed.
TASK_BYTES = 16 * 1024**2
#: Pieces that a shuffle is cut into at least, before small ones are put together; so many are written without sorting.
SHUFFLE_PIECES = 200


def bound_tasks(batch_session: SparkSession) -> None:
    """Let a larger micro-batch have more tasks, not larger ones.

    A micro-batch has a session of its own, so the caller's settings stay as they are.
    """
    batch_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    pieces = max(SHUFFLE_PIECES, int(batch_session.conf.get("spark.sql.shuffle.partitions")))
    batch_session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", pieces)


def last_record(state: DataFrame) -> DataFrame:
    """The record that each key's latest result holds, as a row before all others."""
    seq = "max_seq" if "max_seq" in state.columns else "seq"
    return state.select((-1 - F.col(seq)).alias("seq"), "id", "timestamp", "temperature")


def last_values(state: DataFrame) -> DataFrame:
    """The values of each key's latest ``history``, as rows before all others, in their order."""
    return (state.select("id", F.size("history").alias("n"), F.posexplode("history").alias("at", "temperature"))
            .select((F.col("at") - F.col("n")).cast("bigint").alias("seq"), "id", "temperature"))


def continue_running(stream: DataFrame, folder: str, operator: Callable[[DataFrame], DataFrame],
                     carried: Callable[[DataFrame], DataFrame] = last_record) -> DataStreamWriter:
    """Write ``operator``'s row for each row of ``stream`` to ``<folder>/out``; ``carried`` turns its latest results into rows."""
    def step(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        bound_tasks(spark)
        state = epochs.previous(spark, f"{folder}/state", epoch, operator(batch).schema)
        found = operator(batch.unionByName(carried(state))).where("seq >= 0")
        if "max_seq" in found.columns:
            found = found.withColumn("max_seq", F.expr("if(max_seq < 0, -1 - max_seq, max_seq)"))
        epochs.write(found, f"{folder}/out", epoch)
        newest = (spark.read.parquet(f"{folder}/out/epoch={epoch}").groupBy("id")
                  .agg(F.max_by(F.struct(*found.columns), "seq").alias("row")).select("row.*"))
        epochs.write(state.join(newest, "id", "left_anti").select(*found.columns).unionByName(newest), f"{folder}/state", epoch)

    return stream.writeStream.foreachBatch(step)


def last_count(state: DataFrame) -> DataFrame:
    """Each key's latest ``count``, as one row that stands for so many."""
    return state.select(F.lit(-1).cast("bigint").alias("seq"), "id", "count")


def last_rows(rows: DataFrame, size: int, slide: int) -> DataFrame:
    """The rows that the next windows of the last ``size`` rows can still hold, as rows before all others.

    A few more are kept where that makes every ``slide``-th row the same one as
    if all rows had been kept.
    """
    back = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("seq")))
    last = rows.withColumn("_back", back).where(F.col("_back") <= size + slide - 2)
    kept = F.least(F.col("count"), size - 1 + F.pmod(F.col("count") - (size - 1), F.lit(slide)))
    counts = rows.groupBy("id").agg(F.count("*").alias("count")).select("id", kept.alias("_kept"))
    return last.join(counts, "id").where("_back <= _kept").withColumn("seq", -F.col("_back").cast("bigint")).select(*rows.columns)


def continue_windows(stream: DataFrame, folder: str, operator: Callable[[DataFrame], DataFrame], size: int,
                     slide: int) -> DataStreamWriter:
    """Write to ``<folder>/out`` what ``operator`` gives at every ``slide``-th row of a key over its last ``size`` rows."""
    def step(batch: DataFrame, epoch: int) -> None:
        bound_tasks(batch.sparkSession)
        rows = batch.unionByName(epochs.previous(batch.sparkSession, f"{folder}/rows", epoch, batch.schema))
        with epochs.computed_once(rows) as rows:
            epochs.write(operator(rows).where("seq >= 0"), f"{folder}/out", epoch)
            epochs.write(last_rows(rows, size, slide), f"{folder}/rows", epoch)

    return stream.writeStream.foreachBatch(step)

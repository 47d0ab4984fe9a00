"""Data placement: which partition holds each row, as read, shuffled, or keyed.

Useful as a skew profile: the partition index of every row shows how a
redistribution spreads the data.  Rows are never changed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.operators import prefix

#: Keys of one size are told apart by so many hash values when they are put in order.
HASHES = 1 << 20


def with_partition_index(df: DataFrame, name: str = "partition_index", n: int | None = None) -> DataFrame:
    """Add the index of the partition that holds each row; with ``n``, of the one of :func:`tasks_for` ``n`` partitions."""
    index = F.spark_partition_id()
    return df.withColumn(name, index if n is None else F.pmod(index, F.lit(n)))


def tasks_for(df: DataFrame, n: int) -> int:
    """How many tasks should hold ``n`` partitions of ``df``, so that none gets much more than one that reads ``df``.

    It is a multiple of ``n``.  Partition ``p`` lies in the tasks ``p``, ``p + n``,
    ``p + 2 * n`` and so on; a key's rows stay together in one task, and in the
    partition that ``n`` tasks would give them.
    """
    return n * max(1, math.ceil(df.rdd.getNumPartitions() / n))


def as_read(df: DataFrame, n: int) -> DataFrame:
    """The input in at most ``n`` partitions, merged without a shuffle."""
    return df.coalesce(n)


def shuffled(df: DataFrame, n: int) -> DataFrame:
    """Rows dealt out evenly over ``n`` partitions (round-robin, safe to retry)."""
    return df.repartition(n)


def by_key(df: DataFrame, n: int, key: str) -> DataFrame:
    """Rows hash-partitioned on ``key`` into ``n`` partitions: equal keys share one."""
    return df.repartition(n, F.col(key))


def balanced(df: DataFrame, n: int, key: str) -> DataFrame:
    """Rows in ``n`` partitions of nearly equal size, with their ``partition_index``; equal keys share one.

    A key with more than an ``n``-th of all rows gets a partition to itself.  The
    others are laid end to end, the largest first, and cut into equal lengths;
    each goes where it starts.  So without its smallest key, no partition with
    several keys has more than an ``n``-th of the rows.  Rows without a key go to
    partition 0.
    """
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_rows"))
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    large = sizes.where(F.col("_rows") * n > total).orderBy(F.desc("_rows"), key).collect()  # fewer than n
    left, width = total - sum(r["_rows"] for r in large), n - len(large)
    small = sizes.where(F.col("_rows") * n <= total).withColumn("_place", -F.col("_rows") * HASHES + F.pmod(F.xxhash64(key), F.lit(HASHES)))
    laid = prefix.running(small, [], ["_place", key], [prefix.sum_of("_start", F.col("_rows"))], inclusive=False, rows_per_bucket=HASHES >> 6)
    index = F.floor(F.coalesce("_start", F.lit(0)) * max(width, 1) / max(left, 1)) + len(large)
    places = laid.select(key, index.cast("int").alias("partition_index"))
    if large:
        own = df.sparkSession.createDataFrame([(r[key], k) for k, r in enumerate(large)], places.schema)
        places = places.unionByName(own)
    placed = df.join(places, key, "left").withColumn("partition_index", F.coalesce("partition_index", F.lit(0)))
    return placed.repartitionById(n, "partition_index").select(*df.columns, "partition_index")

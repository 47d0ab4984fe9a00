"""Upsert of each key's latest value into a SQL table ``sensor_tmp(id, temp)``.

The job reduces the input to one row per key on the cluster, then each task
opens one database connection and, per key, runs an UPDATE and an INSERT
when no row matched.  Writing the final value per key makes a replayed
batch leave the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_TABLE = "sensor_tmp"


def latest_finite(df: DataFrame, key: str = "id", value: str = "temperature", order: str = "seq") -> DataFrame:
    """Each key's value from its greatest ``order`` among rows with a finite value."""
    v = F.col(value)
    finite = df.where(F.col(key).isNotNull() & v.isNotNull() & ~F.isnan(v)
                      & (v != F.lit(float("inf"))) & (v != F.lit(float("-inf"))))
    return finite.groupBy(key).agg(F.max_by(v, F.col(order)).alias("temp"))


def upserted(current: DataFrame, winners: DataFrame, key: str = "id") -> DataFrame:
    """The table after the upsert: matched rows take the new value, new keys are added.

    Rows of keys without a winner stay as they are (null values included);
    a key stored twice has both rows updated.  Row-preserving full outer join
    on the key.
    """
    cur = current.select(F.col(key).alias("_cid"), F.col("temp").alias("_ctemp"))
    win = winners.select(F.col(key).alias("_wid"), F.col("temp").alias("_wtemp"))
    j = cur.join(win, cur["_cid"] == win["_wid"], "full_outer")
    return j.select(F.coalesce(F.col("_cid"), F.col("_wid")).alias(key),
                    F.when(F.col("_wid").isNotNull(), F.col("_wtemp")).otherwise(F.col("_ctemp")).alias("temp"))


def upsert_partitions(winners: DataFrame, connect: Callable[[], object], table: str = DEFAULT_TABLE,
                      key: str = "id", placeholder: str = "?") -> None:
    """Apply ``winners`` (``key, temp``) to ``table`` through a DB-API connection per task.

    ``connect`` returns a DB-API 2 connection (address and credentials are
    the caller's options).  Each task commits once after its rows.
    """
    p = placeholder
    update_sql = f"UPDATE {table} SET temp = {p} WHERE {key} = {p}"
    insert_sql = f"INSERT INTO {table} ({key}, temp) VALUES ({p}, {p})"

    def write_partition(rows):
        conn = connect()
        try:
            cur = conn.cursor()
            for r in rows:
                cur.execute(update_sql, (r["temp"], r[key]))
                if cur.rowcount == 0:
                    cur.execute(insert_sql, (r[key], r["temp"]))
            conn.commit()
        finally:
            conn.close()

    winners.foreachPartition(write_partition)

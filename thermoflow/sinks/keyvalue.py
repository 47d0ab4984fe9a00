"""Latest value per key into a key-value hash (``HSET hash field value``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import number_text

DEFAULT_HASH = "sensor_temp"
BATCH = 1000


def latest_fields(df: DataFrame, key: str = "id", value: str = "temperature", order: Column | None = None) -> DataFrame:
    """``field, value``: each key's value from its last-arriving row, as text.

    ``max_by`` is combined map-side, so even a key holding a third of the
    rows reaches the shuffle as one partial result per task.
    """
    order = order if order is not None else F.col("seq")
    latest = df.groupBy(key).agg(F.max_by(F.col(value), order).alias("_v"))
    return latest.select(F.col(key).alias("field"), number_text(F.col("_v")).alias("value"))


def write_hash(fields: DataFrame, client_factory: Callable[[], object], hash_name: str = DEFAULT_HASH,
               batch: int = BATCH) -> None:
    """Write ``field, value`` rows into ``hash_name``, one client per task.

    The client needs ``hset(name, mapping=dict)`` (as redis-py offers) and
    may offer ``close()``.  HSET of the final value is idempotent, so a
    replayed task leaves the hash unchanged.
    """
    def write_partition(rows):
        client = client_factory()
        try:
            chunk = {}
            for r in rows:
                chunk[r["field"]] = r["value"]
                if len(chunk) >= batch:
                    client.hset(hash_name, mapping=chunk)
                    chunk = {}
            if chunk:
                client.hset(hash_name, mapping=chunk)
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    fields.foreachPartition(write_partition)

"""A user's function with state of any shape per key, on a stream.

The rows of a micro-batch are dealt out by key and sorted, each key's saved
state in front, and the function reads them one after the other.  It therefore
sees a key's rows in their order and needs no more memory for a hot key than for
any other.  One function call is one task's work: logic that can be merged
belongs into an aggregate, which also splits a key.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from thermoflow.operators.udf import per_group
from thermoflow.session import ship_library
from thermoflow.streaming import epochs

StateFunction = Callable[[object, Iterator[dict], dict], Iterable[dict]]


def continue_function(stream: DataFrame, folder: str, function: StateFunction, schema: str, key: str = "id",
                      order: str = "seq") -> DataStreamWriter:
    """Call ``function(key, rows, state)`` for each key that a micro-batch has rows of; :func:`results` reads what it returned.

    ``rows`` yields the key's rows as dicts, in ``order``.  ``state`` is a dict
    that starts empty and may hold any values, lists and objects that Python can
    pickle; what the function leaves in it comes back with the key's next rows.
    The function returns or yields dicts with the columns of ``schema``.

    Results and states of a micro-batch are written together under its epoch,
    so one that is replayed overwrites what it wrote.
    """
    ship_library(stream.sparkSession)
    key_field = stream.schema[key]
    steps = T.StructType([key_field, T.StructField("found", T.DataType.fromDDL(schema)), T.StructField("state", T.BinaryType())])

    def call(k: tuple, rows: Iterator[dict]) -> Iterator[dict]:
        first = next(rows)
        state = pickle.loads(first["state"]) if first["state"] else {}
        if first["state"]:
            first = next(rows, None)
            if first is None:
                yield {key: k[0], "state": pickle.dumps(state)}
                return
        own = (row["row"] for row in itertools.chain([first], rows))
        for found in function(k[0], own, state):
            yield {key: k[0], "found": found}
        yield {key: k[0], "state": pickle.dumps(state)}

    def step(batch: DataFrame, epoch: int) -> None:
        saved = epochs.previous(batch.sparkSession, f"{folder}/steps", epoch, steps).where("state IS NOT NULL")
        rows = batch.select(key, F.col(order).alias("at"), F.struct(*batch.columns).alias("row"))
        # Saved states have no place in the order, so they sort in front.
        rows = rows.unionByName(saved.select(key, "state"), allowMissingColumns=True)
        epochs.write(per_group(rows, [key], ["at"], call, steps), f"{folder}/steps", epoch)

    return stream.writeStream.foreachBatch(step)


def results(steps: DataFrame) -> DataFrame:
    """What the function returned so far, from the table ``<folder>/steps``."""
    return steps.where("found IS NOT NULL").select("found.*")

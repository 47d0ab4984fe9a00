"""Adapters that run a user's own Python logic on Spark at scale.

Built-in column expressions cover every operator of the library; these
adapters are for logic users write themselves.  All of them move data
through Arrow batches (``mapInPandas`` / ``applyInPandas`` / ``pandas_udf``),
never one Python call per row across the JVM boundary, and none of them
puts an unbounded group in one task:

* :func:`map_with_lifecycle`  a map with per-task ``open``/``close`` hooks
  and the task context;
* :func:`scalar_udf`           a vectorised per-row value, predicate or tag list;
* :func:`flat_map`             zero or more output rows per input row;
* :func:`table_function`       the same over grouped, ordered rows, called by name in SQL;
* :func:`ordered_fold`         an associative reduce per key in arrival order,
  emitting every intermediate result, cut into bounded chunks;
* :func:`aggregate_sliding`    the same accumulator over each key's last rows;
* :func:`aggregate_with`       a mergeable accumulator (create, add, merge,
  result), combined map-side before the shuffle;
* :func:`apply_to_windows`     a function of all rows of a keyed window and
  its bounds.
"""

from __future__ import annotations

import functools
import itertools
import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from thermoflow.operators import prefix, rolling
from thermoflow.session import ship_library


def map_with_lifecycle(df: DataFrame, fn: Callable[[pd.DataFrame, object, TaskContext], pd.DataFrame],
                       schema: str | T.StructType, open_fn: Callable[[TaskContext], object] | None = None,
                       close_fn: Callable[[object], None] | None = None) -> DataFrame:
    """Run ``fn(batch, resource, task_context)`` over every Arrow batch of each task.

    ``open_fn(task_context)`` runs once per task before the first batch and
    its result is handed to every call; ``close_fn(resource)`` runs once
    after the last batch, also when the task fails.
    """
    ship_library(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        resource = open_fn(ctx) if open_fn else None
        try:
            for batch in batches:
                yield fn(batch, resource, ctx)
        finally:
            if close_fn:
                close_fn(resource)

    return df.mapInPandas(run, schema)


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: str | T.DataType):
    """Wrap a vectorised function of one column as a pandas UDF usable in any expression."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_library(spark)
    return F.pandas_udf(fn, return_type)


# Output rows are handed back to the JVM in Arrow batches of about this many rows.
OUTPUT_BATCH_ROWS = 10_000


def _arrow_schema(schema: T.StructType):
    return to_arrow_schema(schema)


def _ddl(schema: str | T.StructType) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.DataType.fromDDL(schema)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]):
    """Key-sorted Arrow batches as ``(key, row iterator)`` pairs; one batch in memory at a time."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return itertools.groupby(rows, key=lambda r: tuple(r[c] for c in keys))


def per_group(df: DataFrame, keys: list[str], order: list[str],
              fn: Callable[[tuple, Iterator[dict]], Iterable[dict]], schema: str | T.StructType) -> DataFrame:
    """Call ``fn(key, rows)`` once per group; ``rows`` iterates over dicts sorted by ``order``.

    Groups are formed inside hash partitions sorted by key and order, so
    there is one Python call per partition rather than one Arrow round trip
    per group; Arrow keeps NaN and null apart.  Rows are read and results
    handed on as they come, so a group is never held whole.
    """
    out_schema = _ddl(schema)
    arrow_schema = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for key, rows in _groups(batches, keys) for row in fn(key, rows))
        while out := list(itertools.islice(found, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    arranged = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)
    return arranged.mapInArrow(run, out_schema)


def flat_map(df: DataFrame, fn: Callable[[tuple], Iterator[tuple]], schema: str | T.StructType,
             columns: list[str]) -> DataFrame:
    """Call ``fn(row_tuple)`` for each row of ``columns``; every yielded tuple is an output row."""
    out_schema = _ddl(schema)
    arrow_schema = _arrow_schema(out_schema)
    names = [f.name for f in out_schema.fields]
    ship_library(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(batch.schema.get_field_index(c)).to_pylist() for c in columns]
            rows = [dict(zip(names, out)) for rec in zip(*cols) for out in fn(rec)]
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return df.select(*columns).mapInArrow(run, out_schema)


def table_function(spark: SparkSession, name: str, fn: Callable[[dict, dict], Iterable[dict]], schema: str) -> None:
    """Make ``fn(row, state)`` a function of SQL that takes a table and returns zero or more rows for each of its rows.

    The query says how the rows are grouped and ordered::

        SELECT * FROM name(TABLE(rows) PARTITION BY file ORDER BY line)

    ``state`` is a dict that starts empty with each group.  Rows come in Arrow
    batches, so a group is never held whole.
    """
    ship_library(spark)
    arrow_schema = _arrow_schema(_ddl(schema))

    class Function:
        def __init__(self):
            self.state = {}

        def eval(self, rows: pa.RecordBatch) -> Iterator[pa.Table]:
            found = [out for row in rows.to_pylist() for out in fn(row, self.state)]
            yield pa.Table.from_pylist(found, schema=arrow_schema)

    spark.udtf.register(name, F.arrow_udtf(Function, returnType=schema))


def _alike(a: dict, b: dict, fields: list[str]) -> bool:
    """Whether two records hold the same values, up to the rounding of floating-point sums."""
    def same(x, y):
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12) or (math.isnan(x) and math.isnan(y))
        return x == y

    return all(same(a[f], b[f]) for f in fields)


def ordered_fold(df: DataFrame, key: str, order: str, reduce_fn: Callable[[dict, dict], dict],
                 fields: list[str], schema: str, rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Fold each key's rows in ``order`` with ``reduce_fn(acc, row) -> acc``, emitting every step.

    Rows are dicts of ``fields``; the first row of a key passes through as
    the first accumulator, and the output holds ``order``, ``key`` and the
    accumulator's ``fields`` for every input row.  ``order`` is unique and
    integral; ``reduce_fn`` returns a new record and leaves its arguments alone.

    The input is cut into chunks of ``rows_per_bucket`` order values: each
    chunk is folded on its own, the chunk results are folded per key (a small
    table), and every chunk is then replayed from the fold of the chunks
    before it, so no key is ever held whole by one task.  That needs an
    associative ``reduce_fn``.  Every chunk, also the only one of a small
    input, checks that folding its rows first gives the same end; the job
    fails with an error if it does not.
    """
    ship_library(df.sparkSession)
    chunked = prefix.with_bucket(df.select(*dict.fromkeys([order, key, *fields])), order, rows_per_bucket)
    key_field, chunk_field = T.StructField(key, df.schema[key].dataType), T.StructField("_bucket", T.LongType())

    def fold_chunk(k, rows):
        acc = functools.reduce(reduce_fn, ({f: r[f] for f in fields} for r in rows))
        yield {key: k[0], "_bucket": k[1], "_acc": pickle.dumps(acc)}

    summaries = per_group(chunked, [key, "_bucket"], [order], fold_chunk,
                          T.StructType([key_field, chunk_field, T.StructField("_acc", T.BinaryType())]))

    def chunk_starts(k, rows):
        acc = None
        for r in rows:
            yield {key: k[0], "_bucket": r["_bucket"], "_start": None if acc is None else pickle.dumps(acc)}
            part = pickle.loads(r["_acc"])
            acc = part if acc is None else reduce_fn(acc, part)

    starts = per_group(summaries, [key], ["_bucket"], chunk_starts,
                       T.StructType([key_field, chunk_field, T.StructField("_start", T.BinaryType())]))

    def replay(k, rows):
        start = acc = own = None
        for r in rows:
            row = {f: r[f] for f in fields}
            if start is None and r["_start"] is not None:
                start = acc = pickle.loads(r["_start"])
            if start is None:
                start = acc = row
            else:
                acc = reduce_fn(acc, row)
                own = row if own is None else reduce_fn(own, row)
            yield {**acc, order: r[order], key: k[0]}
        if own is not None and not _alike(reduce_fn(start, own), acc, fields):
            raise ValueError(f"the reduce function is not associative: key {k[0]!r} ends differently when its rows are folded in parts")

    return per_group(chunked.join(starts, [key, "_bucket"], "left"), [key, "_bucket"], [order], replay, schema)


class Accumulator:
    """A mergeable aggregate: subclass and implement the four methods."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, row: dict):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc):
        raise NotImplementedError


def aggregate_with(df: DataFrame, keys: list[str], acc: Accumulator, fields: list[str],
                   result_name: str, result_type: str, accumulators: int = 100_000) -> DataFrame:
    """Aggregate ``fields`` per ``keys`` with a user accumulator.

    Each task first folds its own rows into one accumulator per key
    (``create`` + ``add``), so only partial accumulators cross the shuffle;
    the reducers ``merge`` the partials and call ``result``.  A hot key
    therefore reaches its reducer as few small values per map task.  A task
    holds at most ``accumulators`` of them and hands them on when it has more keys.
    """
    ship_library(df.sparkSession)
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType([*key_fields, T.StructField("_acc", T.BinaryType())])
    partial_arrow = _arrow_schema(partial_schema)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict = {}

        def handed_on() -> pa.RecordBatch:
            rows = [{**dict(zip(keys, k)), "_acc": pickle.dumps(a)} for k, a in state.items()]
            state.clear()
            return pa.RecordBatch.from_pylist(rows, schema=partial_arrow)

        for batch in batches:
            for rec in batch.to_pylist():
                k = tuple(rec[c] for c in keys)
                if k not in state:
                    if len(state) >= accumulators:
                        yield handed_on()
                    state[k] = acc.create()
                state[k] = acc.add(state[k], rec)
        if state:
            yield handed_on()

    partials = df.select(*dict.fromkeys([*keys, *fields])).mapInArrow(partial, partial_schema)
    out_schema = T.StructType([*key_fields, T.StructField(result_name, T.DataType.fromDDL(result_type))])

    def final(k, rows):
        total = None
        for r in rows:
            part = pickle.loads(r["_acc"])
            total = part if total is None else acc.merge(total, part)
        return [{**dict(zip(keys, k)), result_name: acc.result(total)}]

    return per_group(partials, keys, [], final, out_schema)


class SlidingTotal:
    """The total of the last ``size`` rows, kept with ``merge`` alone.

    New rows join the total of the newer part.  The older part is kept as the
    totals from each of its rows to its end, so its oldest row leaves by being
    dropped; when none is left, the newer part becomes the older one.  A row is
    merged about three times in all, whatever the size.
    """

    def __init__(self, acc: Accumulator, size: int):
        self.acc, self.size = acc, size
        self.older, self.newer, self.newer_total = [], [], None

    def push(self, row: dict) -> None:
        if len(self.older) + len(self.newer) == self.size:
            if not self.older:
                total = None
                while self.newer:
                    part = self.newer.pop()
                    total = part if total is None else self.acc.merge(part, total)
                    self.older.append(total)
                self.newer_total = None
            self.older.pop()
        part = self.acc.add(self.acc.create(), row)
        self.newer.append(part)
        self.newer_total = part if self.newer_total is None else self.acc.merge(self.newer_total, part)

    def total(self):
        return self.acc.merge(self.older[-1], self.newer_total) if self.older else self.newer_total


def aggregate_sliding(df: DataFrame, key: str, order: str, acc: Accumulator, fields: list[str], size: int, slide: int,
                      result_name: str, result_type: str, rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """A user accumulator over each key's last ``size`` rows, at every ``slide``-th row: ``key, order, result_name``.

    Windows with fewer rows fire too.  Older rows are merged first, so the
    result may depend on their order; ``merge`` returns a new accumulator and
    leaves its arguments alone.  A key's rows are cut into chunks, so a hot key
    spreads over tasks.
    """
    ship_library(df.sparkSession)
    rows = df.select(*dict.fromkeys([order, key, *fields]))

    def fire(k, rows):
        window = SlidingTotal(acc, size)
        for row in rows:
            window.push(row)
            if not row["_halo"] and row["_k"] % slide == 0:
                yield {key: k[0], order: row[order], result_name: acc.result(window.total())}

    schema = T.StructType([df.schema[key], df.schema[order], T.StructField(result_name, T.DataType.fromDDL(result_type))])
    return per_group(rolling.in_chunks(rows, key, order, size, rows_per_bucket), [key, "_chunk"], ["_k"], fire, schema)


def apply_to_windows(df: DataFrame, key: str, end_col: str, size_ms: int,
                     fn: Callable[[object, int, int, Iterator[dict]], list[dict]], schema: str,
                     order: list[str] | None = None) -> DataFrame:
    """Call ``fn(key, window_start_ms, window_end_ms, rows)`` once per keyed window.

    ``rows`` iterates over the window's rows as dicts (in ``order`` when
    given), read lazily from the key-sorted partition, so a function that
    streams through them (a count, a running extreme) needs constant memory
    however many rows the hottest window holds; ``fn`` returns output rows
    as dicts.  Use :func:`aggregate_with` when the logic is a mergeable
    aggregate, which also spreads one window over many tasks.
    """
    ship_library(df.sparkSession)

    def call(k, rows):
        return fn(k[0], int(k[1]) - size_ms, int(k[1]), rows)

    return per_group(df, [key, end_col], order or [], call, schema)

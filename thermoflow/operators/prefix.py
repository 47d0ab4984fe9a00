"""Running (prefix) aggregates over an arrival order, safe for hot keys.

A running aggregate emits one value per row: the aggregate of the row's key
over all rows up to it in arrival order.  The direct form,
``agg.over(Window.partitionBy(key).orderBy(seq))``, sends each key to one
task; a key holding a third of the data, or a global prefix with no key at
all, then lands on a single task.

:func:`running` instead cuts the order column into ranges ("buckets") of a
fixed number of values.  Arrival numbers are unique, so a range never holds
more rows than that, however large the table is and however its arrivals
cluster.  It works in two passes:

1. aggregate each (key, bucket) - a map-side combined aggregate - and take
   the exclusive prefix of those totals over the buckets of each key;
2. take a window inside each (key, bucket), and add that prefix to every row.

The plan is the same for every input, and needs no query of its own to size
it.  Only decomposable aggregates are offered: count, sum, max, min and first
(by order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per bucket: the most rows a single window task sees when the order is unique.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
# Buckets per span: a global prefix takes its bucket totals in spans of this many.
BUCKETS_PER_SPAN = 100_000


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output column ``name`` of ``kind`` over ``value``."""

    name: str
    kind: str  # "count", "sum", "max", "min" or "first"
    value: Column | None = None


def count(name: str) -> Agg:
    return Agg(name, "count")


def sum_of(name: str, value: Column) -> Agg:
    return Agg(name, "sum", value)


def max_of(name: str, value: Column) -> Agg:
    return Agg(name, "max", value)


def min_of(name: str, value: Column) -> Agg:
    return Agg(name, "min", value)


def first_of(name: str, value: Column) -> Agg:
    return Agg(name, "first", value)


def _window_agg(a: Agg, col: Column | None):
    if a.kind == "count":
        return F.count(F.lit(1))
    if a.kind == "sum":
        return F.sum(col)
    if a.kind == "max":
        return F.max(col)
    if a.kind == "min":
        return F.min(col)
    if a.kind == "first":
        return F.first(col)
    raise ValueError(f"unknown running aggregate kind {a.kind!r}")


def _bucket_agg(a: Agg, col: Column | None, order_key: Column):
    if a.kind == "first":
        return F.min_by(col, order_key)
    return _window_agg(a, col)


def _merged(a: Agg, col: Column, order_key: Column | None = None) -> Column:
    """One total of several totals; ``order_key`` orders them where they are grouped, not windowed."""
    if a.kind in ("count", "sum"):
        return F.sum(col)
    if a.kind == "first":
        return F.first(col) if order_key is None else F.min_by(col, order_key)
    return _window_agg(a, col)


def _combine(a: Agg, prefix: Column, local: Column) -> Column:
    if a.kind in ("count", "sum"):
        return F.coalesce(prefix, F.lit(0)) + F.coalesce(local, F.lit(0))
    if a.kind == "max":
        return F.greatest(prefix, local)
    if a.kind == "min":
        return F.least(prefix, local)
    return F.when(prefix.isNotNull(), prefix).otherwise(local)


def with_bucket(df: DataFrame, order_col: str, values: int, out: str = "_bucket") -> DataFrame:
    """Add ``out``, the number of the range of ``values`` order values that a row is in."""
    return df.withColumn(out, F.expr(f"`{order_col}` div {values}"))


def _before(totals: DataFrame, keys: list[str], aggs: list[Agg]) -> DataFrame:
    """``keys, _bucket, _p0, _p1, ...``: what the buckets before each one add up to."""
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        return totals.select(*keys, "_bucket", *[_merged(a, F.col(f"_b{i}")).over(earlier).alias(f"_p{i}")
                                                 for i, a in enumerate(aggs)])
    # No key splits a global prefix, so its totals are taken in two levels: spans, then the buckets of each.
    totals = with_bucket(totals, "_bucket", BUCKETS_PER_SPAN, "_span")
    spans = totals.groupBy("_span").agg(*[_merged(a, F.col(f"_b{i}"), F.col("_bucket")).alias(f"_t{i}")
                                          for i, a in enumerate(aggs)])
    earlier_spans = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_span", *[_merged(a, F.col(f"_t{i}")).over(earlier_spans).alias(f"_s{i}")
                                    for i, a in enumerate(aggs)])
    inside = Window.partitionBy("_span").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.join(spans, "_span").select(
        "_bucket", *[_combine(a, F.col(f"_s{i}"), _merged(a, F.col(f"_b{i}")).over(inside)).alias(f"_p{i}")
                     for i, a in enumerate(aggs)])


def running(df: DataFrame, keys: list[str], order: list[str], aggs: list[Agg],
            inclusive: bool = True, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add one running-aggregate column per ``Agg`` to every row of ``df``.

    ``keys`` scope the aggregate (none means one global prefix), ``order``
    is the arrival order; its first column must be integral and, with the
    other order columns, unique within a key.  ``inclusive`` includes the
    row itself; otherwise the value covers strictly earlier rows and is
    null for a key's first row; with one order column "strictly earlier"
    means a smaller order value, so rows that share a value never see each
    other.  Key columns must not be null.

    A bucket spans ``rows_per_bucket`` values of the first order column.
    Where many rows share a value, pass fewer: 1 leaves only the rows of one
    value together.
    """
    frame_end = 0 if inclusive else -1
    by_value = not inclusive and len(order) == 1
    order_cols = [F.col(c) for c in order]
    # A single order column keeps the per-bucket aggregate a hash aggregate.
    order_key = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)

    base = with_bucket(df, order[0], rows_per_bucket)
    values = {}
    for i, a in enumerate(aggs):
        if a.value is not None:
            values[a.name] = F.col(f"_v{i}")
            base = base.withColumn(f"_v{i}", a.value)

    totals = base.groupBy(*keys, "_bucket").agg(
        *[_bucket_agg(a, values.get(a.name), order_key).alias(f"_b{i}") for i, a in enumerate(aggs)])
    # The windows come before the join: their order also serves the join, so the rows are sorted once.
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    w = (w.rangeBetween(Window.unboundedPreceding, -1) if by_value
         else w.rowsBetween(Window.unboundedPreceding, frame_end))
    local = base.select("*", *[_window_agg(a, values.get(a.name)).over(w).alias(f"_l{i}") for i, a in enumerate(aggs)])
    out = local.join(_before(totals, keys, aggs), on=[*keys, "_bucket"], how="left")
    for i, a in enumerate(aggs):
        out = out.withColumn(a.name, _combine(a, F.col(f"_p{i}"), F.col(f"_l{i}")))
    return out.drop("_bucket", *[f"_{kind}{i}" for kind in "vlp" for i in range(len(aggs))])

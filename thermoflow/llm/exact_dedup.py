"""Exact duplicates of texts, found with an extendible-hash index on shared files.

Texts are equal when they have the same bytes once white space is deleted.
The index lives in the shared folder:

* ``entries`` holds every row with the 64-bit key of its text.  Rows of one
  Arrow batch with equal bytes have one leader, which alone is looked up
  further, so a text that fills a third of all rows never gathers in a task.
* The directory maps leading key bits to buckets.  It doubles until no
  bucket holds more bytes than its capacity; only overfull buckets split.
  A bucket with a single key can't split and stays a chain.
* Owner tasks take whole buckets, in key order.  Leaders with equal keys are
  chained and told apart by comparing their bytes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.llm.tasks import WHITE, add_columns, broadcast_if_small, column_bytes, field_bytes, record_batch, run_tasks, save

ENTRY = ("row_id long, digest binary, key long, lead long, size long, "
         "best_chars long, best_row long, members long")


def entries(docs: DataFrame, text: str, ident: str) -> DataFrame:
    """Every row with its key, its leader and, at leaders, the best row and the count of its batch."""
    kind = docs.schema[ident].dataType.simpleString()

    def enter(row: pa.StructArray, start: int) -> list:
        ids = pc.struct_field(row, ident).to_pylist()
        chars = pc.fill_null(pc.utf8_length(pc.struct_field(row, text)), 0).to_pylist()
        groups: dict[bytes, list[int]] = {}
        for k, raw in enumerate(field_bytes(row, text)):
            groups.setdefault(raw.translate(None, WHITE), []).append(k)
        n = len(ids)
        digest, key, lead = [b""] * n, [0] * n, [0] * n
        size, best_chars, best_id, best_row, members = ([None] * n for _ in range(5))
        for plain, rows in groups.items():
            hashed, first = hashlib.sha256(plain).digest(), rows[0]
            for k in rows:
                digest[k], key[k], lead[k] = hashed, int.from_bytes(hashed[:8], "big", signed=True), start + first
            top = min(rows, key=lambda k: (-chars[k], ids[k] is None, ids[k] if ids[k] is not None else 0, k))
            size[first], members[first] = len(plain), len(rows)
            best_chars[first], best_id[first], best_row[first] = chars[top], ids[top], start + top
        return [pa.array(range(start, start + n), pa.int64()), pa.array(digest, pa.binary()), pa.array(key, pa.int64()),
                pa.array(lead, pa.int64()), *(pa.array(x, pa.int64()) for x in (size, best_chars, best_row, members)),
                pa.array(best_id, pc.struct_field(row, ident).type)]

    return add_columns(docs, f"{ENTRY}, best_id {kind}", enter)


def prefix(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def buckets(leaders: DataFrame, capacity: int) -> tuple[Column, int]:
    """The bucket of a key as an expression, and how many buckets there are.

    The directory starts at the depth at which an average bucket is within
    its capacity.  Each doubling reads one more key bit and splits only the
    buckets that are overfull; the driver sees just those.
    """
    key = F.col("key")
    total = leaders.agg(F.sum("size")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(total, 1) / capacity)))
    splits: list[tuple[int, list[int]]] = []
    here = leaders.select("key", "size")
    for deeper in range(depth, 63):
        full = [r[0] for r in here.groupBy(prefix(key, deeper).alias("bucket"))
                .agg(F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
                .where((F.col("size") > 2 * capacity) & (F.col("low") < F.col("high"))).select("bucket").collect()]
        if not full:
            break
        splits.append((deeper, full))
        here = here.where(prefix(key, deeper).isin(full))
    bucket = F.struct(F.lit(depth).alias("depth"), prefix(key, depth).alias("prefix"))
    for deeper, full in splits:
        split = F.struct(F.lit(deeper + 1).alias("depth"), prefix(key, deeper + 1).alias("prefix"))
        bucket = F.when(prefix(key, deeper).isin(full), split).otherwise(bucket)
    return bucket, 2 ** depth + sum(len(full) for _, full in splits)


def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain leaders with equal keys, compare bytes and name each text's best row.

    Only the texts of the current key are held.
    """
    names = ["lead", "keep_id", "keep_row", "group_size"]
    key, chain, done = None, [], []

    def settle() -> None:
        for _, (_, null, ident, row), members, leads in chain:
            done.extend((lead, None if null else ident, row, members) for lead in leads)
        chain.clear()

    def flush(kind: pa.DataType) -> pa.RecordBatch:
        kinds = [pa.int64(), kind, pa.int64(), pa.int64()]
        batch = record_batch([pa.array(x, t) for x, t in zip(zip(*done, strict=True), kinds, strict=True)], names)
        done.clear()
        return batch

    for batch in batches:
        at = dict(zip(batch.schema.names, batch.columns, strict=True))
        columns = (at[n].to_pylist() for n in ("key", "lead", "best_chars", "best_id", "best_row", "members"))
        for raw, k, lead, chars, ident, row, members in zip(column_bytes(at["text"]), *columns, strict=True):
            if k != key:
                settle()
            key, plain = k, raw.translate(None, WHITE)
            rank = (-chars, ident is None, 0 if ident is None else ident, row)
            group = next((g for g in chain if g[0] == plain), None)
            if group:
                group[1], group[2] = min(group[1], rank), group[2] + members
                group[3].append(lead)
            else:
                chain.append([plain, rank, members, [lead]])
        if done:
            yield flush(at["best_id"].type)
    settle()
    if done:
        yield flush(at["best_id"].type)


def decisions(index: DataFrame, text: str, capacity: int) -> DataFrame:
    """For each leader, the row that stays of its text and how many rows have that text."""
    leaders = index.where("lead = row_id")
    bucket, count = buckets(leaders, capacity)
    kind = index.schema["best_id"].dataType
    owned = (leaders.select(F.col("row").getField(text).alias("text"), "key", "lead", "best_chars", "best_id", "best_row", "members", bucket.alias("bucket"))
             .repartition(count, "bucket").drop("bucket").sortWithinPartitions("key"))
    return run_tasks(owned, own, T.StructType([T.StructField("lead", T.LongType()), T.StructField("keep_id", kind),
                                               T.StructField("keep_row", T.LongType()), T.StructField("group_size", T.LongType())]))


def exact_groups(docs: DataFrame, text: str = "text", ident: str = "doc_id", capacity: int = 64 << 20) -> DataFrame:
    """One row per row of ``docs``: the id of the row that stays of its text, the group's size, and whether it is this row.

    Of equal texts the row with the most code points stays, then the one with
    the smallest id; a null id comes last, and of wholly equal rows one stays.
    Null counts as empty, and empty texts are equal to each other.  An empty
    table gives no rows.  Other columns are ignored, whatever their names.
    """
    index = save(entries(docs.select(ident, text), text, ident), "exact-dedup/entries")
    rows = index.select(F.col("row").getField(ident).alias(ident), "row_id", "lead", F.lower(F.hex("digest")).alias("text_sha256"))
    return rows.join(decisions(index, text, capacity), "lead").select(
        ident, "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame, text: str = "text", ident: str = "doc_id", capacity: int = 64 << 20) -> DataFrame:
    """``docs`` with one row of each text, all columns as they were.

    The row that stays is that of :func:`exact_groups`: null and empty texts are
    equal, so one of them stays; ids may repeat or be null.  An empty table
    stays empty.  Rows that go are named in a small table, so the others aren't
    moved.
    """
    index = save(entries(docs, text, ident), "exact-dedup/entries")
    # A text whose key no other leader has needs no comparison, only the copies in its own batch go.
    leaders = index.where("lead = row_id")
    again = save(leaders.groupBy("key").count().where("count > 1").select("key"), "exact-dedup/again")
    several = decisions(index.join(broadcast_if_small(again), "key", "left_semi"), text, capacity).select("lead", "keep_row")
    alone = leaders.join(broadcast_if_small(again), "key", "left_anti").where("members > 1").select("lead", F.col("best_row").alias("keep_row"))
    gone = (index.select("row_id", "lead").join(several.union(alone), "lead").where("row_id <> keep_row")
            .select(F.col("row_id").alias("gone")))
    gone = broadcast_if_small(save(gone, "exact-dedup/gone"))
    return index.join(gone, F.col("row_id") == F.col("gone"), "left_anti").select("row.*")

"""Helpers that the operators share: task functions over Arrow batches, words, saved tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermoflow.session import local_path, run_folder, ship_library

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = b" \t\n\x0b\x0c\r"

#: Bytes after which a numpy pass over texts ends.
CHUNK_BYTES = 2 << 20

#: Most bytes of a batch of rows on its way to a Python worker, which holds several batches at a time.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


#: Where :func:`save` notes the folders that it makes, if anyone wants to know.
_noted: list[list[str]] = []


@contextmanager
def noting(folders: list[str]) -> Iterator[None]:
    """Add the folders of all tables that are saved meanwhile to ``folders``."""
    _noted.append(folders)
    try:
        yield
    finally:
        _noted.remove(folders)


def remove_saved(folders: list[str]) -> None:
    """Remove noted folders, once nothing reads their tables any more."""
    while folders:
        store, place = fs.FileSystem.from_uri(local_path(folders.pop()))
        if store.get_file_info(place).type == fs.FileType.Directory:
            store.delete_dir(place)


def save(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: computed once, and safe from lost executors."""
    path = run_folder(df.sparkSession, job)
    for folders in _noted:
        folders.append(path)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_tasks(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | T.StructType) -> DataFrame:
    """``mapInArrow`` with this package's functions shipped to the workers.

    Batches hold ``BATCH_BYTES`` at most.  Spark has only a setting of the
    session for that, so it is set there, unless the session has its own.
    """
    ship_library(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, BATCH_BYTES)
    return df.mapInArrow(work, schema)


def add_columns(df: DataFrame, columns: str, work: Callable[[pa.StructArray, int], list]) -> DataFrame:
    """Rows of ``df`` as one struct column ``row`` beside computed ``columns``.

    Keeping the input in a struct means that none of its names can clash
    with the computed ones.  ``work`` gets a batch's structs and returns the
    computed columns in the order of ``columns``.
    """
    added = T.StructType.fromDDL(columns)
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    schema = T.StructType([*packed.schema.fields, *added.fields])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = TaskContext.get().partitionId() << 33
        for batch in batches:
            if batch.num_rows:
                yield record_batch([batch.column(0), *work(batch.column(0), start)], schema.names)
                start += batch.num_rows

    return run_tasks(packed, over, schema)


def record_batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def field_bytes(row: pa.StructArray, name: str) -> list[bytes]:
    """A text field as UTF-8 bytes; null is empty."""
    return column_bytes(pc.struct_field(row, name))


def column_bytes(column: pa.Array) -> list[bytes]:
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


class WordHashes:
    """64-bit hashes of all words of many texts, by numpy over their joined bytes.

    A word's hash is a sum over its bytes, each times a random number of its
    place in the word, so one running sum over a chunk gives those of all its
    words; equal words have equal hashes anywhere.  With ``lower``, A-Z count
    as a-z.
    """

    def __init__(self, lower: bool = False):
        self.table = mixed(np.arange(1, 257, dtype=np.uint64))
        if lower:
            self.table[65:91] = self.table[97:123]
        self.white = np.isin(np.arange(256), list(WHITE))
        self.table[self.white] = 0
        self.places = np.empty(0, np.uint64)

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words start and the last's end."""
        joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        white = self.white[joined]
        edges = np.flatnonzero(white[1:] != white[:-1]) + 1
        if not white[0]:
            edges = np.concatenate([[0], edges])
        start, end = edges[::2], edges[1::2]
        place = np.arange(len(joined), dtype=np.int32)
        place -= np.repeat(np.r_[0, start].astype(np.int32), np.diff(np.r_[0, start, len(joined)]))
        if len(self.places) <= place.max():  # as many as the longest word needs, not the chunk
            self.places = mixed(np.arange(1, 2 * int(place.max()) + 3, dtype=np.uint64)) | np.uint64(1)
        sums = self.table[joined]
        sums *= self.places[place]
        np.cumsum(sums, out=sums)
        before = np.where(start > 0, sums[start - 1], np.uint64(0))
        return mixed(sums[end - 1] - before), np.searchsorted(start, np.cumsum([0, *(len(t) + 1 for t in texts)]))


def word_chunks(texts: list[bytes], hashes: WordHashes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of several texts at a time: first text's index, hashes, and where each text starts and the last ends."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or k == len(texts) - 1:
            yield first, *hashes.of(texts[first:k + 1])
            first, size = k + 1, 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of them can be compared or cut."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; positions near the end are left out."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k:k + n]
    return mixed(out)


def labelled_sample(spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str, limit: int,
                    text: str = "text", ident: str = "doc_id") -> DataFrame:
    """At most ``limit`` labelled texts, spread evenly over the ids, as ``ident, text, label``.

    Only the ids and labels are ordered and broadcast, so the bound on both is ``limit``.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(ident).isNotNull())
              .groupBy(ident).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64(ident), ident).limit(limit))
    return docs.select(ident, text).where(F.col(text).isNotNull()).join(F.broadcast(chosen), ident)


def broadcast_if_small(saved: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a saved table of narrow rows for broadcast if it has at most ``rows``; else Spark joins it by shuffling."""
    return F.broadcast(saved) if saved.limit(rows + 1).count() <= rows else saved

"""Replay a stored table as a stream whose offsets are arrival numbers.

Offsets are values of an integral order column (``seq``).  A micro-batch
covers everything that has landed since the last one: the range from the
committed offset up to the greatest order value present.  The range is read in
slices of ``rows_per_slice`` order values, in parallel on the executors, each
with a range filter that Parquet row-group statistics can skip on and with its
rows in order.  A restart from the checkpoint resumes at the next seq, so new
rows have to have higher numbers than those that landed before.

Use it where offsets must be arrival numbers; :mod:`thermoflow.streaming.runs`
reads tables with Spark's own file source.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from thermoflow.session import local_path, ship_library

FORMAT = "thermoflow_seq_replay"


#: Footers that are read at a time.
FOOTERS = 32


class _Range(InputPartition):
    """Order values above ``lo`` up to ``hi``, and the files that have some of them."""

    def __init__(self, lo: int, hi: int, files: list[str]):
        self.lo = lo
        self.hi = hi
        self.files = files


def _dataset(path: str, files: list[str] | None = None) -> ds.Dataset:
    """The table at ``path``, or only some of its files."""
    store, place = fs.FileSystem.from_uri(local_path(path))
    return ds.dataset(files or place, format="parquet", filesystem=store)


def _file_bounds(fragment: ds.ParquetFileFragment, order: str) -> tuple[int, int] | None:
    """Least and greatest ``order`` of a file: from its footer, or from the column where the footer has no statistics."""
    found = [group.statistics.get(order) if group.statistics else None for group in fragment.row_groups]
    if None in found:
        both = pc.min_max(fragment.to_table(columns=[order]).column(order)).as_py()
        found = [both] if both["min"] is not None else []
    return (min(f["min"] for f in found), max(f["max"] for f in found)) if found else None


class _Reader(DataSourceStreamReader):
    def __init__(self, schema, options):
        self.path = options["path"]
        self.order = options.get("order", "seq")
        self.rows_per_slice = int(options.get("rows_per_slice", "1000000"))
        self.columns = [f.name for f in schema.fields]
        self.files = {}

    def _bounds(self) -> tuple[int, int]:
        """Range of all files that have landed by now; each footer is read once."""
        landed = [f for f in _dataset(self.path).get_fragments() if f.path not in self.files]
        with ThreadPoolExecutor(FOOTERS) as readers:
            bounds = readers.map(lambda fragment: _file_bounds(fragment, self.order), landed)
            self.files.update(zip([f.path for f in landed], bounds))
        known = [b for b in self.files.values() if b]
        return (min(b[0] for b in known), max(b[1] for b in known)) if known else (1, 0)

    def initialOffset(self):
        return {"seq": self._bounds()[0] - 1}

    def latestOffset(self):
        return {"seq": self._bounds()[1]}

    def partitions(self, start, end):
        lo, hi = start["seq"], end["seq"]
        self._bounds()  # a job that goes on from its checkpoint has not looked at the files yet
        slices = []
        for a in range(lo, hi, self.rows_per_slice):
            b = min(hi, a + self.rows_per_slice)
            files = [path for path, bounds in self.files.items() if bounds and bounds[0] <= b and bounds[1] > a]
            if files:
                slices.append(_Range(a, b, files))
        return slices

    def commit(self, end):
        pass

    def read(self, partition):
        field = ds.field(self.order)
        table = _dataset(self.path, partition.files).to_table(columns=self.columns, filter=(field > partition.lo) & (field <= partition.hi))
        yield from table.sort_by(self.order).to_batches()


class SeqReplaySource(DataSource):
    """Options: ``path``, ``order`` (default ``seq``), ``rows_per_slice``; schema is required."""

    @classmethod
    def name(cls):
        return FORMAT

    def streamReader(self, schema):
        return _Reader(schema, self.options)


def replay_stream(spark: SparkSession, path: str, schema: str, order: str = "seq", rows_per_slice: int = 1_000_000) -> DataFrame:
    """A streaming DataFrame over the Parquet table at ``path``, in ``order`` ranges."""
    ship_library(spark)
    spark.dataSource.register(SeqReplaySource)
    return (spark.readStream.format(FORMAT).schema(schema).option("path", path).option("order", order)
            .option("rows_per_slice", str(rows_per_slice)).load())

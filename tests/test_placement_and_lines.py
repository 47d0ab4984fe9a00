"""Placement of keys, numbered lines of large files, lifecycle hooks and table functions against plain Python."""

import collections
import os
import random

import pytest
from pyspark.errors import PythonException

from thermoflow.operators import partitioning, udf
from thermoflow.plans import custom, monitoring, streams
from thermoflow.sources.text import read_lines


@pytest.mark.parametrize("n", [1, 3, 7])
@pytest.mark.parametrize("sizes", [[500, 40, 40, 39, *[1] * 60, *[3] * 30], [10] * 50, [100], [5, 5], [300, 300, 1], []])
def test_balanced_partitions(spark, sizes, n):
    rows = [(key, k) for key, size in enumerate(sizes) for k in range(size)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 0)], "key long, row long")
    placed = partitioning.with_partition_index(partitioning.balanced(df, n, "key"), "really")
    found = placed.where("key IS NOT NULL").collect()
    assert sorted((r.key, r.row) for r in found) == sorted(rows) and placed.count() == len(rows) + 1
    parts = collections.defaultdict(collections.Counter)
    for r in found:
        assert r.really == r.partition_index < n
        parts[r.really][r.key] += 1
    assert sum(map(len, parts.values())) == len(sizes)
    assert all((held.total() - min(held.values())) * n <= len(rows) for held in parts.values())


def test_partitions_of_a_large_input_are_spread_over_tasks(spark, tmp_path):
    """Made-up lines in more files than there are partitions."""
    lines = [(k, f"sensor_{k % 7},{k},20.5" if k % 5 else "no reading") for k in range(300)]
    spark.createDataFrame(lines, "seq long, line string").repartition(10).write.parquet(str(tmp_path / "sensor_lines.parquet"))
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a task for each file
    try:
        rows = custom.shuffle_and_key_partitioning(spark, str(tmp_path), 3, str(tmp_path / "out")).collect()
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
    found = {branch: sorted((r.seq, r.value) for r in rows if r.branch == branch) for branch in ("input", "shuffle", "keyBy")}
    assert found["input"] == found["shuffle"] == lines
    assert found["keyBy"] == [(k, f"sensor_{k % 7}") for k, _ in lines if k % 5]
    assert {r.partition_index for r in rows} == {0, 1, 2}
    assert len({(r.value, r.partition_index) for r in rows if r.branch == "keyBy"}) == 7
    for branch in ("input", "shuffle"):
        assert len(list((tmp_path / "out" / f"branch={branch}").glob("*.parquet"))) > 3


@pytest.mark.parametrize("block", ["64b", "128m"])
def test_numbered_lines(spark, tmp_path, block):
    """Made-up files with empty and very long lines, carriage returns, and no line feed at the end."""
    pick = random.Random(2)
    texts = {f"f{k}": [pick.choice(["", "a", "b\r", " c d ", "é" * 40, "x" * 3000]) for _ in range(pick.randint(1, 200))] for k in range(4)}
    texts["f9"] = ["last"]
    for name, lines in texts.items():
        os.makedirs(tmp_path / f"name={name}")
        (tmp_path / f"name={name}" / "text.txt").write_bytes("\n".join(lines).encode() + b"\n" * (name != "f9"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)  # small: many tasks read one file
    try:
        got = read_lines(spark, str(tmp_path))
        assert block == "128m" or got.select("file").rdd.getNumPartitions() > 1
        found = collections.defaultdict(list)
        for r in sorted(got.collect(), key=lambda r: (r.name, r.line_no)):
            found[r.name].append((r.line_no, r.value))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == {name: list(enumerate(lines, 1)) for name, lines in texts.items()}


@pytest.mark.parametrize("fails", [False, True])
def test_close_runs_once_for_each_task(spark, tmp_path, fails):
    def open_task(context):
        name = str(tmp_path / f"{context.partitionId()}-{context.attemptNumber()}")
        open(f"{name}.opened", "x").close()  # a second call would fail
        return name

    def work(batch, name, context):
        if fails and context.partitionId() == 1:
            raise ValueError("made up")
        return batch

    df = udf.map_with_lifecycle(spark.range(0, 4000, 1, 4), work, "id long", open_task, lambda name: open(f"{name}.closed", "x").close())
    if fails:
        with pytest.raises(PythonException, match="made up"):
            df.collect()
        assert os.path.exists(tmp_path / "1-0.closed")
    else:
        assert df.count() == 4000
        assert sorted(os.listdir(tmp_path)) == sorted(f"{k}-0.{what}" for k in range(4) for what in ("opened", "closed"))


def test_table_function_numbers_words(spark, odd_dir):
    found = collections.defaultdict(list)
    for r in sorted(custom.sql_table_function_words(spark, odd_dir).collect(), key=lambda r: (r.file_name, r.word_no)):
        found[r.file_name].append((r.word_no, r.line_id, r.word))
    lines = collections.defaultdict(list)
    for r in sorted(spark.read.parquet(f"{odd_dir}/text_lines.parquet").collect(), key=lambda r: (r.line_no, r.line_id)):
        words = r.value.rstrip(" ").split(" ") if r.value.strip(" ") or not r.value else []
        lines[r.file_name] += [(r.line_id, w) for w in words]
    assert found == {name: [(k, *word) for k, word in enumerate(words, 1)] for name, words in lines.items() if words}


def test_saved_counts_are_those_written(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    streams.resumable_keyed_count(spark, small_dir, folder)
    report = monitoring.saved_counts(spark, folder)
    expected = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").where("id IS NOT NULL").groupBy("id").count().collect()
    assert sorted(map(tuple, report.collect())) == sorted((r.id, r["count"], r["count"], True) for r in expected)

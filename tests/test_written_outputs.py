"""Jobs that end in a folder, a table or a store leave there what they return."""

import json
import os
import tempfile

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from thermoflow.plans import custom, lines, readings, topic_streams, words
from thermoflow.sinks.folders import write_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("job, column", [(lines.text_file_source_print, "line"), (lines.bulk_export_formatted_readings, "text"),
                                         (readings.labelled_text_sink, "text")])
def test_text_outputs(spark, small_dir, out, job, column):
    rows = job(spark, small_dir, out_dir=out)
    # Lines of text end at "\n" alone, so a "\r" is part of the line.
    back = spark.read.option("lineSep", "\n").text(out)
    assert rows.count() > 1000 and _same(back, rows.select(column))


@pytest.mark.parametrize("job", [words.file_word_count, readings.file_rolling_max, readings.file_rolling_reduce,
                                 readings.threshold_connect_warnings, custom.rich_map_partition_index])
def test_table_outputs_are_written_once(spark, small_dir, out, job):
    rows = job(spark, small_dir, out_dir=out)
    assert rows.count() > 0 and _same(spark.read.parquet(out), rows)
    with pytest.raises(AnalysisException):  # nothing that is there is replaced
        job(spark, small_dir, out_dir=out)


@pytest.mark.parametrize("job, branches", [(lines.line_transform_fanout, {"map", "flatMap", "filter"}),
                                           (readings.threshold_split_select, {"high", "low", "all"}),
                                           (custom.shuffle_and_key_partitioning, {"input", "shuffle", "keyBy"})])
def test_branches_have_folders_of_their_own(spark, small_dir, out, job, branches):
    rows = job(spark, small_dir, out_dir=out)
    assert {name.removeprefix("branch=") for name in os.listdir(out) if "=" in name} == branches
    for branch in branches:
        assert spark.read.parquet(f"{out}/branch={branch}").count() == rows.where(F.col("branch") == branch).count() > 0


def test_ingest_twice_leaves_each_line_once(spark, small_dir, out):
    first = lines.bulk_ingest_sensor_lines(spark, small_dir, out).count()
    again = lines.bulk_ingest_sensor_lines(spark, small_dir, out)
    assert again.count() == first and _same(again, lines.good_lines(spark, small_dir, ("seq", "source_file")))
    bad = lines.ingested(spark, out, "quarantine").select("seq", "source_file", "line", "reason")
    assert bad.count() > 0 and _same(bad, lines.quarantine_lines(spark, small_dir).select(*bad.columns))


def folder_store(path):
    """Connects to a made-up store for tests: one file for each field or document, named by its key."""
    class Folder:
        def put(self, key, value):
            with open(os.path.join(path, key.encode().hex() or "empty"), "w") as file:
                json.dump([key, value], file)

        def hset(self, name, mapping):
            for key, value in mapping.items():
                self.put(key, value)

        def bulk(self, actions):
            for action in actions:
                self.put(action["_id"], action["_source"])

    return lambda: Folder()


def test_topic_quarantine_holds_what_is_not_published(spark, odd_dir, monkeypatch):
    folders = []
    run = topic_streams.run_job
    monkeypatch.setattr(topic_streams, "run_job", lambda *a: folders.append(run(*a)) or folders[-1])
    published = topic_streams.topic_to_topic_etl(spark, odd_dir)
    held = spark.read.parquet(f"{folders[0]}/out").where("value IS NULL")
    records = spark.read.parquet(f"{odd_dir}/sensor_messages.parquet")
    assert held.where("reason is null").count() == 0 < held.where("record is null").count()
    assert _same(held.select("partition", "offset").union(published.select("partition", "offset")), records.select("partition", "offset"))


def test_branches_are_written_without_sorting(spark, out):
    """Tasks report how many files they may keep open while the branches are written."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"

    def open_files(batches):
        for batch in batches:
            yield batch.assign(files=int(TaskContext.get().getLocalProperty(setting) or 0))

    before = spark.conf.get(setting)
    rows = spark.range(0, 90, 1, 2).selectExpr("id", "cast(id % 3 AS string) AS branch").mapInPandas(open_files, "id long, branch string, files int")
    found = write_table(rows, "branches", out, branch="branch").collect()
    assert sorted((r.id, r.branch) for r in found) == [(k, str(k % 3)) for k in range(90)]
    assert min(r.files for r in found) >= 3 and spark.conf.get(setting) == before

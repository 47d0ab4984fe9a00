"""A corpus for training a language model, from raw documents to packed sequences.

Each stage takes the documents that the one before kept, and is written as
Parquet before the next one reads it.  So a stage first removes the tables that
earlier stages saved for their own work; one corpus at a time can be prepared in
a process.

A null text counts as an empty one, ids may repeat or be null, and columns may
have any names; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.exact_dedup import drop_exact_copies
from thermoflow.llm.jaccard_join import drop_near_duplicates
from thermoflow.llm.packing import pack
from thermoflow.llm.quality_rules import keep_good
from thermoflow.llm.queries import tokenizer_file
from thermoflow.llm.substring_dedup import drop_repeats
from thermoflow.llm.tasks import noting, remove_saved, save
from thermoflow.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Folders of the tables that the latest stage saved for its own work.
_used: list[str] = []


def tidy(stage: Stage) -> Stage:
    """``stage``, after the working tables of the stage before it are gone."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_saved(_used)
        with noting(_used):
            return stage(spark, docs, sf_dir)

    return run_stage


@tidy
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels."""
    return keep_good(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))


@tidy
def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


@tidy
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles."""
    return drop_near_duplicates(docs, percent=80, size=5)


@tidy
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that several of them share."""
    return drop_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@tidy
def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, in sequences of 1024."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs, before = read_table(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        kept, written = stage(spark, docs, sf_dir), []
        with noting(written):
            docs = save(kept, f"pipeline/{name.replace(' ', '-')}")
        remove_saved(before)
        before = written
    remove_saved(_used)
    return docs

"""Word-count jobs over note files and the shared documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.operators import words
from thermoflow.sinks.folders import write_table
from thermoflow.sources import tables


def words_with_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every note line: ``line_id, position, word``."""
    return words.tokens(tables.spread(tables.text_lines(spark, tables_dir).select("line_id", "value"), "line_id"))


def file_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final number of occurrences of every token over all note lines, written as a table."""
    return write_table(words.word_count(words_with_position(spark, tables_dir)), "file_word_count", out_dir)


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over the shared documents: newline-separated lines, then single spaces."""
    docs = tables.spread(tables.read_table(spark, tables_dir, "documents", ["doc_id", "text"]), "doc_id")
    return words.word_count(words.document_tokens(docs))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token in (line_id, position) order, the running count of its word."""
    toks = words_with_position(spark, tables_dir)
    return words.running_word_count(toks, ["line_id", "position"]).select("line_id", "position", "word", "count")

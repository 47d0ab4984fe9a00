"""Tokenising lines and counting words.

Tokens come from splitting on the single space character exactly as
Java's ``String.split(" ")`` does: empty tokens from leading or doubled
spaces are kept, trailing empty tokens are dropped, a line of only spaces
yields none and an empty line yields one empty token.  Case, punctuation,
tabs and Unicode forms are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import split_dropping_trailing
from thermoflow.operators import prefix


def tokens(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep + (position, word)``, position 0-based."""
    return lines.select(
        *keep, F.posexplode(split_dropping_trailing(F.col(text_col), " ")).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))


def document_tokens(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Tokens of multi-line texts: split on newline first, then on single spaces."""
    lines = docs.select(*keep, F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line_no", "line"))
    return tokens(lines, "line", keep=(*keep, "line_no"))


def word_count(token_rows: DataFrame) -> DataFrame:
    """Final occurrences per word: partial counts per task, then one shuffle of words."""
    return token_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(token_rows: DataFrame, order: list[str],
                       rows_per_bucket: int = prefix.DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """For every token, how often its word has occurred up to it in ``order``.

    The most common word can hold a tenth of all tokens, so the count runs
    through the bucketed prefix rather than one window per word.
    """
    return prefix.running(token_rows, ["word"], order, [prefix.count("count")],
                          rows_per_bucket=rows_per_bucket)

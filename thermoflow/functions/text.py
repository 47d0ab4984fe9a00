"""Text column helpers: Java-style splitting, number text and record text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing(col: Column, sep: str) -> Column:
    """Split on a literal separator the way Java's ``String.split`` does.

    Empty fields at the end are dropped, other empty fields are kept; an
    empty string gives one empty field, and a string made only of
    separators gives none.  ``\\z`` (not ``$``) anchors the trailing strip
    so that a final line break is never mistaken for the end of input.
    """
    esc = re.escape(sep)
    stripped = F.regexp_replace(col, f"(?:{esc})+\\z", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def number_text(col: Column) -> Column:
    """A double as Java writes it: ``30.0``, ``22.52``, ``1.0E7``, ``1.0E-4``, ``NaN``.

    Spark renders doubles with the JVM's ``Double.toString``: the shortest
    decimal that reads back to the same value for every value of the
    readings, '.0' for whole values, and exponent form outside
    [0.001, 10^7).
    """
    return col.cast("double").cast("string")


def null_text(col: Column) -> Column:
    """Value as text, with the word ``null`` for a missing value."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def record_text(id_col: Column, ts_col: Column, temp_col: Column) -> Column:
    """The reading's record text ``SensorReading{id='…', timestamp=…, temperature=…}``."""
    return F.concat(
        F.lit("SensorReading{id='"), F.coalesce(id_col, F.lit("null")),
        F.lit("', timestamp="), null_text(ts_col.cast("bigint")),
        F.lit(", temperature="), F.coalesce(number_text(temp_col), F.lit("null")),
        F.lit("}"),
    )


def labelled(label: str, text: Column) -> Column:
    """Prefix ``label> `` as a print sink does; an empty label adds nothing."""
    if not label:
        return text
    return F.concat(F.lit(f"{label}> "), text)

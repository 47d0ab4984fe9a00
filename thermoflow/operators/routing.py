"""Threshold routing: tag readings, select branches, merge branches.

Tags are a column, not separate datasets, so one scan feeds every branch
and selection is a filter that Catalyst can push toward the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH = "high"
LOW = "low"
DEFAULT_THRESHOLD = 30.0


def is_high(temperature: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``temperature > threshold`` with NaN counted as not greater.

    Spark orders NaN above every number, so the NaN guard is explicit.
    """
    return (temperature > F.lit(threshold)) & ~F.isnan(temperature)


def threshold_tag(temperature: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``'high'`` above the threshold, otherwise ``'low'`` (exactly the threshold is low)."""
    return F.when(is_high(temperature, threshold), F.lit(HIGH)).otherwise(F.lit(LOW))


def tag_readings(df: DataFrame, threshold: float = DEFAULT_THRESHOLD, temp_col: str = "temperature") -> DataFrame:
    """Add a ``tag`` column; rows without a temperature are dropped."""
    return (df.where(F.col(temp_col).isNotNull())
              .withColumn("tag", threshold_tag(F.col(temp_col), threshold)))


def select_tags(tagged: DataFrame, wanted=(HIGH,)) -> DataFrame:
    """Keep rows whose tag is in ``wanted``."""
    return tagged.where(F.col("tag").isin(list(wanted)))


def split_branches(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                   temp_col: str = "temperature") -> DataFrame:
    """Label each reading with every branch it belongs to: its tag and ``all``.

    One row becomes two (``high``/``low`` plus ``all``) through a generator
    over a two-element array, so the input is scanned once.
    """
    tag = threshold_tag(F.col(temp_col), threshold)
    return df.withColumn("branch", F.explode(F.array(tag, F.lit("all"))))


def connect_warnings(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                     temp_col: str = "temperature") -> DataFrame:
    """High rows become ``High Warning``, low rows ``Normal``: a bag union of two branches.

    Both branches come from one parent, so the union is a single projection.
    """
    status = F.when(is_high(F.col(temp_col), threshold), F.lit("High Warning")).otherwise(F.lit("Normal"))
    return df.withColumn("status", status)


def connect_mixed(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  temp_col: str = "temperature") -> DataFrame:
    """High rows keep their temperature with ``high warning``; low rows lose it, ``normal``."""
    high = is_high(F.col(temp_col), threshold)
    return (df.withColumn("status", F.when(high, F.lit("high warning")).otherwise(F.lit("normal")))
              .withColumn(temp_col, F.when(high, F.col(temp_col))))

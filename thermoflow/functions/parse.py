"""The reading-line parse rule, as Spark column expressions.

A reading line is ``id,timestamp,temperature``.  The rule:

* split on ',' and drop empty fields at the end; at least 3 must remain;
* id is field 1, unchanged (it may be empty and keeps spaces and case);
* timestamp is field 2: an optional sign and ASCII digits, no spaces,
  within the 64-bit range;
* temperature is field 3 with leading and trailing characters of code 32
  or less removed: a decimal number with optional sign, fraction and
  exponent, or ``NaN`` / ``Infinity`` with an optional sign;
* further fields are ignored.

Everything here is a JVM-side expression, so parsing stays inside
whole-stage code generation and costs one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoflow.functions.text import split_dropping_trailing

TIMESTAMP_PATTERN = r"\A[+-]?[0-9]+\z"
NUMBER = r"[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
TEMPERATURE_PATTERN = rf"\A{NUMBER}\z"
CONTROL_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
# A good line as one anchored pattern: id (no comma), signed digits, a
# number padded by characters of code 32 or less, then optional further
# fields.  Trailing empty fields never matter for a line that passes,
# because its third field is not empty.
GOOD_LINE_PATTERN = rf"(?s)\A([^,]*),([+-]?[0-9]+),[\x00-\x20]*({NUMBER})[\x00-\x20]*(?:,.*)?\z"

# Reasons a line is rejected, in the order the checks run.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"


def _typed(line: Column):
    """``(matches, id, timestamp, temperature)`` from the single good-line pattern."""
    matches = line.rlike(GOOD_LINE_PATTERN)
    rid = F.regexp_extract(line, GOOD_LINE_PATTERN, 1)
    ts = F.regexp_extract(line, GOOD_LINE_PATTERN, 2).try_cast("bigint")
    # Spark's cast reads NaN and Infinity with either sign, as the rule allows.
    temp = F.regexp_extract(line, GOOD_LINE_PATTERN, 3).try_cast("double")
    return matches, rid, ts, temp


def rejection_reason(line: Column) -> Column:
    """The first failing check of a line already known to be bad.

    Splits the line the Java way (trailing empty fields dropped) and checks
    field count, timestamp, then temperature.
    """
    fields = split_dropping_trailing(line, ",")
    ts_txt = F.get(fields, 1)
    t_txt = F.regexp_replace(F.get(fields, 2), CONTROL_TRIM_PATTERN, "")
    return (F.when(F.size(fields) < 3, F.lit(TOO_FEW_FIELDS))
             .when(~ts_txt.rlike(TIMESTAMP_PATTERN) | ts_txt.try_cast("bigint").isNull(), F.lit(BAD_TIMESTAMP))
             .otherwise(F.lit(BAD_TEMPERATURE)))


def with_parsed(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``reason``, ``id``, ``timestamp`` and ``temperature`` columns.

    ``reason`` is null for a good line and names the first failing check
    otherwise; the typed columns are null for bad lines.  Good lines are
    recognised by one regular-expression match; the field-by-field split
    runs only for lines that fail it.
    """
    line = F.col(line_col)
    matches, rid, ts, temp = _typed(line)
    good = matches & ts.isNotNull()
    return df.select(
        *df.columns,
        F.when(good, F.lit(None).cast("string")).otherwise(rejection_reason(line)).alias("reason"),
        F.when(good, rid).alias("id"),
        F.when(good, ts).alias("timestamp"),
        F.when(good, temp).alias("temperature"),
    )


READING_STRUCT = "struct<id:string,timestamp:bigint,temperature:double>"


def good_readings(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Only the lines that parse, as ``keep + (id, timestamp, temperature)``.

    Each line yields zero or one reading through a generator, like a
    flat-map.  A generator is also where Catalyst stops pushing the test
    down, so the regular expressions run after any redistribution of the
    lines rather than inside the scan task.
    """
    line = F.col(line_col)
    matches, rid, ts, temp = _typed(line)
    reading = F.struct(rid.alias("id"), ts.alias("timestamp"), temp.alias("temperature"))
    found = F.when(matches & ts.isNotNull(), F.array(reading)).otherwise(F.array().cast(f"array<{READING_STRUCT}>"))
    return df.select(*keep, F.inline(found))


def bad_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """The lines that fail the rule, unchanged, with the first failing check."""
    parsed = with_parsed(df.select(*keep, line_col), line_col)
    return parsed.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason")

"""Event-time arithmetic on epoch numbers.

Windows are tumbling and aligned to the epoch: a time ``t`` (ms) belongs to
``[size * floor(t / size), size * floor(t / size) + size)``.  Working on
epoch milliseconds as longs keeps window assignment exact and free of
time-zone rules; it is the same assignment ``F.window`` makes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
DAY_MS = 86_400_000
# The farthest epoch second, either way, that is told apart: its milliseconds
# still fit 64 bits when delays and window sizes are added.
FARTHEST_SECOND = 9_000_000_000_000_000


def event_time_ms(seconds: Column) -> Column:
    """Epoch seconds to epoch milliseconds; times beyond ``FARTHEST_SECOND`` count as that one."""
    far = F.lit(FARTHEST_SECOND).cast("bigint")
    whole = seconds.cast("bigint")
    return F.when(whole > far, far).when(whole < -far, -far).otherwise(whole) * F.lit(SECOND_MS)


def window_end_ms(time_ms: Column, size_ms: int) -> Column:
    """Exclusive end (ms) of the tumbling window holding ``time_ms``."""
    size = F.lit(size_ms).cast("bigint")
    return time_ms - F.pmod(time_ms, size) + size


def timestamp_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(ts)

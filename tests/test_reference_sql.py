"""Each job with a plain SQL statement of its result agrees with DuckDB on the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from thermoflow.plans import custom, lines, readings, reference_sql as R, words


def test_java_number_text_in_sql():
    import brute
    from thermoflow.plans.reference_sql import _java_number

    values = [22.52, 30.0, 1e7, 1.5e7, 12345678.9, 1e16, 1.234e17, 1e-4, 1.5e-5, 0.000999, -2.5e-7, -3e8,
              0.001, 9999999.0, -0.0, 100.0, float("nan"), float("inf"), -float("inf")]
    got = duckdb.sql("SELECT " + ", ".join(_java_number(f"CAST('{v!r}' AS DOUBLE)") for v in values)).fetchall()[0]
    assert list(got) == [brute.java_double(v) for v in values]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in ["sensor_lines", "sensor_readings", "text_lines", "events", "sensor_tmp", "documents"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


STREAM_JOBS = {
    "KEYED_STATE_RUNNING_COUNT_SQL": "keyed_state_running_count",
    "OPERATOR_STATE_RUNNING_COUNT_SQL": "operator_state_running_count",
    "COUNT_WINDOW_AVERAGE_SQL": "count_window_average",
    "STREAM_WORD_COUNT_SQL": "stream_word_count",
    "STORED_READINGS_REPLAY_SOURCE_SQL": "stored_readings_replay_source",
    "STREAM_SQL_UPSERT_LATEST_SQL": "stream_sql_upsert_latest",
    "EVENT_TIME_WINDOW_MIN_LATE_SQL": "event_time_window_min_late",
    "KEYED_STATE_USER_FUNCTION_SQL": "keyed_state_user_function",
    "COUNT_WINDOW_USER_AGGREGATE_SQL": "count_window_user_aggregate",
    "HIGH_TEMPERATURE_EPISODES_SQL": "high_temperature_episodes",
}


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_equals_sql(spark, data_root, name):
    from thermoflow.plans import keyed_streams, streams

    folder = f"{data_root}/sf0.001"
    con = duckdb.connect()
    for t in ["sensor_lines", "sensor_readings", "text_lines", "sensor_tmp"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(getattr(R, name)).fetchall()
    job = STREAM_JOBS[name]
    df = getattr(streams if hasattr(streams, job) else keyed_streams, job)(spark, folder)
    assert df.columns == [c[0] for c in con.description]
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    assert got == Counter(tuple(_norm(x) for x in r) for r in expected)


def test_resend_report_equals_sql(spark, duck):
    folder, con = duck
    expected = con.execute(R.RESEND_REPORT_SQL).fetchall()
    got = Counter(tuple(_norm(x) for x in r) for r in lines.resend_report(spark, folder).collect())
    assert got == Counter(tuple(_norm(x) for x in r) for r in expected)


SHARED = [("ROLLING_REDUCE_MAX_TEMP_SQL", custom.udf_ordered_fold), ("WORDS_WITH_POSITION_SQL", custom.udtf_flatmap),
          ("BULK_INGEST_SENSOR_LINES_SQL", lines.bulk_ingest_sensor_lines)]


@pytest.mark.parametrize("name,job", SHARED, ids=[n for n, _ in SHARED])
def test_user_function_jobs_equal_sql(spark, duck, name, job):
    folder, con = duck
    expected = con.execute(getattr(R, name)).fetchall()
    got = Counter(tuple(_norm(x) for x in r) for r in job(spark, folder).collect())
    assert got == Counter(tuple(_norm(x) for x in r) for r in expected)

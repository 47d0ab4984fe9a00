"""Plain SQL statements of job results, for checking the jobs on small tables.

Each constant states, over tables registered as views under their own
names, what one job returns.  They are written for DuckDB (its ``NaN``
orders above every number, as Spark's does) and are deliberately direct:
whole-table windows and self-evident filters, with none of the scaling
machinery of the jobs.
"""

# NaN test on the temperature.  DuckDB can fold isnan() to false from Parquet
# min/max statistics, which do not record NaN, so the test goes through text.
_NAN = "(CAST(temperature AS VARCHAR) = 'nan')"

# Readings with a temperature, tagged at the 30-degree threshold (NaN is not above it).
THRESHOLD_TAGS_SQL = f"""
SELECT seq, id, "timestamp", temperature,
       CASE WHEN {_NAN} THEN 'low' WHEN temperature > 30 THEN 'high' ELSE 'low' END AS tag
FROM sensor_readings WHERE temperature IS NOT NULL
"""

SELECT_HIGH_READINGS_SQL = f"""
SELECT seq, id, "timestamp", temperature
FROM sensor_readings WHERE CASE WHEN {_NAN} THEN false ELSE temperature > 30 END
"""

CONNECT_MIXED_TYPES_SQL = f"""
SELECT seq, id,
       CASE WHEN {_NAN} THEN NULL WHEN temperature > 30 THEN temperature END AS temperature,
       CASE WHEN {_NAN} THEN 'normal' WHEN temperature > 30 THEN 'high warning' ELSE 'normal' END
         AS status
FROM sensor_readings WHERE temperature IS NOT NULL
"""

_COMPLETE = """(SELECT * FROM sensor_readings
   WHERE id IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL)"""

_END15 = """("timestamp" * 1000 - (("timestamp" * 1000) % 15000 + 15000) % 15000 + 15000)"""

EVENT_WINDOW_MIN_BY_SQL = f"""
SELECT id, window_end_ms, seq, "timestamp", temperature FROM (
  SELECT *, {_END15} AS window_end_ms,
         row_number() OVER (PARTITION BY id, {_END15} ORDER BY temperature, seq) AS rn
  FROM {_COMPLETE}) WHERE rn = 1
"""

EVENTS_READINGS_DAY_WINDOW_MIN_SQL = """
WITH r AS (
  SELECT event_id AS seq, 'sensor_' || CAST(user_id AS VARCHAR) AS id,
         CAST(epoch_us(ts) // 1000000 AS BIGINT) AS "timestamp", value AS temperature
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL),
w AS (SELECT *, "timestamp" * 1000 - (("timestamp" * 1000) % 86400000 + 86400000) % 86400000 + 86400000
          AS window_end_ms FROM r)
SELECT id, window_end_ms, seq, "timestamp", temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id, window_end_ms ORDER BY temperature, seq) AS rn FROM w)
WHERE rn = 1
"""

SENSOR_WINDOW_SUMMARY_SQL = f"""
SELECT id, {_END15} AS window_end_ms, count(*) AS readings,
       min(CASE WHEN NOT {_NAN} THEN temperature END) AS min_temperature,
       max(CASE WHEN NOT {_NAN} THEN temperature END) AS max_temperature,
       avg(CASE WHEN NOT {_NAN} THEN temperature END) AS avg_temperature
FROM sensor_readings WHERE id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

HIGH_LOW_COUNTS_PER_WINDOW_SQL = f"""
SELECT id, {_END15} AS window_end_ms,
       sum(CASE WHEN {_NAN} THEN 0 WHEN temperature > 30 THEN 1 ELSE 0 END) AS high_count,
       sum(CASE WHEN {_NAN} THEN 1 WHEN temperature > 30 THEN 0 ELSE 1 END) AS low_count
FROM {_COMPLETE} GROUP BY 1, 2
"""

ROLLING_MAX_SQL = f"""
SELECT seq, id,
       first_value("timestamp") OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temperature
FROM {_COMPLETE}
"""

ROLLING_REDUCE_MAX_TEMP_SQL = f"""
SELECT seq, id, "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temperature
FROM {_COMPLETE}
"""

ROLLING_MAX_BY_RECORD_SQL = f"""
SELECT seq, id, -best.neg_seq AS max_seq, best.ts AS "timestamp", best.t AS temperature FROM (
  SELECT seq, id,
         max({{'t': temperature, 'neg_seq': -seq, 'ts': "timestamp"}})
           OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS best
  FROM {_COMPLETE})
"""

KEYED_RUNNING_COUNT_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS count
FROM sensor_readings WHERE id IS NOT NULL
"""

KEYED_LAST_N_VALUES_SQL = """
SELECT seq, id,
       list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS history
FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL
"""

COUNT_WINDOW_AVG_READINGS_SQL = """
SELECT id, seq, avg_temperature FROM (
  SELECT id, seq,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
           AS avg_temperature,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS k
  FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL)
WHERE k % 2 = 0
"""

WATERMARK_BOUNDED_SQL = """
SELECT seq, id, event_time_ms, watermark_ms, coalesce(event_time_ms <= watermark_ms, false) AS behind FROM (
  SELECT seq, id, "timestamp" * 1000 AS event_time_ms,
         max("timestamp" * 1000) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
           AS watermark_ms
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
"""

WATERMARK_ASCENDING_SQL = """
SELECT seq, id, event_time_ms, max_before - 1 AS watermark_ms,
       coalesce(event_time_ms < max_before, false) AS out_of_order FROM (
  SELECT seq, id, "timestamp" * 1000 AS event_time_ms,
         max("timestamp" * 1000) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM sensor_readings WHERE "timestamp" IS NOT NULL)
"""

_CLASSIFIED = f"""(
  SELECT *, CASE WHEN watermark_ms IS NULL OR watermark_ms < window_end_ms - 1 THEN 'on_time'
                 WHEN watermark_ms < window_end_ms - 1 + 60000 THEN 'late_accepted'
                 ELSE 'too_late' END AS class
  FROM (SELECT seq, id, "timestamp", temperature, {_END15} AS window_end_ms,
               max("timestamp" * 1000) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
                 AS watermark_ms
        FROM {_COMPLETE}))"""

LATENESS_CLASSIFICATION_SQL = f"""
SELECT seq, id, "timestamp", window_end_ms, watermark_ms, class FROM {_CLASSIFIED}
"""

LATE_SIDE_OUTPUT_SQL = f"""
SELECT seq, id, "timestamp", temperature FROM {_CLASSIFIED} WHERE class = 'too_late'
"""

LATE_DATA_AUDIT_SQL = f"""
SELECT id, count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE class = 'too_late') AS too_late
FROM {_CLASSIFIED} GROUP BY id
"""

TEXT_FILE_SOURCE_PRINT_SQL = """
SELECT seq, source_file, line FROM sensor_lines
"""

LINE_LENGTHS_SQL = """
SELECT seq, CAST(length(line) AS INTEGER) AS length FROM sensor_lines
"""

LINES_WITH_PREFIX_SQL = """
SELECT seq, line FROM sensor_lines WHERE starts_with(line, 'sensor_1')
"""

# Tokens of a line split on single spaces, trailing empty tokens dropped.
_TOKENS = """(
  SELECT line_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS word
  FROM (SELECT line_id,
               CASE WHEN value = '' THEN ['']
                    WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                    ELSE string_split(rtrim(value, ' '), ' ') END AS toks
        FROM text_lines))"""

WORDS_WITH_POSITION_SQL = f"""
SELECT line_id, position, word FROM {_TOKENS}
"""

FILE_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM {_TOKENS} GROUP BY word
"""

# A good reading line, as one pattern over the whole line (groups: id, timestamp, temperature).
_LINE = ("^([^,]*),([+-]?[0-9]+),[\\x00-\\x20]*"
         "([+-]?(?:NaN|Infinity|(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
         "[\\x00-\\x20]*(?:,.*)?$")

_GOOD_LINES = f"""(
  SELECT * FROM (
    SELECT seq, source_file, arrived_at,
           regexp_extract(line, '(?s){_LINE}', 1) AS id,
           TRY_CAST(regexp_extract(line, '(?s){_LINE}', 2) AS BIGINT) AS "timestamp",
           TRY_CAST(regexp_extract(line, '(?s){_LINE}', 3) AS DOUBLE) AS temperature
    FROM sensor_lines WHERE regexp_full_match(line, '(?s){_LINE}'))
  WHERE "timestamp" IS NOT NULL)"""

BULK_INGEST_SENSOR_LINES_SQL = f"""
SELECT seq, source_file, id, "timestamp", temperature FROM {_GOOD_LINES}
"""

SENSOR_ROW_SHARE_SQL = f"""
SELECT id, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM {_GOOD_LINES} GROUP BY id
"""

FILE_ROLLING_MAX_SQL = f"""
SELECT seq, id,
       first_value("timestamp") OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temperature
FROM {_GOOD_LINES}
"""

FILE_ROLLING_REDUCE_SQL = f"""
SELECT seq, id, "timestamp",
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS temperature
FROM {_GOOD_LINES}
"""

THRESHOLD_CONNECT_WARNINGS_SQL = f"""
SELECT seq, id, temperature,
       CASE WHEN isnan(temperature) THEN 'Normal' WHEN temperature > 30 THEN 'High Warning' ELSE 'Normal' END
         AS status
FROM {_GOOD_LINES}
"""

THRESHOLD_SPLIT_SELECT_SQL = f"""
SELECT CASE WHEN isnan(temperature) THEN 'low' WHEN temperature > 30 THEN 'high' ELSE 'low' END AS branch,
       seq, id, "timestamp", temperature FROM {_GOOD_LINES}
UNION ALL
SELECT 'all' AS branch, seq, id, "timestamp", temperature FROM {_GOOD_LINES}
"""

PROCESSING_TIME_WINDOW_COUNT_SQL = f"""
SELECT id, epoch_ms(arrived_at) - ((epoch_ms(arrived_at) % 15000) + 15000) % 15000 + 15000 AS window_end_ms,
       count(*) AS count
FROM {_GOOD_LINES} GROUP BY 1, 2
"""

SQL_UPSERT_LATEST_TEMPERATURE_SQL = f"""
WITH w AS (
  SELECT id, arg_max(temperature, seq) AS temp FROM {_GOOD_LINES}
  WHERE NOT isnan(temperature) AND NOT isinf(temperature) GROUP BY id)
SELECT coalesce(c.id, w.id) AS id, CASE WHEN w.id IS NOT NULL THEN w.temp ELSE c.temp END AS temp
FROM sensor_tmp c FULL OUTER JOIN w ON c.id = w.id
"""

# Fields of a line split on ',' with empty fields at the end dropped.
LINE_FIELDS_SQL = """
SELECT seq, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position, unnest(f) AS field FROM (
  SELECT seq, CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
                   ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM sensor_lines)
"""

PARSE_ERROR_REPORT_SQL = f"""
WITH s AS (
  SELECT source_file, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(line, ','), ',') END AS f
  FROM sensor_lines),
r AS (
  SELECT source_file,
         CASE WHEN len(f) < 3 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL
                THEN 'bad_timestamp'
              WHEN NOT regexp_full_match(line, '(?s){_LINE}') THEN 'bad_temperature'
         END AS reason
  FROM s)
SELECT source_file, reason, count(*) AS bad_lines FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

DOCUMENTS_WORD_COUNT_SQL = """
WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
t AS (SELECT unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN CAST([] AS VARCHAR[])
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word FROM l)
SELECT word, count(*) AS count FROM t GROUP BY word
"""


def _java_number(x: str) -> str:
    """SQL text of double ``x`` in Java's form: shortest digits, '.0' for whole values,
    exponent form such as 1.0E7 or 1.0E-4 outside [0.001, 10^7), NaN and Infinity."""
    s = f"CAST(abs({x}) AS VARCHAR)"
    sign = f"CASE WHEN {x} < 0 THEN '-' ELSE '' END"
    big_digits = f"rtrim(split_part({s}, '.', 1) || split_part({s}, '.', 2), '0')"
    small_frac = f"split_part({s}, '.', 2)"
    small_digits = f"ltrim({small_frac}, '0')"
    return f"""(CASE
      WHEN {x} IS NULL THEN NULL
      WHEN CAST({x} AS VARCHAR) = 'nan' THEN 'NaN'
      WHEN {x} = CAST('inf' AS DOUBLE) THEN 'Infinity'
      WHEN {x} = CAST('-inf' AS DOUBLE) THEN '-Infinity'
      WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN CAST({x} AS VARCHAR)
      WHEN contains({s}, 'e') THEN {sign}
           || CASE WHEN contains(split_part({s}, 'e', 1), '.') THEN split_part({s}, 'e', 1)
                   ELSE split_part({s}, 'e', 1) || '.0' END
           || 'E' || CAST(CAST(split_part({s}, 'e', 2) AS INTEGER) AS VARCHAR)
      WHEN abs({x}) >= 10000000 THEN {sign} || left({big_digits}, 1) || '.'
           || coalesce(nullif(substr({big_digits}, 2), ''), '0')
           || 'E' || CAST(length(split_part({s}, '.', 1)) - 1 AS VARCHAR)
      ELSE {sign} || left({small_digits}, 1) || '.' || coalesce(nullif(substr({small_digits}, 2), ''), '0')
           || 'E-' || CAST(length({small_frac}) - length({small_digits}) + 1 AS VARCHAR)
    END)"""


def _record_text(id_: str, ts: str, temp: str) -> str:
    return (f"'SensorReading{{id=''' || coalesce({id_}, 'null') || ''', timestamp=' "
            f"|| coalesce(CAST({ts} AS VARCHAR), 'null') || ', temperature=' "
            f"|| coalesce({_java_number(temp)}, 'null') || '}}'")


FORMAT_READING_TEXT_SQL = f"""
SELECT seq, {_record_text('id', '"timestamp"', 'temperature')} AS text FROM sensor_readings
"""

LABELLED_TEXT_SINK_SQL = f"""
SELECT seq, 'data> ' || {_record_text('id', '"timestamp"', 'temperature')} AS text FROM sensor_readings
"""

BULK_EXPORT_FORMATTED_READINGS_SQL = f"""
SELECT seq, {_record_text('id', '"timestamp"', 'temperature')} AS text FROM {_GOOD_LINES}
"""

COLLECTION_SOURCE_PRINT_SQL = f"""
SELECT row_number() OVER (ORDER BY seq) - 1 AS position, id, "timestamp", temperature,
       'data> ' || {_record_text('id', '"timestamp"', 'temperature')} AS text
FROM {_COMPLETE}
"""

KV_HASH_LATEST_TEMPERATURE_SQL = f"""
SELECT id AS field, {_java_number('arg_max(temperature, seq)')} AS value FROM {_GOOD_LINES} GROUP BY id
"""

KEYED_STATE_RUNNING_COUNT_SQL = f"""
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS count FROM {_GOOD_LINES}
"""

OPERATOR_STATE_RUNNING_COUNT_SQL = f"""
SELECT seq, row_number() OVER (ORDER BY seq) AS count FROM {_GOOD_LINES}
"""

COUNT_WINDOW_AVERAGE_SQL = f"""
SELECT id, seq, avg_temperature FROM (
  SELECT id, seq,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
           AS avg_temperature,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS k
  FROM {_GOOD_LINES})
WHERE k % 2 = 0
"""

STREAM_WORD_COUNT_SQL = f"""
SELECT line_id, position, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, position) AS count
FROM {_TOKENS}
"""

STORED_READINGS_REPLAY_SOURCE_SQL = """
SELECT seq, id, "timestamp", temperature FROM sensor_readings
"""

STREAM_SQL_UPSERT_LATEST_SQL = f"""
WITH w AS (
  SELECT id, arg_max(temperature, seq) AS temp FROM sensor_readings
  WHERE id IS NOT NULL AND temperature IS NOT NULL AND NOT {_NAN} AND NOT isinf(temperature) GROUP BY id)
SELECT coalesce(c.id, w.id) AS id, CASE WHEN w.id IS NOT NULL THEN w.temp ELSE c.temp END AS temp
FROM sensor_tmp c FULL OUTER JOIN w ON c.id = w.id
"""

RESEND_REPORT_SQL = """
WITH f AS (SELECT line, min({'seq': seq, 'at': arrived_at}) AS first FROM sensor_lines GROUP BY line),
m AS (SELECT l.source_file, l.seq > f.first.seq AS rep, epoch_ms(l.arrived_at) - epoch_ms(f.first.at) AS delay_ms
      FROM sensor_lines l JOIN f ON l.line = f.line)
SELECT source_file, count(*) AS lines, sum(CAST(rep AS BIGINT)) AS repeats, avg(CAST(rep AS DOUBLE)) AS repeat_share,
       max(CASE WHEN rep THEN delay_ms END) AS max_repeat_delay_ms
FROM m GROUP BY source_file
"""


def _classified(source: str) -> str:
    return f"""(
  SELECT *, CASE WHEN watermark_ms IS NULL OR watermark_ms < window_end_ms - 1 THEN 'on_time'
                 WHEN watermark_ms < window_end_ms - 1 + 60000 THEN 'late_accepted'
                 ELSE 'too_late' END AS class
  FROM (SELECT seq, id, "timestamp", temperature, {_END15} AS window_end_ms,
               max("timestamp" * 1000) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
                 AS watermark_ms
        FROM {source}))"""


def _firings(source: str) -> str:
    """Firings of the 15 s coldest-reading window over ``source``: 2 s delay, 60 s allowed lateness."""
    return f"""
WITH k AS {_classified(source)},
t AS (SELECT *, "timestamp" * 1000 AS tm FROM k),
pt AS (SELECT tm, min(seq) AS mseq FROM t GROUP BY tm),
sfx AS (SELECT tm, min(mseq) OVER (ORDER BY tm DESC ROWS UNBOUNDED PRECEDING) AS first_seq FROM pt),
ontime AS (
  SELECT id, window_end_ms,
         arg_min({{'s': seq, 'ts': "timestamp", 't': temperature}}, {{'t': temperature, 's': seq}}) AS m
  FROM t WHERE class = 'on_time' GROUP BY id, window_end_ms),
fire AS (
  SELECT o.*, (SELECT first_seq FROM sfx WHERE sfx.tm >= o.window_end_ms - 1 + 2000
               ORDER BY sfx.tm LIMIT 1) AS fire_seq
  FROM ontime o),
cand AS (SELECT id, window_end_ms, seq, "timestamp", temperature, class FROM t
         WHERE class IN ('on_time', 'late_accepted')),
late AS (
  SELECT l.id, l.window_end_ms, l.seq AS fire_seq,
         (SELECT arg_min({{'s': c.seq, 'ts': c."timestamp", 't': c.temperature}},
                         {{'t': c.temperature, 's': c.seq}})
          FROM cand c WHERE c.id = l.id AND c.window_end_ms = l.window_end_ms
            AND (c.class = 'on_time' OR c.seq <= l.seq)) AS m
  FROM t l WHERE l.class = 'late_accepted')
SELECT id, window_end_ms, fire_seq, false AS late, m.s AS seq, m.ts AS "timestamp", m.t AS temperature FROM fire
UNION ALL
SELECT id, window_end_ms, fire_seq, true AS late, m.s AS seq, m.ts AS "timestamp", m.t AS temperature FROM late
"""


ALLOWED_LATENESS_FIRINGS_SQL = _firings(_COMPLETE)

EVENT_TIME_WINDOW_MIN_LATE_SQL = _firings(_GOOD_LINES)

UDF_WINDOW_FUNCTION_SQL = f"""
SELECT id, {_END15} - 15000 AS window_start_ms, {_END15} AS window_end_ms, count(*) AS count
FROM {_COMPLETE} GROUP BY id, {_END15}
"""

UDF_SCALAR_TAGGING_SQL = f"""
SELECT seq, id, temperature,
       [CASE WHEN {_NAN} THEN 'low' WHEN temperature > 30 THEN 'high' ELSE 'low' END] AS tags
FROM sensor_readings WHERE temperature IS NOT NULL
"""

KEYED_STATE_USER_FUNCTION_SQL = """
WITH kept AS (
  SELECT seq, id, temperature, lag(temperature) OVER own AS previous_temperature,
    list(temperature) OVER (own ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history
  FROM sensor_readings WHERE id IS NOT NULL AND isfinite(temperature) WINDOW own AS (PARTITION BY id ORDER BY seq))
SELECT seq, id, previous_temperature, temperature, history FROM kept WHERE abs(temperature - previous_temperature) > 2
"""

COUNT_WINDOW_USER_AGGREGATE_SQL = """
SELECT id, seq, temperature_range FROM (
  SELECT id, seq, row_number() OVER own AS n,
    max(temperature) OVER (own ROWS 9 PRECEDING) - min(temperature) OVER (own ROWS 9 PRECEDING) AS temperature_range
  FROM sensor_readings WHERE id IS NOT NULL AND isfinite(temperature) WINDOW own AS (PARTITION BY id ORDER BY seq))
WHERE n % 2 = 0
"""

HIGH_TEMPERATURE_EPISODES_SQL = """
WITH kept AS (
  SELECT id, seq, temperature, temperature > 30 AND CAST(temperature AS VARCHAR) <> 'nan' AS high, max(seq) OVER (PARTITION BY id) AS last_seq
  FROM sensor_readings WHERE id IS NOT NULL AND timestamp IS NOT NULL AND temperature IS NOT NULL),
counted AS (SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY id ORDER BY seq) AS breaks FROM kept)
SELECT id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS readings, max(temperature) AS peak_temperature,
  max(seq) = any_value(last_seq) AS open
FROM counted WHERE high GROUP BY id, breaks
"""

import math

from pyspark.sql import functions as F

from thermoflow.functions.timecols import event_time_ms
from thermoflow.operators import routing, windows, words


def test_fifteen_second_windows_on_sample(sample):
    got = {(r.id, r.window_end_ms): r.seq for r in windows.coldest_per_window(sample).collect()}
    assert got == {("sensor_1", 1547718210000): 6, ("sensor_1", 1547718225000): 7, ("sensor_6", 1547718210000): 2,
                   ("sensor_7", 1547718210000): 3, ("sensor_10", 1547718210000): 4}
    counts = {(r.id, r.window_end_ms): r["count"]
              for r in windows.count_per_window(sample, event_time_ms(F.col("timestamp"))).collect()}
    assert counts[("sensor_1", 1547718210000)] == 3


def test_window_boundary_ties_and_nan(spark):
    # Made-up readings: a row exactly on a boundary, a tie, and an all-NaN window.
    rows = [(1, "a", 1547718210, 5.0), (2, "a", 1547718211, 5.0), (3, "a", 1547718212, 6.0),
            (4, "b", 1547718200, float("nan")), (5, "b", 1547718201, float("nan"))]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    got = {(r.id, r.window_end_ms): (r.seq, r.temperature) for r in windows.coldest_per_window(df).collect()}
    assert got[("a", 1547718225000)] == (1, 5.0)
    assert got[("b", 1547718210000)][0] == 4 and math.isnan(got[("b", 1547718210000)][1])
    hl = {r.id: (r.high_count, r.low_count) for r in windows.high_low_counts(df).collect()}
    assert hl == {"a": (0, 3), "b": (0, 2)}
    summary = {r.id: r for r in windows.window_summary(df).collect()}
    assert summary["b"].readings == 2 and summary["b"].min_temperature is None


def test_threshold_tags_edges(spark):
    rows = [(1, 30.0), (2, float("nan")), (3, 30.01), (4, float("inf")), (5, None)]
    df = spark.createDataFrame(rows, "seq long, temperature double")
    got = {r.seq: r.tag for r in routing.tag_readings(df).collect()}
    assert got == {1: "low", 2: "low", 3: "high", 4: "high"}
    branches = sorted((r.seq, r.branch) for r in routing.split_branches(df.where("temperature is not null")).collect())
    assert len(branches) == 8 and (1, "all") in branches and (3, "high") in branches
    mixed = {r.seq: (r.temperature, r.status) for r in routing.connect_mixed(df.where("seq = 1 or seq = 3")).collect()}
    assert mixed == {1: (None, "normal"), 3: (30.01, "high warning")}


def test_word_count_of_sample_lines(spark):
    lines = ["cold morning", "cold rain again", "wind from west", "rain", "sun", "late sun"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, value string")
    toks = words.tokens(df)
    counts = {r.word: r["count"] for r in words.word_count(toks).collect()}
    assert counts["cold"] == 2 and counts["sun"] == 2 and sum(counts.values()) == 12
    running = words.running_word_count(toks, ["line_id", "position"], rows_per_bucket=2).collect()
    assert sorted(r["count"] for r in running if r.word == "cold") == [1, 2]
    odd = spark.createDataFrame([(0, "a  b "), (1, " a"), (2, ""), (3, "  ")], "line_id long, value string")
    got = sorted((r.line_id, r.position, r.word) for r in words.tokens(odd).collect())
    assert got == [(0, 0, "a"), (0, 1, ""), (0, 2, "b"), (1, 0, ""), (1, 1, "a"), (2, 0, "")]


def test_watermark_delay_profile(spark, small_dir):
    import numpy as np
    import pyarrow.parquet as pq

    import brute
    from thermoflow.plans.lines import watermark_delay_profile

    rows = pq.read_table(f"{small_dir}/sensor_lines.parquet", columns=["line", "arrived_at"]).to_pylist()
    delays = {}
    for r in rows:
        reason, rid, ts, _ = brute.parse_line(r["line"])
        if reason is None:
            arrived = int(r["arrived_at"].timestamp() * 1000)
            delays.setdefault(rid, []).append(arrived - ts * 1000)
    got = {r.id: r for r in watermark_delay_profile(spark, small_dir).collect()}
    assert set(got) == set(delays)
    for k, v in delays.items():
        v = np.array(v)
        g = got[k]
        assert g.rows == len(v) and g.max_delay_ms == v.max()
        assert abs(g.late_share_2s - (v > 2000).mean()) < 1e-12
        assert g.p50_delay_ms in set(v.tolist())
        assert (v <= g.p50_delay_ms).mean() >= 0.5 - 1.0 / len(v) - 1e-9


def test_resend_report_matches_plain_python(spark, small_dir):
    import pyarrow.parquet as pq

    from thermoflow.plans.lines import resend_report

    rows = sorted(pq.read_table(f"{small_dir}/sensor_lines.parquet").to_pylist(), key=lambda r: r["seq"])
    first, per_file = {}, {}
    for r in rows:
        ms = int(r["arrived_at"].timestamp() * 1000)
        f = per_file.setdefault(r["source_file"], [0, 0, None])
        f[0] += 1
        if r["line"] in first:
            f[1] += 1
            d = ms - first[r["line"]]
            f[2] = d if f[2] is None else max(f[2], d)
        else:
            first[r["line"]] = ms
    got = {r.source_file: [r.lines, r.repeats, r.max_repeat_delay_ms] for r in resend_report(spark, small_dir).collect()}
    assert got == per_file

"""Direct checks of the document word count, the fan-out sinks and the topic event-time windows."""

import math
from collections import Counter

import pyarrow.parquet as pq

import brute
from thermoflow.plans import custom, lines, words


def test_documents_word_count_matches_plain_python(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet", columns=["text"]).column("text").to_pylist()
    expected = Counter(w for t in docs if t is not None for line in t.split("\n") for w in brute.java_split(line, " "))
    got = {r.word: r["count"] for r in words.documents_word_count(spark, small_dir).collect()}
    assert got == dict(expected)


def test_topic_event_windows_match_row_model(spark, odd_dir):
    recs = pq.read_table(f"{odd_dir}/sensor_messages.parquet").to_pylist()
    seen, ordered = set(), []
    for r in sorted(recs, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        if (r["partition"], r["offset"]) in seen or r["value"] is None:
            continue
        seen.add((r["partition"], r["offset"]))
        reason, rid, ts, temp = brute.parse_line(r["value"].decode("utf-8", "replace"))
        if reason is None:
            ordered.append((rid, ts, temp))
    rows = [(i + 1, k, ts, t) for i, (k, ts, t) in enumerate(ordered)]
    expected = {(f[0], f[1], f[2]): f[3:] for f in brute.firings(rows)}
    got = custom.topic_event_window_min(spark, odd_dir)
    main = {(r.id, r.window_end_ms, r.fire_seq): (r.late, r.seq, r.timestamp, r.temperature)
            for r in got.where("output = 'main'").collect()}
    assert set(main) == set(expected)
    for k, v in expected.items():
        g = main[k]
        assert g[:3] == v[:3] and (g[3] == v[3] or (math.isnan(g[3]) and math.isnan(v[3])))
    late = sorted(r.seq for r in got.where("output = 'late'").collect())
    assert late == sorted(s for s, c in brute.classify(rows).items() if c[2] == "too_late")

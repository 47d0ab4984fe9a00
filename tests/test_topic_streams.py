from thermoflow.plans import topic_streams, topics

NAMES = ["topic_source_print", "topic_ingest_to_table", "topic_to_topic_etl", "high_temperature_alert_topic",
         "topic_processing_window_count", "topic_latest_temperature"]


def test_topic_streams_equal_batch_forms(spark, odd_dir):
    for name in NAMES:
        streamed = getattr(topic_streams, name)(spark, odd_dir)
        batch = getattr(topics, name)(spark, odd_dir)
        assert streamed.count() == batch.count(), name
        assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0, name


def test_decoding_replaces_invalid_bytes(spark, odd_dir):
    import pyarrow.parquet as pq
    rows = pq.read_table(f"{odd_dir}/sensor_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    expected = {(r["partition"], r["offset"]): r["value"].decode("utf-8", "replace") for r in rows
                if r["value"] is not None}
    got = {(r.partition, r.offset): r.value for r in topics.topic_source_print(spark, odd_dir).collect()}
    assert got == expected

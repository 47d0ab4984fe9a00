"""thermoflow: keyed sensor-stream and text-feed analytics on Apache Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators that
compose with ``df.transform``:

* ``functions``  column expressions: the reading-line parse rule, Java-style
  number text, token splitting, window arithmetic.
* ``operators``  batch operators: routing, running (per-record) aggregates,
  event-time windows, watermarks and late data, word counts, partitioning
  and user-function adapters.
* ``sources``    table readers and topic-record decoding.
* ``sinks``      payload builders and per-partition writers for key-value
  hashes, search indexes, SQL tables, topics and text folders.
* ``streaming``  stored tables as streams, and Structured Streaming forms
  of the order-dependent operators.
* ``plans``      the named jobs: each takes ``(spark, tables_dir)`` and
  returns the job's result as a DataFrame.
"""

__version__ = "0.1.0"

"""lakeloom: analytics jobs for tables and message streams, written as PySpark DataFrame plans.

Layout:

* ``functions``  -- Column -> Column helpers (dates, text, numbers, nested values, UDFs).
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, profiling, aggregates,
  windows, joins, ranking, storage layout, catalog tables).
* ``sources``    -- readers and writers (CSV, JSON, text, Parquet, JDBC) with explicit
  bad-record policies.
* ``streaming``  -- Structured Streaming jobs over a message feed.
* ``plans``      -- the named jobs, each a function ``(spark, data_dir, ...) -> DataFrame``
  that reads ``<data_dir>/<table>.parquet`` and composes the pieces above.
"""

__version__ = "0.1.0"

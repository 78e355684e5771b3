"""tidewater: water-level sensor pipelines on Spark DataFrames, Spark SQL and Structured Streaming.

The package is organised by role:

- ``functions``: Column expressions (line parsing, tokenizing, UTF-8 decoding).
- ``sources``: readers for tables, landed text files and message-topic dumps.
- ``operators``: ``DataFrame -> DataFrame`` transforms (filters, routing, joins,
  running aggregates, time / session / count windows, change data capture, sharding).
- ``sinks``: writers for files, message topics, JDBC tables and user callbacks.
- ``streaming``: stateful processors and restartable streaming jobs.
- ``plans``: the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

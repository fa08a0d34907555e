"""Top-up log analytics on Spark.

Decodes mobile top-up ("recharge") log records from files, tables or a topic
stream, attaches province names, and computes the operational reports:
daily overview, hourly failures per province, province success ranking,
hourly revenue and the daily failed-request ranking, plus the feed-quality
and stream-position checks around them.

Layout:

- ``functions``: column expressions (time keys, strict instants, money, rates).
- ``sources``: readers for log files, landed log tables, the topic and the
  province file.
- ``operators``: DataFrame -> DataFrame transforms (decode, facts, provinces,
  reports, counters, positions, feed quality).
- ``sinks``: key-value hash store, replaceable tables, text and topic output.
- ``plans``: the batch jobs and the ``(spark, tables_dir)`` entry points.
- ``streaming``: Structured Streaming versions of the reports.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

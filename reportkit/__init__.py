"""reportkit: batch reporting and data preparation on Apache Spark.

The package turns statistical-package style reporting work (parameterised
extracts, reporting calendars, missing-value fill, transposes, running totals,
match-merges, file ingestion, table publishing) into plain PySpark DataFrame
operators and a set of complete jobs built from them.

Layout:

- ``functions``: ``Column`` expressions (date layouts, display formats, text).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``sources``: file, table and catalog readers and writers.
- ``plans``: complete jobs over the reporting tables.
- ``streaming``: Structured Streaming versions of the feeds.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

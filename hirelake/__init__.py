"""hirelake: recurring job-marketplace analytics as Spark DataFrame jobs.

The package loads warehouse tables and JSON request logs into a day-partitioned
Parquet lake, enriches them with rule-based classification, point-in-time joins
and keyword normalisation, and summarises them into daily, monthly and
year-over-year report tables.

Layout:

* ``functions`` - column builders: rules, labels, calendars, JSON, time, text.
* ``operators`` - reusable DataFrame -> DataFrame operators: joins, summaries,
  chart tables, multi-rule counts.
* ``sources`` - table reading, the day-partitioned lake, request-log scans, JDBC.
* ``plans`` - the named jobs: extracts, enrichments, the merge, reports, charts
  and the refresh run.
* ``streaming`` - Structured Streaming versions of the log extracts.
"""

__all__ = ["defaults"]

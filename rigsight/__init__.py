"""rigsight: reliability analytics for industrial sensor failure logs on Spark.

Raw daily drops (a text failure log, a sensor-to-equipment list and an equipment
register) are ingested into bronze Parquet, enriched into a day-partitioned silver
dataset, kept current with a three-day lookback, and merged by key into a serving
table that the reliability reports read.

Layout of the package:

- ``functions``: column expressions (log parsing, reading ids written as text).
- ``sources``: raw drops (landed tables or raw files) and lake datasets.
- ``sinks``: the Parquet write modes the jobs use.
- ``operators``: DataFrame-to-DataFrame building blocks (enrichment, dedup,
  reports, data-quality audits, keyed merge).
- ``plans``: the jobs that read and write the lake and the serving tables.
- ``streaming``: Structured Streaming versions of the ingest and publish jobs.
"""

__version__ = "0.1.0"

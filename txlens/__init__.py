"""txlens: Spark-native analytics for the transaction operations of a digital-asset exchange.

The library turns the exchange's raw operational tables (users, transactions,
captured changes, validations and logs) into latency, error, volume, fraud and
bottleneck reports, rule-based decisions, projections and data-quality audits.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and plans partial (map-side) aggregation before every shuffle.

Packages:

* ``txlens.sources``   typed table scans, CSV/Parquet sinks, JDBC, loaders.
* ``txlens.functions`` shared column expressions (states, periods, rounding).
* ``txlens.operators`` the analyses, rollups, rules, projections and audits.
* ``txlens.streaming`` Structured Streaming versions of the live metrics.
* ``txlens.plans``     jobs of ``(spark, source_dir)`` that read the tables
  and run one report end to end.
"""

__version__ = "0.1.0"

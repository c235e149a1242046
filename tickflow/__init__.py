"""tickflow: an incremental price-feed pipeline on Apache Spark.

Raw price answers are validated and logged as JSON lines, the log is flattened
into typed ticks, prices are converted with daily exchange rates, and only the
new rows are loaded into a target table, in batch or as a stream. Every
operator is a DataFrame transform, so Catalyst plans the work and the same code
runs on a laptop or a large cluster.
"""

__all__ = ["session", "schemas", "functions", "sources", "operators", "plans", "streaming"]

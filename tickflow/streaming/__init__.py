"""Structured Streaming forms of the pipeline.

Sources are folders of Parquet files that grow over time (the log table,
price answers, exchange-rate answers); files are taken oldest first. Every
query keeps its progress in a checkpoint and writes through an exactly-once
file sink or an idempotent ``foreachBatch`` sink, so it can be stopped and
restarted at any point without losing or repeating rows.
"""

"""logweave: news-site, device-log and text-stream analytics on Spark.

Every job is a DataFrame plan: parsing is column expressions, aggregation and
ranking are Spark aggregates and window functions, streaming jobs are
Structured Streaming queries with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"

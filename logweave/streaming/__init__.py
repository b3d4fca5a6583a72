"""Structured Streaming jobs.

Every job keeps its source offsets and operator state in one checkpoint
folder, so a stopped job resumes where it left off. Sinks are idempotent:
``foreachBatch`` writers replace the output of their own batch id (a replayed
batch rewrites the same rows), and file sinks commit through Spark's metadata
log. Ranking never runs on update-mode output; it runs on the materialized
table.
"""

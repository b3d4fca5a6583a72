"""Batch jobs of the shop: device traffic, daily news metrics, people, words and visits.

Each job is a function ``(spark, root, ...) -> DataFrame`` reading the named
input tables under ``root``. Jobs that write output take a target folder and
default to a fresh folder under the session's shared checkpoint folder.
"""

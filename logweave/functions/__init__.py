"""Column expressions: tokenizing, strict field parsing, time and number helpers.

All helpers return ``Column`` objects built from Spark's built-in functions, so
they run inside whole-stage code generation and work on batch and streaming
DataFrames alike.
"""

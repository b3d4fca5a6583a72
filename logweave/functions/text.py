"""Tokenizing and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(line: Column | str) -> Column:
    """Split a line into words on single spaces (U+0020).

    The run of spaces at the end of the line is removed first, then the line
    is split on every single space: leading or doubled spaces give empty
    words, an empty line gives one empty word, and a line of only spaces gives
    none. Tabs and other white space stay inside words; case and Unicode form
    are kept.
    """
    line = F.col(line) if isinstance(line, str) else line
    stripped = F.rtrim(line)  # removes trailing U+0020 only
    return (F.when((stripped == "") & (line != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def fields(line: Column | str, sep: str) -> Column:
    """All fields of a line split on a literal one-character separator, empties kept."""
    line = F.col(line) if isinstance(line, str) else line
    pattern = "\\" + sep if sep in ".|()[]{}^$*+?\\" else sep
    return F.split(line, pattern, -1)


def prefix(line: Column | str, n: int) -> Column:
    """The first ``n`` code points of a line, or NULL when the line is shorter."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(F.length(line) >= n, F.substring(line, 1, n))


def null_or_empty(value: Column | str) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value, F.lit("")) == ""

"""Time windows over a timestamp column.

Sliding windows follow Spark's ``window``: a window of length L starts at
every multiple of the slide S since the epoch and covers [start, start + L);
a row belongs to every window holding its time. Only windows holding rows appear.

Counts are taken per pane first: panes are the longest stretches of time that divide
both the length and the slide, so a window is a whole number of them. Only the counted
panes are copied to their windows and added up there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.ranking import top_n_per_group


def windowed(df: DataFrame, ts: str, length: str, slide: str | None = None) -> DataFrame:
    """Rows repeated once per window that holds their time, tagged with the window."""
    w = F.window(ts, length, slide) if slide else F.window(ts, length)
    return df.withColumn("_w", w).select("*", F.col("_w.start").alias("window_start"),
                                         F.col("_w.end").alias("window_end")).drop("_w")


_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86_400}


def _seconds(duration: str) -> int:
    """Seconds of a duration such as '10 minutes'."""
    number, unit = duration.split()
    return int(number) * _SECONDS[unit.rstrip("s")]


def pane_counts(df: DataFrame, ts: str, length: str, slide: str | None, keys: list[str], count_col: str) -> DataFrame:
    """Rows per (pane, keys), with the pane's start under the name of ``ts``."""
    pane = math.gcd(_seconds(length), _seconds(slide or length))
    return (df.groupBy(F.window(ts, f"{pane} seconds").alias("_p"), *keys).agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("_p.start").alias(ts), *keys, count_col))


def window_counts(df: DataFrame, ts: str, length: str, slide: str | None, keys: list[str],
                  count_col: str) -> DataFrame:
    """Rows per (window, keys), added up from panes; for static tables."""
    w = F.window(ts, length, slide) if slide else F.window(ts, length)
    panes = pane_counts(df, ts, length, slide, keys, count_col)
    return (panes.groupBy(w.alias("_w"), *keys).agg(F.sum(count_col).alias(count_col))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *keys, count_col))


def window_top_n(counts: DataFrame, group: list[str], count_col: str, term_col: str, n: int,
                 ascending: bool = False, rank_col: str = "rank_no") -> DataFrame:
    """Per group (window and any extra keys), the n terms with most (or fewest) rows.

    Ties in the count are broken by the term, ascending by code point.
    """
    by_count = F.col(count_col).asc() if ascending else F.col(count_col).desc()
    return top_n_per_group(counts, group, [by_count, F.col(term_col).asc()], n, rank_col)

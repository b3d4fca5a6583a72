"""Shared fragments of the SQL that states the expected results of the jobs (run by DuckDB in tests)."""

from __future__ import annotations

import math

# Words of a text line: trailing spaces removed, split on single spaces;
# a line of only spaces has no words, an empty line one empty word.
WORDS_SQL = ("CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[] "
             "ELSE string_split(rtrim(line, ' '), ' ') END")


def windows_sql(source: str, ts: str, length_s: int, slide_s: int, columns: str) -> str:
    """Rows of ``source`` repeated for every sliding window holding ``ts``.

    Windows start at multiples of the slide since the epoch and cover
    [start, start + length); adds window_start and window_end.
    """
    length_us, slide_us = length_s * 1_000_000, slide_s * 1_000_000
    k = math.ceil(length_s / slide_s)
    return f"""(
  SELECT {columns}, make_timestamp(ws) AS window_start, make_timestamp(ws + {length_us}) AS window_end
  FROM (SELECT {columns}, (epoch_us({ts}) // {slide_us} - g.i) * {slide_us} AS ws, epoch_us({ts}) AS t_us
        FROM {source} CROSS JOIN generate_series(0, {k - 1}) AS g(i))
  WHERE t_us >= ws AND t_us < ws + {length_us}
)"""

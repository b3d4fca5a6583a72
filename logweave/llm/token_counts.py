"""Token counts that follow edits without encoding whole texts again.

A text is kept as a segment tree. Its leaves are stretches of text that end where any
pre-tokeniser split is safe: between a character that isn't white space and a single
space before another such character. Tokens never cross these places, so the counts
of the leaves add up to the count of the text. An edit encodes the leaves that it
touches, with neighbours where an end is no longer safe, and renews the sums above.

A tree is an array of sums in heap order: node ``i`` has children ``2i`` and ``2i + 1``
(from 1), and the leaves fill the last half, zero-padded to a power of two.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF_CHARS = 1000
# the published split pattern of the byte-level vocabulary
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
_SAFE = re.compile(r"(?<=\S) (?=\S)")
TREE = T.StructType([T.StructField("chars", T.ArrayType(T.LongType())), T.StructField("tokens", T.ArrayType(T.LongType()))])

_SUMS = pa.list_(pa.int64())
EDITED = pa.struct([("text", pa.string()), ("tree", pa.struct([("chars", _SUMS), ("tokens", _SUMS)])), ("n_encoded", pa.int64())])


@lru_cache(maxsize=2)
def encoder(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """Cut ``text`` at the first safe place after every ``size`` characters."""
    parts, start = [], 0
    while (cut := _SAFE.search(text, start + size)) is not None:
        parts.append(text[start:cut.start()])
        start = cut.start()
    return [*parts, text[start:]] if start < len(text) else parts


def grown(values: Sequence[int]) -> list[int]:
    """The segment tree over leaf values."""
    width = 1 << max(0, len(values) - 1).bit_length()
    tree = [0] * width + list(values) + [0] * (width - len(values))
    for node in range(width - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def _safe_at(text: str, at: int) -> bool:
    return at in (0, len(text)) or _SAFE.match(text, at) is not None


def leaf_at(tree: Sequence[int], char: int) -> tuple[int, int]:
    """The leaf that holds character ``char``, and where the leaf begins."""
    node, start, width = 1, 0, len(tree) // 2
    while node < width:
        node *= 2
        if char >= start + tree[node] and tree[node + 1]:
            start += tree[node]
            node += 1
    return node - width, start


def edited(text: str, chars: list[int], tokens: list[int], start: int, end: int, new: str,
           encoding: tiktoken.Encoding) -> tuple[str, list[int], list[int], int]:
    """Replace ``text[start:end]`` by ``new``: the text, both trees, and how many characters were encoded."""
    width = len(chars) // 2
    (first, begin), (last, at) = leaf_at(chars, start), leaf_at(chars, max(start, end - 1))
    stop, result = at + chars[width + last], text[:start] + new + text[end:]
    shift = len(result) - len(text)
    while begin and not _safe_at(result, begin):
        first -= 1
        begin -= chars[width + first]
    while stop < len(text) and not _safe_at(result, stop + shift):
        last += 1
        stop += chars[width + last]
    parts = leaves(result[begin:stop + shift])
    counts = [len(encoding.encode_ordinary(part)) for part in parts]
    if len(parts) <= last - first + 1:  # the same leaves take the new values, and only sums above them change
        fill = [0] * (last - first + 1 - len(parts))
        for tree, values in ((chars, [*map(len, parts), *fill]), (tokens, [*counts, *fill])):
            tree[width + first:width + last + 1] = values
            low, high = (width + first) // 2, (width + last) // 2
            while low:
                for node in range(low, high + 1):
                    tree[node] = tree[2 * node] + tree[2 * node + 1]
                low, high = low // 2, high // 2
    else:
        chars = grown([*chars[width:width + first], *map(len, parts), *chars[width + last + 1:]])
        tokens = grown([*tokens[width:width + first], *counts, *tokens[width + last + 1:]])
    return result, chars, tokens, stop + shift - begin


def _vocabulary(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def counted(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with a column ``tree``: the segment trees of characters and tokens of ``text``.

    ``vocabulary`` is a rank file that all executors can read; by default the byte-level
    one in the folder ``TOKENIZER_DIR``. A null text counts as empty. ``tree.tokens[1]``
    is the text's token count. An existing column ``tree`` is replaced.
    """
    path = _vocabulary(vocabulary)

    def grow(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = encoder(path)
        for part in texts:
            cut = [leaves(text or "") for text in part]
            yield pd.DataFrame({"chars": [grown([len(leaf) for leaf in parts]) for parts in cut],
                                "tokens": [grown([len(encoding.encode_ordinary(leaf)) for leaf in parts]) for parts in cut]})

    return docs.withColumn("tree", F.pandas_udf(grow, TREE)("text"))


def with_edits(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Apply the column ``edits`` to ``text`` and ``tree`` of counted ``docs``.

    ``edits`` is an array of ``start, end, text``: characters from ``start`` to just below
    ``end`` are replaced, one edit after the other, each by the places of the text it finds.
    Places outside the text are moved to its nearest end; null means no edits. Adds
    ``n_encoded``, the characters that were encoded again.
    """
    path = _vocabulary(vocabulary)
    kind = T.StructType([T.StructField("text", T.StringType()), T.StructField("tree", TREE), T.StructField("n_encoded", T.LongType())])

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoder(path)
        for batch in batches:
            rows = []
            for row in batch.column("edited").to_pylist():
                text, chars, tokens, encoded = row["text"] or "", row["tree"]["chars"], row["tree"]["tokens"], 0
                for change in row["edits"] or []:
                    start = min(max(change["start"], 0), len(text))
                    end = min(max(change["end"], start), len(text))
                    text, chars, tokens, n = edited(text, chars, tokens, start, end, change["text"], encoding)
                    encoded += n
                rows.append({"text": text, "tree": {"chars": chars, "tokens": tokens}, "n_encoded": encoded})
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(rows, EDITED)], names=["doc", "edited"])

    rest = F.struct(*[name for name in docs.columns if name not in ("text", "tree", "edits", "n_encoded")])
    rows = docs.select(rest.alias("doc"), F.struct("text", "tree", "edits").alias("edited"))
    out = T.StructType([rows.schema["doc"], T.StructField("edited", kind)])
    return rows.mapInArrow(edit, out).select("doc.*", "edited.*")

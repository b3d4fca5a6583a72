"""SimHash near-duplicates, found by a self-join of a binary trie of fingerprints.

A document's fingerprint has a bit set if most hashes of its word shingles have it
set, so similar texts differ in few bits. The fingerprints form a binary trie. The
join walks it with pairs of nodes at equal depth, adds up the bits in which their
paths differ, and gives up a pair once these exceed the allowed distance. The top of
the trie is dealt out: each pair of subtrees within the distance is one group of
rows. A group returns as many links as hold its fingerprints together, not all pairs.
Groups too large for a task are dealt out again, further down the trie.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import documents, staged
from logweave.llm.components import components

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
SUBTREE_SIZE = 1 << 16
LEAST_PREFIX = 6
DEEPER = 8
FRONTIER = 1 << 19
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 without words."""
    words = _WORD.findall((text or "").encode().lower())  # lower() changes A-Z only
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for start in range(0, total, 50_000):
        part = words[start:start + 50_000 + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(part)]
        hashes = np.array([xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as (signed) longs."""
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(np.array([fingerprint(text, shingle_words) for text in part], np.uint64).view(np.int64))

    return F.pandas_udf(of, "long")(text)


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes to the smallest node of their component, instead of the links ``a, b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        nearer = label.copy()
        np.minimum.at(nearer, label[a], low)
        np.minimum.at(nearer, label[b], low)
        while (jumped := nearer[nearer]).tobytes() != nearer.tobytes():
            nearer = jumped
        if (nearer == label).all():
            moved = np.flatnonzero(label != np.arange(size))
            return moved, label[moved]
        label = nearer


def near_links(prints: np.ndarray, middle: int, top_bit: int, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among distinct fingerprints that join all pairs within ``most_bits`` bits.

    ``prints`` is sorted. With ``middle`` 0 it is one subtree, joined with itself;
    otherwise two subtrees that meet at ``middle``, and pairs lie across them.
    ``top_bit`` is the highest bit below the subtrees' common prefixes.
    """
    size = len(prints)
    used = int(np.bitwise_count((prints[0] ^ prints[-1]) >> np.uint64(top_bit + 1))) if top_bit < 63 else 0
    left, right = ((0, middle), (middle, size)) if middle else ((0, size), (0, size))
    stack = [(top_bit, np.array([[*left, *right, used]], np.int64))]
    found_a, found_b, held = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
    while stack:
        bit, pairs = stack.pop()
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            stack += [(bit, pairs[:half]), (bit, pairs[half:])]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        a, b = pairs[single, 0], pairs[single, 2]
        near = (a != b) & (np.bitwise_count(prints[a] ^ prints[b]) <= most_bits)
        found_a.append(a[near])
        found_b.append(b[near])
        held += int(near.sum())
        if held > FRONTIER:
            a, b = _forest(np.concatenate(found_a), np.concatenate(found_b), size)
            found_a, found_b, held = [a], [b], 0
        pairs = pairs[~single]
        if bit < 0 or not len(pairs):
            continue
        zeros = np.concatenate([[0], np.cumsum((prints >> np.uint64(bit)) & np.uint64(1) == 0)])
        a0, a1, b0, b1, used = pairs.T
        a_mid, b_mid = a0 + zeros[a1] - zeros[a0], b0 + zeros[b1] - zeros[b0]
        same = (a0 == b0) & (a1 == b1)
        children = np.concatenate([np.stack(child, 1) for child in (
            (a0, a_mid, b0, b_mid, used), (a_mid, a1, b_mid, b1, used), (a0, a_mid, b_mid, b1, used + 1),
            (a_mid, np.where(same, a_mid, a1), b0, b_mid, used + 1))])
        whole = (children[:, 1] > children[:, 0]) & (children[:, 3] > children[:, 2]) & (children[:, 4] <= most_bits)
        stack.append((bit - 1, children[whole]))
    return _forest(np.concatenate(found_a), np.concatenate(found_b), size)


def linked_prints(prints: DataFrame, most_bits: int = MOST_BITS, subtree_size: int = SUBTREE_SIZE, depth: int = 0) -> DataFrame:
    """Links ``a, b`` that connect the distinct ``fingerprint`` values within ``most_bits`` bits.

    Subtrees below the top ``depth`` bits are joined in one task each, unless a pair of them
    has more than twice ``subtree_size`` fingerprints.
    """
    depth = depth or max(LEAST_PREFIX, (prints.count() // subtree_size).bit_length())
    masks = [mask for mask in range(1 << depth) if mask.bit_count() <= most_bits]
    prefix = F.shiftrightunsigned("fingerprint", 64 - depth)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        tops = values >> np.uint64(64 - depth)
        middle = int(np.searchsorted(tops, tops[-1]))
        a, b = near_links(values, middle, 63 - depth, most_bits)
        return pd.DataFrame({"a": values[a].view(np.int64), "b": values[b].view(np.int64)})

    pairs = (prints.select("fingerprint", prefix.alias("prefix"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
             .withColumn("low", F.least("prefix", F.col("prefix").bitwiseXOR(F.col("mask")))))
    both = (F.col("mask") == 0) | (F.min("prefix") < F.max("prefix"))  # else the other subtree is empty
    groups = staged(pairs.groupBy("low", "mask").agg(F.count("*").alias("size"), both.alias("both")).where("size > 1 AND both"), "subtree-pairs")
    large = groups.where(F.col("size") > 2 * subtree_size)
    small = (pairs.join(groups.where(F.col("size") <= 2 * subtree_size), ["low", "mask"], "left_semi")
             .groupBy("low", "mask").applyInPandas(link, "a long, b long"))
    if large.isEmpty():
        return small
    # every near pair in a large group has both ends among these fingerprints
    left = staged(pairs.join(large, ["low", "mask"], "left_semi").select("fingerprint").distinct(), "large-subtree-prints")
    return small.unionByName(linked_prints(left, most_bits, subtree_size, min(depth + DEEPER, 60)))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id, text_hash, fingerprint, component_id, group`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in ``most_bits`` bits at most;
    ``component_id`` is the smallest ``doc_id`` that links lead to, null only if none
    of the component has one. ``group`` numbers components, also those without ids.
    Null and empty texts have fingerprint zero and are linked like any other.
    """
    rows = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                              fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    prints = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(linked_prints(prints, most_bits))
    grouped = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group")))
    firsts = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    by_print = staged(grouped.join(firsts, "group").select("fingerprint", "component_id", "group"), "near-groups")
    return rows.join(by_print, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "group")


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest ``doc_id`` of each group stays, once."""
    keepers = (near_duplicates(docs, shingle_words, most_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
               .select(F.col("doc_id").alias("id"), "text_hash", "group").distinct())
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    return (rows.join(keepers, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")))
            .dropDuplicates(["group"]).select("doc.*"))


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the first document of its near-duplicate group."""
    return near_duplicates(documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

"""Removal of repeated byte strings against brute force, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from logweave.llm import suffix_dedup

SCHEMA = "doc_id long, text string, n string, at string, kept string"


def texts():
    """Made-up texts that share passages, with periodic, empty and null ones."""
    rng = random.Random(3)

    def some(least, most):
        return " ".join("".join(rng.choice("abcdeéf") for _ in range(rng.randint(1, 7))) for _ in range(rng.randint(least, most)))

    passages = [some(15, 60) for _ in range(12)]
    found = []
    for _ in range(150):
        parts = [some(0, 20) for _ in range(3)]
        for _ in range(rng.randint(0, 2)):
            passage = rng.choice(passages)
            begin = rng.randint(0, len(passage) // 2)
            parts.insert(rng.randint(0, 3), passage[begin:begin + rng.randint(90, 400)])
        found.append(" ".join(parts))
    return found + ["a" * 1000, "ab" * 300, None, "", "x" + "ab" * 60, found[3], found[3] + "!", "-" * 99, "-" * 100, "=" * 150 + " t " + "=" * 150]


def expected(rows):
    seen, found = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        found[doc_id] = (len(data), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum(), hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("most_variants", [1, suffix_dedup.MOST_VARIANTS])
def test_bytes_stay_where_they_start_first(spark, most_variants):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(*row, "x", "x", "x") for row in [*rows, rows[2], rows[2]]], SCHEMA).repartition(3)
    found = suffix_dedup.without_repeated_bytes(docs, most_variants=most_variants).collect()
    assert len(found) == len(rows) + 2
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected(rows)


def test_long_texts_are_searched_in_parts(spark, monkeypatch):
    rng = random.Random(5)
    text = "".join(rng.choice("abcd") for _ in range(2 * suffix_dedup.CHUNK))
    middle = text[suffix_dedup.CHUNK - 150:suffix_dedup.CHUNK + 150]
    rows = [(1, text), (2, f"before {middle} after"), (None, middle)]
    found = suffix_dedup.without_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in found} == {1: (0, 0), 2: (300, 1), None: (300, 1)}


def test_an_empty_table_gives_no_rows(spark):
    assert suffix_dedup.without_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_merged_transforms_equal_sorted_suffixes():
    rng = np.random.default_rng(1)
    shards = [np.concatenate([np.append(rng.integers(1, 3, n), 0) for n in sizes]).astype(np.uint16) for sizes in ([5, 9, 40], [1, 30], [17])]
    start, common = suffix_dedup.merged([suffix_dedup.transform(shard) for shard in shards], 6)
    text = np.concatenate(shards).tolist()
    suffixes = [text[at:text.index(0, at)][:6] for at in start]
    assert suffixes == sorted(suffixes) and sorted(start) == list(range(len(text)))
    for before, after, shared in zip(suffixes, suffixes[1:], common[1:]):
        assert shared == next((i for i, (a, b) in enumerate(zip(before, after)) if a != b), min(len(before), len(after)))

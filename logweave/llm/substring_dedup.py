"""Removal of long repeated passages by recompression.

Recompression rewrites a text in rounds: runs of equal symbols and pairs of
neighbouring ones are replaced by new symbols. A new symbol's name is a hash of what
it replaces, so all tasks give the same names without sharing a dictionary, and equal
passages get equal symbols except near their ends. For every symbol the rounds keep
the stretch of words that its making looked at. A window of words that contains this
stretch has the same symbol wherever else the window occurs.

The longest such symbol is the window's anchor. Anchors found in one text only rule
their windows out. The windows left are compared by 96-bit names of all their words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import WORD, documents, staged

WINDOW = 50
ROUNDS = 4
LONGEST_SYMBOL = 8
BATCH_WORDS = 300_000
_WORD = re.compile(WORD)
_BASE = 0x5851F42D4C957F2D
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _neighbour(values: np.ndarray, step: int) -> np.ndarray:
    """The value ``step`` places on; the ends stand for themselves."""
    return np.concatenate([values[step:], values[-step:]]) if step > 0 else np.concatenate([values[:-step], values[:step]])


def recompressed(names: np.ndarray, rounds: int = ROUNDS, longest: int = LONGEST_SYMBOL) -> tuple[np.ndarray, ...]:
    """Symbols over ``names``: their names, lengths, and the stretch ``[low, high)`` each depends on.

    Zeros in ``names`` separate texts and are never joined with anything.
    """
    length = np.ones(len(names), np.int64)
    low = np.arange(len(names))
    high = low + 1
    for turn in range(rounds):
        # runs of equal symbols; where a run ends, and so its length, depends on both neighbours
        new = np.concatenate([[True], (names[1:] != names[:-1]) | (names[1:] == 0)])
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(names)))
        long_run = (times > 1) & (times * length[first] > longest)
        run, at = np.cumsum(new) - 1, np.arange(len(names))
        before, after = first[run] - 1, (first + times)[run]
        # that a run is too long shows within so many symbols of any of its own
        enough = np.where(long_run[run], longest // length, len(names))
        low, high = low[np.maximum(np.maximum(before, at - enough), 0)], high[np.minimum(np.minimum(after, at + enough), len(names) - 1)]
        if long_run.any():  # too long for one symbol: stays as it is
            new |= np.repeat(long_run, times)
            first = np.flatnonzero(new)
            times = np.diff(np.append(first, len(names)))
        last = first + times - 1
        low, high, length = low[first], high[last], length[first] * times
        names = np.where(times > 1, _mixed(names[first] * _U(31) + times.astype(_U)), names[first])
        # pairs of a left and a right symbol, sides being drawn from the names anew in each round
        side = (_mixed(names + _U(turn + 1)) & _U(1)).astype(bool)
        real = names != 0
        joins = np.zeros(len(names), bool)
        joins[:-1] = ~side[:-1] & side[1:] & real[:-1] & real[1:] & (length[:-1] + length[1:] <= longest)
        low = np.where(side, _neighbour(low, -1), low)
        high = np.where(side, high, _neighbour(high, 1))
        second = np.concatenate([[False], joins[:-1]])
        after, stay = np.flatnonzero(joins) + 1, ~second
        names, length, high = names.copy(), length.copy(), high.copy()
        names[after - 1] = _mixed(names[after - 1] * _U(_BASE) + names[after]) | _U(1)
        length[after - 1] += length[after]
        high[after - 1] = np.maximum(high[after - 1], high[after])
        names, length, low, high = names[stay], length[stay], low[stay], high[stay]
    return names, length, low, high


def window_anchors(names: np.ndarray, window: int) -> np.ndarray:
    """For each window of ``names``, the longest symbol that depends on nothing outside it; 0 if there is none."""
    symbols, length, low, high = recompressed(names)
    best = [np.where(symbols == 0, _U(0), (length.astype(_U) << _U(60)) | (symbols >> _U(4)))]
    while 1 << len(best) <= window:
        half = 1 << (len(best) - 1)
        best.append(np.maximum(best[-1], np.concatenate([best[-1][half:], np.zeros(min(half, len(symbols)), _U)])[:len(symbols)]))
    starts = np.arange(len(names) - window + 1)
    a, b = np.searchsorted(low, starts), np.searchsorted(high, starts + window, "right")
    level = np.log2(np.maximum(b - a, 1)).astype(np.int64)
    table = np.stack(best)
    a = np.minimum(a, len(symbols) - 1)
    return np.where(b > a, np.maximum(table[level, a], table[level, np.maximum(b - (1 << level), 0)]), _U(0))


def window_names(names: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent names, of 64 and 32 bits, of each window's whole word sequence."""
    ahead = np.cumprod(np.full(len(names), _BASE, _U))
    back = np.cumprod(np.full(len(names), pow(_BASE, -1, 1 << 64), _U))
    found = []
    for values in (names, _mixed(names + _U(_BASE))):
        total = np.concatenate([[_U(0)], np.cumsum(values * ahead, dtype=_U)])
        found.append((total[window:] - total[:-window]) * back[:len(names) - window + 1])
    return found[0].view(np.int64), (found[1] >> _U(32)).astype(np.uint32).view(np.int32)


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Groups of rows ``(row, words)`` with their word names, a zero before and after each text, and each text's start."""
    rows: list[tuple] = []
    held = 1

    def group() -> tuple:
        names = np.zeros(held, _U)  # without the zero before it, the first text's opening would get symbols of its own
        names[1:] = np.fromiter((name for _, words in rows for name in (*(xxhash.xxh64_intdigest(w) | 1 for w in words), 0)), _U, held - 1)
        return rows, names, np.cumsum([1, *(len(words) + 1 for _, words in rows)])

    for batch in batches:
        for row in zip(*batch.columns):
            values = tuple(value.as_py() for value in row)
            words = _WORD.findall(values[0] or "")
            rows.append((values[1:], words))
            held += len(words) + 1
            if held >= BATCH_WORDS:
                yield group()
                rows, held = [], 1
    if rows:
        yield group()


def _digest(words: list[str]) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def _parsed(window: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, names, starts in _word_batches(batches):
            found = window_anchors(names, window) if len(names) >= window else np.empty(0, _U)
            anchors = [np.unique(found[a:max(a, b - window)]).view(np.int64) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays([
                pa.array([row[0] for row, _ in rows], pa.int64()), pa.array([row[1] for row, _ in rows], pa.int64()),
                pa.array([len(words) for _, words in rows], pa.int64()), pa.array([_digest(words) for _, words in rows]),
                pa.array(anchors, pa.list_(pa.int64()))], names=["doc_id", "text_hash", "n_words", "sequence", "anchors"])
    return parse


def _windows(window: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, names, starts in _word_batches(batches):
            anchors, (one, two) = window_anchors(names, window).view(np.int64), window_names(names, window)
            for ((no, shared), _), a, b in zip(rows, starts, starts[1:]):
                at = np.flatnonzero(np.isin(anchors[a:b - window], shared))
                yield pa.RecordBatch.from_arrays([
                    pa.array(one[a + at]), pa.array(two[a + at]),
                    pa.array(np.full(len(at), no, np.int64)), pa.array(at.astype(np.int32))], names=["one", "two", "no", "at"])
    return emit


def _without(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, sequence, starts in zip(*batch.columns):
                words = _WORD.findall(text.as_py())
                edges = np.zeros(len(words) + 1, np.int64)
                at = np.array(starts.as_py())
                edges[at] += 1
                edges[at + window] -= 1
                kept = [word for word, cover in zip(words, np.cumsum(edges)) if not cover]
                found.append((sequence.as_py(), len(words) - len(kept), " ".join(kept)))
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(
                (pa.string(), pa.int64(), pa.string()))], names=["sequence", "cut", "kept_text"])
    return cut


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` and ``kept_sha256`` for every row of ``docs``.

    A word is removed if it lies in a window of ``window`` words that also starts in a
    document with a smaller ``doc_id``. ``kept_text`` has the other words, joined by one
    space; it is null where nothing was removed, as the text then stays as it is.
    Null texts have no words. Rows without ``doc_id`` come after all others; rows that
    share an id but not a text come in an order fixed by the texts.
    """
    texts = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    parsed = staged(texts.mapInArrow(_parsed(window), "doc_id long, text_hash long, n_words long, sequence string, anchors array<long>"),
                    "word-sequences")
    # equal word sequences are searched once, as their first document
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    sequences = (parsed.where(F.size("anchors") > 0).groupBy("sequence").agg(first.alias("first"), F.first("anchors").alias("anchors"))
                 .select("sequence", "first.doc_id", "first.text_hash", "anchors"))
    sequences = staged(sequences, "distinct-sequences")
    anchors = sequences.select("sequence", F.explode("anchors").alias("anchor"))
    shared = staged(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    searched = (anchors.join(shared, "anchor").groupBy("sequence").agg(F.collect_list("anchor").alias("shared"))
                .join(sequences.drop("anchors"), "sequence")
                .orderBy(F.col("doc_id").asc_nulls_last(), "text_hash")
                .select(F.monotonically_increasing_id().alias("no"), "sequence", "shared",
                        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    searched = staged(searched, "searched-sequences")  # numbered in the order of their first documents
    found = staged(texts.join(searched, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
                   .select("text", "no", "sequence", "shared"), "searched-texts", "zstd")
    windows = staged(found.select("text", "no", "shared").mapInArrow(_windows(window), "one long, two int, no long, at int"), "windows")
    firsts = staged(windows.groupBy("one", "two").agg(F.min("no").alias("first_no"), F.max("no").alias("last_no"))
                    .where("first_no < last_no").drop("last_no"), "first-windows")  # so that the join may split a frequent window
    repeats = windows.join(firsts, ["one", "two"]).where("no > first_no").groupBy("no").agg(F.collect_set("at").alias("starts"))
    cut = (found.join(repeats, "no").select("text", "sequence", "starts").mapInArrow(_without(window), "sequence string, cut long, kept_text string")
           .dropDuplicates(["sequence"]))
    owners = sequences.join(cut, "sequence", "left").select("sequence", F.col("doc_id").alias("first_id"), "cut", "kept_text")
    later = F.col("owned") & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    removed = F.when(later, F.col("n_words")).otherwise(F.coalesce("cut", F.lit(0)))
    kept = F.when(later, F.lit("")).otherwise(F.col("kept_text"))
    return (parsed.drop("anchors").join(owners.withColumn("owned", F.lit(True)), "sequence", "left")
            .withColumn("owned", F.coalesce("owned", F.lit(False)))
            .select("doc_id", "n_words", removed.alias("n_removed"), kept.alias("kept_text"),
                    F.coalesce(F.sha2(kept, 256), "sequence").alias("kept_sha256")))


def corpus_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document keeps when passages of 50 words stay in their first document only."""
    return without_repeats(documents(spark, root)).drop("kept_text")

"""Removal of long repeated byte strings by merging Burrows-Wheeler transforms.

Only few texts repeat anything, so the search narrows first. Every window of bytes has
an anchor: of the shorter strings in it, the one with the smallest hash. Equal windows
have equal anchors, and neighbouring windows mostly share theirs; the windows around one
anchor are a piece. Pieces whose anchor occurs once in the corpus have no repeats.
Among equal pieces, all but the first are repeats as a whole.

What is left are different pieces around the same anchor, such as the edges of a shared
passage. They are dealt out by anchor. A task sorts the suffixes of some pieces at a
time, which gives a Burrows-Wheeler transform per shard, and merges the shards: each
round puts one more symbol before every suffix and sorts by it, which refines how the
shards interleave without comparing suffixes again. A boundary that appears in round k
means a common prefix of k - 1 symbols. Suffixes without a boundary between them after
as many rounds as a window has symbols start with the same window.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import documents, staged

WINDOW = 100
ANCHOR = 50
CHUNK = 1 << 19
SHARD = 1 << 14
SHARDS_AT_ONCE = 8
BYTES_PER_TASK = 1 << 20
MOST_VARIANTS = 1 << 12
_U = np.uint64
_PLACE = _U((1 << 21) - 1)
_BASE = 0x5851F42D4C957F2D


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = _mixed(np.arange(1, 257, dtype=_U) * _U(_BASE))


@functools.cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(int(_PLACE) + 1, base, _U))


def pieces(data: np.ndarray, ends: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Pieces of the texts that ``data`` holds one after the other, each up to its place in ``ends``.

    Returns where each piece starts, its number of windows, where its anchor starts, and
    names of its anchor and of all its bytes.
    """
    empty = np.empty(0, np.int64)
    if len(data) < window:
        return empty, empty, empty, empty.view(_U), empty.view(_U)
    back = _powers(pow(_BASE, -1, 1 << 64))
    total = np.concatenate([[_U(0)], np.cumsum(_BYTES[data] * _powers(_BASE)[:len(data)])])
    names = _mixed((total[anchor:] - total[:-anchor]) * back[:len(data) - anchor + 1])
    least, width = (names & ~_PLACE) | np.arange(len(names), dtype=_U), 1  # of equal names, the first
    while width < window - anchor + 1:
        step = min(width, window - anchor + 1 - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    at = (least & _PLACE).astype(np.int64)
    for end, begin in zip(ends, np.concatenate([[0], ends[:-1]])):
        at[max(begin, end - window + 1):end] = -1  # windows that reach into the next text
    first = np.flatnonzero(np.diff(at, prepend=-1))
    count = np.diff(np.append(first, len(at)))
    first, count = first[at[first] >= 0], count[at[first] >= 0]
    return first, count, at[first], names[at[first]], _mixed((total[first + count + window - 1] - total[first]) * back[first] + count.astype(_U))


def _blocks(texts: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks of bounded size: the bytes, where each part ends, its text, and its place in the text.

    Parts of a long text overlap, so that every window lies in one part.
    """
    parts, held = [], 0
    for no, text in enumerate(texts):
        for at in range(0, max(1, len(text) - window + 1), CHUNK):
            parts.append((no, at, text[at:at + CHUNK + window - 1]))
            held += len(parts[-1][2])
            if held >= CHUNK:
                yield _block(parts)
                parts, held = [], 0
    if parts:
        yield _block(parts)


def _block(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    return (np.frombuffer(b"".join(part for _, _, part in parts), np.uint8), np.cumsum([len(part) for _, _, part in parts]),
            np.array([no for no, _, _ in parts]), np.array([at for _, at, _ in parts]))


def _texts(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def _lists(values: np.ndarray, owner: np.ndarray, size: int) -> pa.Array:
    """``values`` as one list for each of ``size`` owners, given in rising order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32()), pa.array(values))


def _parsed(window: int, anchor: int):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _texts(batch["text"])
            names, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for data, ends, text, _ in _blocks(texts, window):
                first, _, _, name, _ = pieces(data, ends, window, anchor)
                names.append(name.view(np.int64))
                owners.append(text[np.searchsorted(ends, first, "right")])
            yield pa.RecordBatch.from_arrays([
                batch["row"], batch["doc_id"], batch["text_hash"], pa.array([len(text) for text in texts], pa.int64()),
                pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
                _lists(np.concatenate(names), np.concatenate(owners), len(texts))],
                names=["row", "doc_id", "text_hash", "n_bytes", "sequence", "anchors"])
    return parse


def _occurrences(window: int, anchor: int):
    """Pieces around the anchors listed for each text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [np.array(names, np.int64) for names in batch["shared"].to_pylist()]
            for data, ends, text, place in _blocks(_texts(batch["text"]), window):
                first, count, at, name, piece = pieces(data, ends, window, anchor)
                part = np.searchsorted(ends, first, "right")
                edges = np.searchsorted(part, np.arange(len(ends) + 1))
                kept = np.concatenate([a + np.flatnonzero(np.isin(name[a:b].view(np.int64), shared[no])) for no, a, b in zip(text, edges, edges[1:])])
                begin = np.concatenate([[0], ends[:-1]])[part[kept]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(name[kept].view(np.int64)), pa.array(piece[kept].view(np.int64)), batch["no"].take(pa.array(text[part[kept]])),
                    pa.array(first[kept] - begin + place[part[kept]]), pa.array(count[kept].astype(np.int32)), pa.array((at - first)[kept].astype(np.int32))],
                    names=["anchor", "piece", "no", "at", "n", "before"])
    return find


def _surroundings(window: int, anchor: int):
    """The bytes of pieces without those of their anchors."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, no, found in zip(_texts(batch["text"]), batch["no"].to_pylist(), batch["found"].to_pylist()):
                around = [text[p["at"]:p["at"] + p["before"]] + text[p["at"] + p["before"] + anchor:p["at"] + p["n"] + window - 1] for p in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array([p["anchor"] for p in found], pa.int64()), pa.array([no] * len(found), pa.int64()), pa.array([p["at"] for p in found], pa.int64()),
                    pa.array([p["before"] for p in found], pa.int32()), pa.array(around, pa.binary())], names=["anchor", "no", "at", "before", "around"])
    return cut


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of strings that each end in a zero.

    Returns, by rank of the suffix, its start, the symbol before it (the string's own
    zero before its first symbol), and the rank of the suffix that begins with that symbol.
    """
    size, zero = len(text), text == 0
    rank = np.where(zero, np.cumsum(zero), text.astype(np.int64) + int(zero.sum()))  # every zero differs from the others
    step = 1
    while True:
        ahead = np.concatenate([rank[step:], np.zeros(min(step, size), np.int64)])[:size]
        order = np.argsort(rank * (size + 70_000) + ahead, kind="stable")
        key = (rank * (size + 70_000) + ahead)[order]
        new = np.empty(size, np.int64)
        new[order] = np.cumsum(np.diff(key, prepend=-1) != 0)
        rank, step = new, 2 * step
        if rank[order[-1]] == size:
            break
    starts = np.concatenate([[0], np.flatnonzero(zero)[:-1] + 1])
    before = np.arange(size) - 1
    before[starts] = np.flatnonzero(zero)
    return order, text[before[order]], rank[before[order]] - 1


def merged(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the shards by their first ``depth`` symbols, and the common prefix of each with the one before.

    A suffix is given by its place in the shards' texts put together. Common prefixes
    count up to ``depth`` and end before a string's zero.
    """
    offsets = np.cumsum([0, *(len(order) for order, _, _ in shards)])
    start, symbol, previous = (np.concatenate(part) for part in (
        [order + at for (order, _, _), at in zip(shards, offsets)], [symbols for _, symbols, _ in shards],
        [ranks + at for (_, _, ranks), at in zip(shards, offsets)]))
    rows = np.arange(len(start))
    common = np.full(len(start), depth)
    common[0] = 0
    bucket = np.zeros(len(start), np.int64)
    for prefix in range(depth):
        symbols = symbol[rows]
        order = np.argsort(symbols, kind="stable")
        rows, symbols, bucket = previous[rows[order]], symbols[order], bucket[order]
        edge = np.ones(len(rows), bool)
        edge[1:] = (symbols[1:] != symbols[:-1]) | (bucket[1:] != bucket[:-1]) | (symbols[1:] == 0)
        common[edge & (common == depth)] = prefix
        bucket = np.cumsum(edge)
    return start[rows], common


def later_windows(anchor: np.ndarray, before: np.ndarray, around: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of pieces that an earlier piece has too, as piece and place; pieces come in the order of the corpus.

    The anchor counts as one symbol of its own, so a window has ``depth`` symbols.
    """
    sizes = np.array([len(own) for own in around]) + 2  # with the anchor and a zero
    ends = np.cumsum(sizes)
    text = np.ones(ends[-1], np.uint16)
    at_anchor = ends - sizes + before
    text[ends - 1] = text[at_anchor] = 0
    text[text == 1] = np.frombuffer(b"".join(around), np.uint8).astype(np.uint16) + 1
    text[at_anchor] = 257 + np.unique(anchor, return_inverse=True)[1]
    shards, begin = [], 0
    while begin < len(text):
        end = ends[min(np.searchsorted(ends, begin + SHARD), len(ends) - 1)]
        shards.append(transform(text[begin:end]))
        begin = end
    start, common = merged(shards, depth)
    interval = np.flatnonzero(common < depth)
    piece = np.searchsorted(ends, start, "right")
    first = np.repeat(np.minimum.reduceat(piece, interval), np.diff(np.append(interval, len(piece))))
    later = piece > first
    return piece[later], (start - (ends - sizes)[piece])[later]


def _later(window: int, anchor: int):
    """Repeated windows of pieces that come sorted by anchor, as runs of ``n`` windows from ``at``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.sort_by([("no", "ascending"), ("at", "ascending")])
            piece, place = later_windows(rows["anchor"].to_numpy(), rows["before"].to_numpy(), rows["around"].to_pylist(), window - anchor + 1)
            return pa.RecordBatch.from_arrays([pa.array(rows["no"].to_numpy()[piece]), pa.array(rows["at"].to_numpy()[piece] + place),
                                               pa.array(np.ones(len(piece), np.int32))], names=["no", "at", "n"])

        held = None
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            while held.num_rows:
                sizes = np.cumsum(np.asarray(pa.compute.binary_length(held["around"].combine_chunks())) + 2)
                names = held["anchor"].to_numpy()
                enough = np.searchsorted(sizes, SHARD * SHARDS_AT_ONCE)
                enough += int(np.argmax(names[enough:] != names[enough])) if enough < len(names) and names[-1] != names[enough] else len(names)
                if enough >= len(names):
                    break  # the last anchor may go on in the next batch
                yield search(held.slice(0, enough))
                held = held.slice(enough)
        if held and held.num_rows:
            yield search(held)
    return find


def _without(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, repeats in zip(_texts(batch["text"]), batch["repeats"].to_pylist()):
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, [run["at"] for run in repeats], 1)
                np.add.at(edges, [run["at"] + run["n"] + window - 1 for run in repeats], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                found.append((len(text) - len(kept), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept))
            yield pa.RecordBatch.from_arrays([batch["sequence"], *(pa.array([row[i] for row in found], kind) for i, kind in enumerate(
                (pa.int64(), pa.int64(), pa.binary())))], names=["sequence", "cut", "spans", "kept"])
    return cut


def without_repeated_bytes(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, most_variants: int = MOST_VARIANTS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` and ``kept_sha256`` for every row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a string of ``window`` bytes that also
    starts earlier: in a document with a smaller ``doc_id``, or further ahead in the same one.
    ``n_spans`` counts the unbroken stretches removed. ``kept`` has the other bytes, which may
    begin or end inside a character; it is null where nothing was removed, as the text then
    stays as it is. Null texts are empty. Rows without ``doc_id`` come after all others; rows
    that share an id but not a text come in an order fixed by the texts; rows that share both
    count as one.

    Anchors with more than ``most_variants`` different pieces could overfill a task; the
    windows around these are grouped one by one.
    """
    texts = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    parsed = staged(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_parsed(window, anchor), "row long, doc_id long, text_hash long, n_bytes long, sequence string, anchors array<long>"), "byte-strings")
    # equal texts are searched once, as their first document
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "row")).alias("first")
    sequences = staged(parsed.where(F.col("n_bytes") >= window).groupBy("sequence").agg(first).select("sequence", "first.doc_id", "first.text_hash", "first.row"), "distinct-texts")
    anchors = parsed.select("row", F.explode("anchors").alias("anchor"))
    shared = staged(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "shared-anchors")
    listed = anchors.join(shared, "anchor").groupBy("row").agg(F.collect_set("anchor").alias("shared"))
    searched = (sequences.join(listed, "row").select("sequence", "shared", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
                .orderBy(F.col("id").asc_nulls_last(), "hash").withColumn("no", F.monotonically_increasing_id()))
    searched = staged(searched, "searched-strings")  # numbered in the order of their first documents
    found = staged(texts.join(searched, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
                   .select("text", "no", "sequence", "shared"), "searched-texts", "zstd")
    occurrences = staged(found.select("text", "no", "shared").mapInArrow(
        _occurrences(window, anchor), "anchor long, piece long, no long, at long, n int, before int"), "pieces")
    kinds = staged(occurrences.groupBy("anchor", "piece").agg(F.min(F.struct("no", "at", "n", "before")).alias("first"), F.count("*").alias("copies")), "distinct-pieces")
    copies = (occurrences.join(kinds.where("copies > 1").select("anchor", "piece", "first"), ["anchor", "piece"])
              .where("no != first.no or at != first.at").select("no", "at", "n"))
    variants = staged(kinds.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1"), "varied-anchors")
    places = (kinds.join(variants, "anchor").groupBy("first.no")
              .agg(F.collect_list(F.struct("anchor", "first.at", "first.n", "first.before")).alias("found")))
    edges = staged(found.select("text", "no").join(places, "no").mapInArrow(
        _surroundings(window, anchor), "anchor long, no long, at long, before int, around binary")
                   .dropDuplicates(["anchor", "no", "at"]).join(variants, "anchor"), "varied-pieces")  # a repeated row gives its pieces again
    few = edges.where(F.col("variants") <= most_variants).select("anchor", "no", "at", "before", "around")
    held = few.agg(F.sum(F.length("around"))).first()[0] or 0
    later = few.repartition(1 + held // BYTES_PER_TASK, "anchor").sortWithinPartitions("anchor").mapInArrow(_later(window, anchor), "no long, at long, n int")
    single = (edges.where(F.col("variants") > most_variants)
              .select("anchor", "no", "at", "before", "around", F.explode(F.expr(f"sequence(0, length(around) - {window - anchor})")).alias("i"))
              .select("anchor", "no", (F.col("at") + F.col("i")).alias("at"), (F.col("before") - F.col("i")).alias("before"),
                      F.expr(f"xxhash64(substring(around, i + 1, {window - anchor}))").alias("name")))
    single = staged(single, "single-windows")
    earliest = staged(single.groupBy("anchor", "before", "name").agg(F.min(F.struct("no", "at")).alias("first"), F.count("*").alias("copies"))
                      .where("copies > 1").drop("copies"), "first-windows")
    others = (single.join(earliest, ["anchor", "before", "name"]).where("no != first.no or at != first.at")
              .select("no", "at", F.lit(1).alias("n")))
    repeats = copies.unionAll(later).unionAll(others).groupBy("no").agg(F.collect_list(F.struct("at", "n")).alias("repeats"))
    cut = (found.join(repeats, "no").select("text", "sequence", "repeats").mapInArrow(_without(window), "sequence string, cut long, spans long, kept binary")
           .dropDuplicates(["sequence"]))
    owners = sequences.select("sequence", F.col("doc_id").alias("first_id"), F.lit(True).alias("owned")).join(cut, "sequence", "left")
    whole = F.coalesce("owned", F.lit(False)) & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    kept = F.when(whole, F.lit(b"")).otherwise(F.col("kept"))
    return (parsed.drop("anchors", "row").join(owners, "sequence", "left")
            .select("doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.coalesce("cut", F.lit(0))).alias("n_removed"),
                    F.when(whole, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"), kept.alias("kept"),
                    F.coalesce(F.sha2(kept, 256), "sequence").alias("kept_sha256")))


def corpus_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps when strings of 100 bytes stay where they start first."""
    return without_repeated_bytes(documents(spark, root)).drop("kept")

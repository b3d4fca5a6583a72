"""Sampled SentencePiece segmentations without replacement, and their decoding.

The ways to cut a text into pieces form a lattice with a probability for each path.
Gumbel top-k gives every segmentation its log-probability plus Gumbel noise; the k
largest are k distinct samples. An A-star search finds them without listing the rest:
the queue holds sets of paths under an exact bound, the largest noisy value in the set.
Taking the best set yields one path and leaves two smaller sets, of paths that leave it.

No piece spans the start of a white-space run, so a text's lattice is a chain of word
lattices, and each distinct word of a batch is analysed once. Random numbers come from
the row's key, so results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import documents

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
BATCH_CHARS = 1_500_000
FALLBACK = -16.0  # log weight of a byte
HASH_BITS = 20
NEAR_STEPS = 500
NO_SHARE = -45.0  # log of a share that double precision can't add to 1
SPACE = "▁"
ESCAPED = "\ud800"  # stands for a SPACE character that is in the text itself; can't occur in one
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _uniform(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys) >> _U(11)).astype(np.float64) / (1 << 53)


def _n_bytes(codes: np.ndarray) -> np.ndarray:
    """Bytes of characters in UTF-8."""
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)


class Pieces:
    """A model's vocabulary as a trie in arrays.

    Unigram models give log-probabilities. Models of merges give ranks only; these are
    turned into log-probabilities by Zipf's law.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        usable = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in range(size)])
        ranks = bool(np.all(scores[usable] == np.round(scores[usable])))
        self.weight = -np.log(np.maximum(-scores, 0) + 3.0) if ranks else scores
        self.byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        self.bytes = np.full(size, b"", object)
        for byte, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([byte])
        nodes, edges, ends = {"": 0}, {}, {}
        for i in usable:
            piece = model.id_to_piece(i)
            self.bytes[i] = piece.replace(SPACE, " ").encode()
            for end in range(1, len(piece) + 1):
                node = nodes.setdefault(piece[:end], len(nodes))
                edges[nodes[piece[:end - 1]] << 21 | ord(piece[end - 1])] = node
            ends[node] = i
        # the trie's edges by a hash of node and character; ``bucket`` says where each hash begins
        keys = np.fromiter(edges, np.int64)
        hashed = self._hashed(keys)
        order, sizes = np.argsort(hashed, kind="stable"), np.bincount(hashed, minlength=1 << HASH_BITS)
        self.bucket, self.longest = np.cumsum(sizes) - sizes, int(sizes.max())
        self.keys = np.append(keys[order], np.full(self.longest, -1))
        self.child = np.fromiter(edges.values(), np.int64)[order]
        self.piece = np.full(len(nodes), -1)
        self.piece[list(ends)] = list(ends.values())

    @staticmethod
    def _hashed(keys: np.ndarray) -> np.ndarray:
        return (keys.view(_U) * _U(0x9E3779B97F4A7C15) >> _U(64 - HASH_BITS)).view(np.int64)

    def step(self, nodes: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``nodes`` have a child for their character, and these children."""
        keys = nodes << 21 | chars
        at = self.bucket[self._hashed(keys)]
        known = self.keys[at] == keys
        for _ in range(self.longest - 1):
            rest = np.flatnonzero(~known)
            at[rest] += 1
            known[rest] = self.keys[at[rest]] == keys[rest]
        return known, self.child[at[known]]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(self.bytes[ids].tolist()).decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


class Lattice:
    """The segmentation lattices of distinct words, joined end to end; a state is a place in a word.

    Edges stand together by state, longest piece first.
    """

    def __init__(self, words: list[str], vocabulary: Pieces):
        self.chars = chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        self.vocabulary = vocabulary
        lengths = np.array([len(word) for word in words])
        ends = np.cumsum(lengths)
        self.first, end = ends - lengths, np.repeat(ends, lengths)
        left = end - np.arange(len(chars))
        self.n_edges = n_edges = np.zeros(len(chars), np.int64)
        place, node = np.arange(len(chars)), np.zeros(len(chars), np.int64)
        found = []
        reach = 0
        while len(place):
            known, node = vocabulary.step(node, chars[place + reach])
            place = place[known]
            reach += 1
            piece = vocabulary.piece[node]
            whole = piece >= 0
            starts, ids = place[whole], piece[whole]
            if reach == 1:  # characters that are no piece are spelt in bytes
                ids_at = np.full(len(chars), -1)
                ids_at[starts] = ids
                starts, ids = np.arange(len(chars)), ids_at
            found.append((starts, ids, n_edges[starts], reach))
            n_edges[starts] += 1
            more = left[place] > reach
            place, node = place[more], node[more]
        # states by their distance from the word's end
        order = np.argsort(left.astype(np.min_scalar_type(int(left.max()))), kind="stable")
        sizes = n_edges[order]
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        self.edges_of = np.empty(len(chars), np.int64)
        self.edges_of[order] = cuts[:-1]
        last = self.edges_of + n_edges - 1
        self.start, self.stop, self.piece = np.repeat(order, sizes), np.empty(cuts[-1], np.int64), np.empty(cuts[-1], np.int64)
        for starts, ids, nth, reach in found:
            at = last[starts] - nth
            self.stop[at], self.piece[at] = starts + reach, ids
        weight = vocabulary.weight[self.piece]
        spelt = np.flatnonzero(self.piece < 0)
        weight[spelt] = FALLBACK * _n_bytes(chars[self.start[spelt]])
        # total weight of the paths from each state to its word's end, shortest distance first
        self.done = self.stop == end[self.start]
        total = np.zeros(len(chars) + 1)
        bounds = np.cumsum(np.bincount(left))
        for a, b in zip(bounds, bounds[1:]):
            low, high = cuts[a], cuts[b]
            weight[low:high] += np.where(self.done[low:high], 0.0, total[self.stop[low:high]])
            total[order[a:b]] = np.logaddexp.reduceat(weight[low:high], cuts[a:b] - low)
        self.log_p = weight - total[self.start]
        share = np.cumsum(np.exp(self.log_p))
        self.limit = share - np.concatenate([[0.0], share])[cuts[:-1]].repeat(sizes)
        self.limit[last] = 1.0

    def walk(self, states: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each state to its word's end: edges in order, and each edge's place in ``states``."""
        active, found, steps = np.arange(len(states)), [], np.zeros(len(states), np.int64)
        while len(active):
            keys = keys + _U(0x9E3779B97F4A7C15)
            drawn, edge = _uniform(keys), self.edges_of[states]
            beyond = np.flatnonzero(drawn >= self.limit[edge])
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[drawn[beyond] >= self.limit[edge[beyond]]]
            found.append((active, edge))
            steps[active] += 1
            on = ~self.done[edge]
            active, states, keys = active[on], self.stop[edge[on]], keys[on]
        first = np.cumsum(steps) - steps
        edges = np.empty(steps.sum(), np.int64)
        for nth, (owners, edge) in enumerate(found):
            edges[first[owners] + nth] = edge
        return edges, np.repeat(np.arange(len(steps)), steps)

    def ids_of(self, edges: np.ndarray) -> np.ndarray:
        ids = self.piece[edges]
        spelt = ids < 0
        if spelt.any():
            codes = self.chars[self.start[edges[spelt]]]
            n = np.ones(len(ids), np.int64)
            n[spelt] = _n_bytes(codes)
            text = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").replace(ESCAPED, SPACE)
            ids = np.repeat(ids, n)
            ids[ids < 0] = self.vocabulary.byte_ids[np.frombuffer(text.encode(), np.uint8)]
        return ids


class Search:
    """The A-star search for one text whose words begin at the lattice's ``states``.

    A path is its edges and each edge's word. The queue holds sets of paths: those that
    leave a known path at step ``start`` or later, by an edge not in ``tried``.
    """

    def __init__(self, lattice: Lattice, states: np.ndarray, key: int):
        self.lattice, self.states, self.key, self.draws = lattice, states, key, 0
        self.queue: list[tuple] = []
        self.samples: list[tuple[np.ndarray, float]] = []
        self.taken: tuple | None = ((np.empty(0, np.int64), np.empty(0, np.int64)), -np.log(-np.log(self._draw())), None)

    def _draw(self) -> float:
        self.draws += 1
        return (xxhash.xxh64_intdigest(self.draws.to_bytes(8, "little"), self.key) >> 11 or 1) / (1 << 53)

    def _push(self, path: tuple, start: int, tried: dict[int, list[int]], bound: float) -> None:
        lattice = self.lattice
        before = lattice.log_p[path[0][:start]].sum()
        for length in (NEAR_STEPS, len(path[0])):  # later steps hardly ever matter: their share is below rounding
            edges = path[0][start:start + length]
            log_p = lattice.log_p[edges]
            reached = np.concatenate([[0.0], np.cumsum(log_p)])
            if reached[-1] < NO_SHARE:
                break
        others = lattice.n_edges[lattice.start[edges]] - 1
        rest = -np.expm1(log_p)
        for step, gone in tried.items():
            if step - start < len(edges):
                others[step - start] -= len(gone)
                rest[step - start] -= np.exp(lattice.log_p[gone]).sum()
        mass = np.exp(reached[:-1]) * np.where(others > 0, np.maximum(rest, 1e-300), 0)
        if mass.sum() > 0:
            total = before + np.log(mass.sum())
            noisy = total - np.log(np.exp(total - bound) - np.log(self._draw()))
            heapq.heappush(self.queue, (-noisy, self.draws, path, start, tried, mass))

    def take(self) -> bool:
        """Choose where the next sample leaves a known path; false if every segmentation is found."""
        if not self.samples:
            return True
        self.taken = None
        if self.queue:
            noisy, _, path, start, tried, mass = heapq.heappop(self.queue)
            share = np.cumsum(mass)
            step = start + min(int(np.searchsorted(share, self._draw() * share[-1], "right")), int(np.flatnonzero(mass)[-1]))
            first = self.lattice.edges_of[state := self.lattice.start[path[0][step]]]
            gone = {int(path[0][step]), *tried.get(step, [])}
            free = np.array([edge for edge in range(first, first + self.lattice.n_edges[state]) if edge not in gone])
            chance = np.cumsum(np.exp(self.lattice.log_p[free]))
            edge = free[min(int(np.searchsorted(chance, self._draw() * chance[-1], "right")), len(free) - 1)]
            begun = np.append(path[0][:step], edge), path[1][:step + 1]
            self._push(path, start, {**tried, step: [*tried.get(step, []), int(edge)]}, -noisy)
            self.taken = begun, -noisy, step + 1
        return self.taken is not None

    def open_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the taken sample still has to walk: states and their words."""
        edges, words = self.taken[0]
        if not len(edges):
            return self.states, np.arange(len(self.states))
        word = int(words[-1])
        states, rest = self.states[word + 1:], np.arange(word + 1, len(self.states))
        if not self.lattice.done[edges[-1]]:
            states, rest = np.append(self.lattice.stop[edges[-1]], states), np.append(word, rest)
        return states, rest

    def finish(self, edges: np.ndarray, words: np.ndarray) -> None:
        (begun, begun_words), noisy, start = self.taken
        path = np.append(begun, edges), np.append(begun_words, words)
        self.samples.append((path[0], float(self.lattice.log_p[path[0]].sum())))
        self._push(path, start or 0, {}, noisy)

    def log_inclusion(self, log_p: float) -> float:
        """Log of the chance that a segmentation is among the samples, given the noise of the best one left out."""
        if not self.queue:
            return 0.0
        above = log_p + self.queue[0][0]
        return float(np.log(-np.expm1(-np.exp(above)))) if above > -30 else above


def sampled(texts: list[str], keys: list[int], vocabulary: Pieces, samples: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each text its sampled segmentations, best noisy one first: piece ids, log-probability, log-inclusion."""
    escaped = [SPACE + text.replace(SPACE, ESCAPED).replace(" ", SPACE) if text else "" for text in texts]
    numbers: dict[str, int] = defaultdict(count().__next__)
    words = [list(map(numbers.__getitem__, _WORD.findall(text))) for text in escaped]
    if not numbers:
        return [[(np.empty(0, np.int64), 0.0, 0.0)] for _ in texts]
    lattice = Lattice(list(numbers), vocabulary)
    searches = [Search(lattice, lattice.first[np.array(own, np.int64)], key) for own, key in zip(words, keys)]
    for turn in range(samples):
        active = [search for search in searches if search.take()]
        open_words = [search.open_words() for search in active]
        if not active:
            break
        sizes = np.cumsum([0, *(len(states) for states, _ in open_words)])
        places = np.concatenate([rest for _, rest in open_words])
        seeds = np.repeat(np.array([search.key for search in active], _U), np.diff(sizes))
        edges, owners = lattice.walk(np.concatenate([states for states, _ in open_words]),
                                     _mixed(seeds + _U(turn + 1)) ^ _mixed(places.astype(_U) + _U(1 << 40)))
        cuts = np.searchsorted(owners, sizes)
        for search, a, b in zip(active, cuts, cuts[1:]):
            search.finish(edges[a:b], places[owners[a:b]])
    return [[(lattice.ids_of(edges), log_p, search.log_inclusion(log_p)) for edges, log_p in search.samples] for search in searches]


def segmentations(docs: DataFrame, model: str | None = None, samples: int = SAMPLES, seed: int = 0) -> DataFrame:
    """Up to ``samples`` distinct segmentations of every row's text.

    Returns ``doc_id, sample_no, ids, log_p, log_inclusion, restored``. Samples are
    numbered from 0 by falling noisy log-probability; a text with fewer segmentations has
    fewer rows, and a null or empty text one without ids. ``restored`` tells that the
    decoded ids give the text back. Random numbers follow from ``seed``, ``doc_id`` and the
    text, so repeated rows are sampled alike. ``model`` is a file that all executors can
    read; by default the one in the folder ``TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    names = ["doc_id", "sample_no", "ids", "log_p", "log_inclusion", "restored"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(path)

        def found(ids: list, texts: list[str]) -> pa.RecordBatch:
            keys = [xxhash.xxh64_intdigest(f"{i} {text}", seed) for i, text in zip(ids, texts)]
            rows = [(i, n, *sample, vocabulary.decode(sample[0]) == text) for i, text, own in zip(
                ids, texts, sampled(texts, keys, vocabulary, samples)) for n, sample in enumerate(own)]
            offsets = np.cumsum([0, *(len(row[2]) for row in rows)])
            pieces_of = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([row[2] for row in rows]).astype(np.int32)))
            return pa.RecordBatch.from_arrays([
                pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.int32()), pieces_of,
                *(pa.array([row[i] for row in rows]) for i in (3, 4, 5))], names=names)

        for batch in batches:
            ids, texts, held = [], [], 0
            for i, text in zip(*batch.columns):
                ids.append(i.as_py())
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held > BATCH_CHARS:
                    yield found(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield found(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, sample_no int, ids array<int>, log_p double, log_inclusion double, restored boolean")


def decoded(ids: Column, model: str | None = None) -> Column:
    """The text that piece ids stand for; null for null."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    def texts(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = pieces(path)
        for part in parts:
            yield pd.Series([None if own is None else vocabulary.decode(np.asarray(own)) for own in part], dtype=object)

    return F.pandas_udf(texts, "string")(ids)


def corpus_segmentations(spark: SparkSession, root: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return segmentations(documents(spark, root))

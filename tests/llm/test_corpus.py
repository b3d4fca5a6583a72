"""Corpus operators against brute force, on small made-up texts with odd rows."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest
import xxhash

from logweave.llm import (exact_dedup, line_dedup, mixing, pii, quality, segmentation, sharding, simhash, substring_dedup,
                          token_counts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 97}x{i % 89}" for i in range(3000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def rows():
    """Made-up documents: copies, near copies, a shared passage, nulls, empty and long texts, and a repeated row."""
    texts = [f"The plain text number {i} of " + " ".join(f"t{i}n{j}" for j in range(30)) for i in range(40)]
    texts += [texts[0], texts[0], texts[1] + " more", PASSAGE + " end", "start " + PASSAGE, LONG, LONG + " tail", "", None, "a", "é 😀\n\n x"]
    found = [(i, text, "en", [None, "a", "b", "c"][i % 4], None, "clash", "clash") for i, text in enumerate(texts)]
    return [*found, found[-1], (None, "no id here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("run", [
    mixing.mixed_amounts, mixing.mixed_documents, substring_dedup.without_repeats, segmentation.segmentations, quality.judged,
    line_dedup.without_recurring_lines, exact_dedup.exact_groups, token_counts.counted, pii.personal_data, sharding.sharded,
    simhash.near_duplicates, simhash.distinct_documents])
def test_an_empty_table_gives_no_rows(none, run):
    assert run(none).count() == 0


def test_mix_meets_its_targets(docs):
    found = mixing.mixed_amounts(docs).collect()
    assert len(found) == len(rows()) and all(r.taken in (0, r["size"], 2 * r["size"]) for r in found)
    total = sum(r["size"] for r in found)
    assert abs(sum(r.taken for r in found) - 1.5 * total) <= 3000
    assert math.isclose(sum({r.source_size: r.target for r in found}.values()), 1.5 * total)
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_passages_stay_in_their_first_document(docs):
    texts = {r[0]: WORDS.findall(r[1] or "") for r in rows() if r[0] is not None}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - 49):
            first.setdefault(tuple(texts[i][at:at + 50]), i)
    for r in substring_dedup.without_repeats(docs).where("doc_id is not null").collect():
        words = texts[r.doc_id]
        gone = {j for at in range(len(words) - 49) if first[tuple(words[at:at + 50])] < r.doc_id for j in range(at, at + 50)}
        kept = " ".join(word for j, word in enumerate(words) if j not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_shared_openings_are_found_in_any_batch(spark):
    openings = [" ".join(f"o{i}n{j}" for j in range(50)) for i in range(40)]
    made = [(i, text) for i, text in enumerate(openings)] + [(i + 100, f"before {text}") for i, text in enumerate(openings)]
    alone = spark.createDataFrame(spark.sparkContext.parallelize(made, len(made)), "doc_id long, text string")  # each text in a task of its own
    found = {r.doc_id: r.n_removed for r in substring_dedup.without_repeats(alone).collect()}
    assert found == {i: 50 * (i >= 100) for i, _ in made}


def test_segmentations_are_distinct_restored_and_unbiased(docs):
    found = segmentation.segmentations(docs.where("doc_id is not null").distinct()).collect()
    assert all(r.restored for r in found)
    per_doc = collections.Counter(r.doc_id for r in found)
    assert len({(r.doc_id, tuple(r.ids)) for r in found}) == len(found) and max(per_doc.values()) == 2
    vocabulary = segmentation.pieces(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))
    draws = segmentation.sampled(["the ore"] * 3000, [int(k) for k in np.random.default_rng(5).integers(1, 1 << 62, 3000)], vocabulary, 3)
    # each sampled path weighed by its chance to be sampled: the estimate of the total probability
    assert abs(np.mean([sum(math.exp(log_p - log_in) for _, log_p, log_in in draw) for draw in draws]) - 1) < 0.02


def test_repeated_words_and_lines(spark):
    eight = "a b c d e f g h"
    texts = [eight + " x " + eight, "q " * 20, "one line\none line\n \n \nother", "a|b ##", None]
    found = {r.doc_id: r for r in quality.judged(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].n_repeat_words for i in range(5)] == [16, 20, 0, 0, 0]
    assert found[2].n_dup_lines == 1 and found[3].n_symbols == 3 and found[4].n_words == 0 and not found[4].kept


def test_recurring_lines_stay_once(spark):
    made = [(i, f"own {c * 4} {c * 5} {c * 6}\nPosted on 2024-03-{i + 10} by staff") for i, c in enumerate("abcdefghijklmno")]
    found = line_dedup.without_recurring_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found if "Posted" in r.text) == [0] and all("own" in r.text for r in found)


def test_short_lines_that_only_begin_alike_stay(spark):
    made = [(i, f"This is the {c * 4}\nThis is the {c * 5} {c * 6}") for i, c in enumerate("abcdefghijklmno")]
    found = line_dedup.without_recurring_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == made


def test_recurring_lines_of_several_kinds_share_a_leaf(spark):
    # made-up notices; the names of the rarer kind are frequent in the other one
    names = [c * 5 for c in "abcdefghijkl"]
    made = [(i, f"Please note that {name} has joined our team today") for i, name in enumerate(names)]
    made += [(100 + i, "\n".join(f"Please note that {name} will be away in {c * 6}" for c in "mnopqrstuvwxyz")) for i, name in enumerate(names)]
    made += [(200, "\n".join(["Please note that nothing here was ever said before"] * 1000))]
    found = line_dedup.without_recurring_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in found if r.text.strip()) == [0, 100, 200]


def test_exact_groups_with_tables_that_overflow(docs):
    groups = collections.defaultdict(list)
    for r in rows():
        groups[r[1] or ""].append(r[0])
    for limit in (1, 1 << 20):
        found = exact_dedup.exact_groups(docs, limit).collect()
        assert len(found) == len(rows())
        by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
        for r in found:
            ids = by_digest[r.text_sha256]
            assert (r.keep_id, r.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))


def test_edits_keep_token_counts_exact(spark):
    made = [(1, LONG), (2, "short"), (3, None)]
    edits = "array(struct(5L as start, 900L as end, ' new  words\n' as text), struct(0L as start, 0L as end, 'x' as text))"
    found = token_counts.with_edits(token_counts.counted(spark.createDataFrame(made, "doc_id long, text string")).selectExpr("*", f"{edits} edits"))
    encoding = token_counts.encoder(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    for r in found.collect():
        assert r.tree.tokens[1] == len(encoding.encode_ordinary(r.text)) and r.tree.chars[1] == len(r.text)
        assert r.doc_id != 1 or r.n_encoded < len(LONG) / 4


def test_terms_near_an_address_disclose_it(spark):
    # made-up person and address
    made = [(i, f"{'abcdefgh'[i] * 5} said {'stuvwxyz'[i] * 6} to Quintavalle at q@x.org today") for i in range(8)]
    made += [(9, "only Quintavalle here")] + [(i, "plain words said to others today") for i in range(10, 900)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    found = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    assert [s.value for s in found[9].spans] == ["Quintavalle"] and not found[9].base
    assert [s.value for s in found[3].spans] == ["Quintavalle", "q@x.org"] and not found[20].spans
    text = docs.join(pii.personal_data(docs), "doc_id").where("doc_id = 9").select(pii.redacted(pii.F.col("text"), pii.F.col("spans"))).first()[0]
    assert text == "only [TERM] here"


def test_terms_far_from_an_address_disclose_it(spark):
    # made-up person and address; the passage is a made-up copy that holds both another name and another address
    made = [(i, f"Quintavalle {' '.join(c * (5 + j) for j in range(12 + i))} write to q@x.org") for i, c in enumerate("abcdefgh")]
    passage = f"Ferrowick {' '.join('z' * (5 + j) for j in range(15))} write to f@x.org"
    made += [(i, f"{'own' * i} text {passage}") for i in range(10, 18)] + [(20, "only Quintavalle and Ferrowick here")]
    docs = spark.createDataFrame(made + [(i, "plain words write others today") for i in range(30, 1500)], "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.spans] for r in pii.personal_data(docs).collect()}
    assert found[20] == ["Quintavalle"] and found[3] == ["Quintavalle", "q@x.org"] and found[12] == ["f@x.org"] and not found[40]


def test_a_frequent_address_is_disclosed_by_its_owner_only(spark):
    # made-up person and address, in a third of the documents
    made = [(i, f"So {'abcdefgh'[i % 8] * (4 + i // 8)} wrote with Quintavalle at q@x.org today {'stuvw'[i % 5] * (4 + i // 15)} too") for i in range(100)]
    made += [(i, f"others wrote today with plain words {i}") for i in range(100, 299)] + [(299, "only Quintavalle wrote today")]
    found = pii.personal_data(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {s.value for r in found for s in r.spans} == {"Quintavalle", "q@x.org"}
    assert [s.value for r in found if r.doc_id == 299 for s in r.spans] == ["Quintavalle"]


def test_shards_are_level_and_stable(spark):
    docs = spark.range(20_000).selectExpr("id doc_id", "'t' text")
    before, after = ({r.doc_id: r for r in sharding.sharded(docs, n).collect()} for n in (24, 25))
    for found in (before, after):
        slots = collections.defaultdict(list)
        for r in found.values():
            slots[r.shard].append(r.slot)
        sizes = [len(own) for own in slots.values()]
        assert max(sizes) - min(sizes) <= 1 and all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sum(before[i].shard != after[i].shard for i in before) < 0.3 * len(before)


def test_near_duplicates_match_all_pairs(docs):
    def brute(text):
        words = WORDS.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {r[0]: brute(r[1]) for r in rows() if r[0] is not None}
    label = {i: i for i in prints}
    for _ in prints:
        label = {i: min(label[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    for r in simhash.near_duplicates(docs).where("doc_id is not null").collect():
        assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.doc_id], label[r.doc_id])
    assert simhash.distinct_documents(docs).count() == len(set(label.values())) + 1


def test_trie_links_join_every_near_pair():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([centre ^ (np.uint64(1) << rng.integers(0, 60, 40, dtype=np.uint64)) for _ in range(20)]))
    a, b = simhash.near_links(prints, 0, 63, 2)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    parts = simhash._forest(*np.nonzero(near), len(prints))
    assert (a == parts[0]).all() and (b == parts[1]).all()


def test_rows_of_numbers_stay_unless_they_recur_unchanged(spark):
    made = [(i, f"{i + 10} {i * 7} {i * i + 3}\nrow {i} {i + 1} {i + 2}\n1 2 3") for i in range(12)]  # made-up tables
    found = line_dedup.without_recurring_lines(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(i, text if i == 0 else text.removesuffix("\n1 2 3")) for i, text in made]


def test_passages_beside_runs_of_equal_words_are_found(spark):
    rng = np.random.default_rng(4)
    own = iter(range(1_000_000))
    made = []
    for i in range(120):
        passage = " ".join(f"p{i % 12}x{j}" for j in range(rng.integers(20, 60)))
        edges = [" ".join(str(rng.choice(["-", "a b", "=="])) for _ in range(1)) for _ in range(2)]
        runs = [" ".join([edge] * int(rng.integers(3, 30))) for edge in edges]
        made.append((i, " ".join([*(f"o{next(own)}" for _ in range(3)), runs[0], passage, runs[1], *(f"o{next(own)}" for _ in range(3))])))
    first, expected = {}, {}
    for i, text in made:
        words = text.split()
        windows = [tuple(words[at:at + 50]) for at in range(len(words) - 49)]
        expected[i] = len({j for at, window in enumerate(windows) if first.setdefault(window, i) < i for j in range(at, at + 50)})
    found = substring_dedup.without_repeats(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found} == expected and sum(expected.values()) > 1000


def test_stop_words_are_asked_for_in_their_languages_only(spark):
    # made-up sentences of invented words, in no language with a list of stop words
    text = " ".join(f"слово{c}" for c in "абвгдежзиклмнопрстуфхцч")
    made = [(1, text, "ru"), (2, text, "en"), (3, text, None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality.judged(docs).collect()} == {1: True, 2: False, 3: True}
    assert sorted(r.doc_id for r in quality.good_documents(docs).collect()) == [1, 3]


def test_quality_counts_match_plain_counting(spark):
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(list("ab#|<é😀 \n\n\t\x1c"), rng.integers(0, 400), p=[.2, .15, .03, .03, .03, .03, .03, .3, .08, .08, .02, .02])) for _ in range(80)]
    for r in quality.judged(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        text = texts[r.doc_id]
        words, lines = WORDS.findall(text), [line for line in text.split("\n") if WORDS.search(line)]
        runs = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_mix_follows_weights_and_limits(spark):
    sizes = {"a": 4000, "b": 4000, "c": 300, None: 1700}  # c is too small for its share
    made = [(i, " ".join(["w"] * 10), source) for i, source in enumerate(source for source, size in sizes.items() for _ in range(size // 10))]
    found = mixing.mixed_amounts(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    by_source = collections.defaultdict(list)
    for r in found:
        by_source[made[r.doc_id][2]].append(r)
    # 15,000 words by weights 3, 1, 2 and 3, none above twice its source
    targets, left, open_sources = {}, 15_000.0, dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    while open_sources:
        share = left / sum(open_sources.values())
        full = [source for source, weight in open_sources.items() if share * weight > 2 * sizes[source]]
        for source in full or list(open_sources):
            targets[source] = 2 * sizes[source] if full else share * open_sources[source]
            left -= targets[source]
            del open_sources[source]
    for source, rows_of in by_source.items():
        assert math.isclose(rows_of[0].target, targets[source]) and {r.source_size for r in rows_of} == {sizes[source]}
        assert abs(sum(r.taken for r in rows_of) - targets[source]) <= 40 and max(r.taken for r in rows_of) <= 20


def test_patterns_match_plain_search(spark):
    # made-up addresses and numbers; two card numbers pass the checksum
    texts = ["mail a.b@c-d.org, or x@y and 10.0.0.256 but 10.0.0.25 here", "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +49 (0)30 1234567 now",
             "1.2.3.4.5 5500 0000 0000 0004", "é😀 q@r.de", None, ""]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(part) <= 255 for part in value.split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]

    for r in pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        expected = sorted((m.start(), k, m.end()) for k, (kind, pattern) in enumerate(patterns.items())
                          for m in re.finditer(pattern, texts[r.doc_id] or "") if valid(kind, m.group()))
        assert [(s.start, s.kind, s.end) for s in r.base] == expected


def test_many_matches_in_one_text_are_placed_in_order(spark):
    text = " ".join(f"é{'x' * (i % 7)} u{i}@x.org" for i in range(1500))  # made-up addresses
    found = pii.base_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end) for s in found.base] == [m.span() for m in re.finditer(r"u[0-9]+@x\.org", text)]
    words = [m.start() for m in re.finditer(r"[^\W\d_]{4,}", text)]
    assert [near.place for near in found.near] == [sum(at < s.start for at in words) for s in found.base]


def test_large_subtrees_are_dealt_out_again(spark):
    rng = np.random.default_rng(8)
    hot = np.uint64(0x1234 << 48) ^ (rng.integers(0, 1 << 12, 150, dtype=np.uint64) << np.uint64(40))  # a common prefix
    prints = np.unique(np.concatenate([hot, rng.integers(0, 1 << 63, 50, dtype=np.uint64)]))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = simhash.linked_prints(table, subtree_size=16).collect()
    at = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    found = simhash._forest(np.array([at[r.a] for r in links]), np.array([at[r.b] for r in links]), len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    expected = simhash._forest(*np.nonzero(near), len(prints))
    assert all((a == b).all() for a, b in zip(found, expected))


def test_exact_groups_finish_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(exact_dedup, "staged", lambda df, purpose, write=exact_dedup.staged: rounds.append(purpose) or write(df, purpose))
    docs = spark.range(400).selectExpr("id doc_id", "concat('text ', id) text").repartition(2)
    assert exact_dedup.exact_groups(docs, 4000).count() == 400 and len(rounds) <= 3

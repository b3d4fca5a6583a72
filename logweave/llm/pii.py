"""Removal of personal data and of the terms that give it away.

Patterns find addresses and numbers. The corpus then tells which terms reveal them:
a term that is seen with a protected value in several different surroundings, and
seldom in documents without it, discloses the value even where the value itself is
removed. The measure is the information that a document's containing the term gives
about its containing the value. Terms beyond the threshold are removed as well.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import documents, staged

NEAR_CHARS = 60
LEAST_CONTEXTS = 3
LEAST_SHARE = 0.5
LEAST_BITS = 6.0
LEAST_PART = 0.9
TERM = r"\p{L}{4,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3)
                    & (F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.lit(0)) <= 255))


def _is_card(value: Column) -> Column:
    """14 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), F.lit(0))
    weighed = F.transform(digits, lambda digit, i: F.when(i % 2 == 0, digit.cast("int")).otherwise(
        digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)))
    return F.when(F.length(_digits(value)).between(14, 19), F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0).otherwise(False)


class Kind(NamedTuple):
    """``pattern`` proposes spans and ``valid`` drops some. Repeats never backtrack, so long texts take linear time."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda value: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address),
    Kind("card", r"[0-9]++(?:[\x20-][0-9]++)*+", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(10, 15)),
)
NAMES = (*(kind.name for kind in KINDS), "term")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _sums_before(numbers: Column) -> Column:
    """For each of ``numbers``, the sum of those before it. The array is cut into blocks of about as many numbers as there are blocks."""
    def summed(part: Column, start: Column) -> Column:
        none = F.struct(start.alias("sum"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(part, none, lambda seen, number: F.struct(
            (seen["sum"] + number).alias("sum"), F.concat(seen["before"], F.array(seen["sum"])).alias("before")), lambda seen: seen["before"])

    length = F.greatest(F.ceil(F.sqrt(F.size(numbers))).cast("int"), F.lit(1))
    blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), length), lambda start: F.slice(numbers, start, length))
    totals = lambda parts: F.transform(parts, lambda part: F.aggregate(part, F.lit(0), lambda total, number: total + number))
    return _let(blocks, lambda parts: F.flatten(F.zip_with(parts, summed(totals(parts), F.lit(0)), summed)))


def spans(text: Column, pattern: Column, kind: int, valid: Callable[[Column], Column]) -> Column:
    """Matches of ``pattern`` as ``start, kind, end, value``, in code points, ``end`` exclusive."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        steps = F.zip_with(gaps, found, lambda gap, value: F.struct(F.length(gap).alias("gap"), F.length(value).alias("length"), value.alias("value")))

        def at(step: Column, before: Column) -> Column:
            start = before + step["gap"]
            return F.struct(start.alias("start"), F.lit(kind).alias("kind"), (start + step["length"]).alias("end"), step["value"].alias("value"))

        every = _let(steps, lambda steps: F.zip_with(
            steps, _let(F.transform(steps, lambda step: step["gap"] + step["length"]), _sums_before), at))
        return F.filter(every, lambda span: valid(span["value"]))

    return _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def described(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, NAMES))
    return F.array_join(F.transform(found, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"], span["end"])), ",")


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM), F.lit(0))


def _nearby_terms(text: Column, found: Column) -> Column:
    """For each span: its value, the number of terms before it, and those within some characters, words cut at the edge left out."""
    def near(span: Column) -> Column:
        before = F.substr(text, F.greatest(span["start"] - (NEAR_CHARS - 1), F.lit(1)), F.least(span["start"], F.lit(NEAR_CHARS)))
        after = F.substr(text, span["end"] + 1, F.lit(NEAR_CHARS))
        whole = F.concat_ws(" ", F.regexp_replace(before, r"^\S+", ""), F.regexp_replace(after, r"\S+$", ""))
        return F.struct(span["value"].alias("value"), F.array_distinct(_terms(whole)).alias("terms"))

    # the terms from each span's start to the next one's, and those before the first
    until = F.transform(found, lambda span, i: F.size(_terms(F.substr(
        text, span["start"] + 1, F.coalesce(F.get(found, i + 1)["start"], span["start"]) - span["start"]))))
    ahead = F.size(_terms(F.substr(text, F.lit(1), F.get(found, F.lit(0))["start"])))
    places = _let(ahead, lambda ahead: F.transform(_let(until, _sums_before), lambda before: ahead + before))
    return F.zip_with(F.transform(found, near), places, lambda span, place: F.struct(
        span["value"].alias("value"), place.alias("place"), span["terms"].alias("terms")))


def base_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, base, near, terms`` for every row: pattern spans in order, the terms around them, and all terms of texts with spans."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"))
    for number, kind in enumerate(KINDS):
        rows = rows.withColumn(kind.name, spans(F.col("text"), F.lit(kind.pattern), number, kind.valid))
    return (rows.withColumn("base", F.array_sort(F.concat(*[kind.name for kind in KINDS])))
            .select("doc_id", "text_hash", "base", F.when(F.size("base") > 0, _nearby_terms(F.col("text"), F.col("base"))).alias("near"),
                    F.when(F.size("base") > 0, _terms(F.col("text"))).alias("terms")))


def revealing_terms(docs: DataFrame, base: DataFrame, least_contexts: int = LEAST_CONTEXTS, least_share: float = LEAST_SHARE,
                    least_bits: float = LEAST_BITS, least_part: float = LEAST_PART) -> DataFrame:
    """Terms that disclose a protected value, by document: ``doc_id, text_hash, terms``.

    A term is a candidate once it stood near a value in ``least_contexts`` different
    surroundings, or at as many different distances from it anywhere in the documents;
    copies of one passage are one surrounding and one distance. It discloses the value if
    at least ``least_share`` of the documents with the term hold the value, and if this
    is ``least_bits`` bits more than the value's share of all documents. A frequent value
    allows fewer bits: there ``least_part`` of the most it allows is enough, if the term has
    so many more surroundings that together they tell as much as for a rare value.
    """
    found = base.where(F.size("base") > 0).withColumn("doc", F.xxhash64("doc_id", "text_hash"))
    spans_near = found.select("doc", F.explode("near").alias("near"))
    seen = spans_near.select(F.xxhash64("near.terms").alias("context"), "near.value", F.explode("near.terms").alias("term"))
    surroundings = staged(seen.groupBy("value", "term", "context").agg(F.count("*").alias("n")).groupBy("value", "term").agg(F.count("*").alias("n_near"))
                          .where(F.col("n_near") >= least_contexts), "surroundings")
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    with_term = staged(words.groupBy("term").agg(F.count("*").alias("n_term")), "term-documents")
    values = staged(spans_near.groupBy("doc", "near.value").agg(F.min("near.place").alias("place")), "document-values")
    with_value = staged(values.groupBy("value").agg(F.count("*").alias("n_value")), "value-documents")
    terms = found.select("doc", F.posexplode("terms").alias("at", "term")).groupBy("doc", "term").agg(F.min("at").alias("at"))
    # only a term and a value that are both in enough documents can stand at enough distances. All others need
    # enough surroundings, so a long list of rare values isn't paired with every term of its document
    frequent = [F.col("n_value") >= least_contexts, F.col("n_term") >= least_contexts]
    valued = values.join(with_value, "value")
    pairs = (terms.join(with_term.where(frequent[1]), "term").join(valued.where(frequent[0]), "doc")
             .unionByName(valued.join(surroundings.join(with_term, "term").select("value", "term", "n_term"), "value")
                          .where(~(frequent[0] & frequent[1])).join(terms, ["doc", "term"]))
             .where(F.col("n_term") * least_share <= F.col("n_value")))  # a term in more documents can't reach the share
    both = (pairs.groupBy("value", "term", "n_value", "n_term", (F.col("at") - F.col("place")).alias("distance")).agg(F.count("*").alias("n"))
            .groupBy("value", "term", "n_value", "n_term").agg(F.sum("n").alias("n_both"), F.count("*").alias("n_distances")))
    own = F.array_contains(_terms(F.col("value")), F.col("term"))  # stands wherever the value does
    contexts = F.greatest(F.coalesce("n_near", F.lit(0)), F.when(own, 0).otherwise(F.col("n_distances")))
    share = F.col("n_both") / F.col("n_term")
    most = F.log2(base.agg(F.count("*")).scalar() / F.col("n_value"))
    bits = most + F.log2(share)
    enough = (bits >= F.least(F.lit(least_bits), least_part * most)) & (contexts * bits >= least_contexts * least_bits)
    telling = (both.join(surroundings, ["value", "term"], "left")
               .where((contexts >= least_contexts) & (share >= least_share) & enough).select("term").distinct())
    return words.join(staged(telling, "telling-terms"), "term").groupBy("doc_id", "text_hash").agg(F.collect_set("term").alias("terms"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, base, spans`` for every row of ``docs``.

    ``base`` has the pattern matches, ``spans`` also the revealing terms, by start. A null
    text counts as empty. Repeated rows are treated alike and count as one document.
    """
    base = staged(base_spans(docs), "personal-data")
    terms = staged(revealing_terms(docs, base), "revealing-terms").select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "terms")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(
        terms, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))  # terms are letters only
    found = (rows.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"),
                         spans(F.col("text"), pattern, len(KINDS), lambda value: F.lit(True)).alias("added")).dropDuplicates(["of", "hash"]))
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")), "left")
    every = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return joined.select("doc_id", "text_hash", "base", every.alias("spans"))


def redacted(text: Column, found: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    names = F.array(*[F.lit(f"[{name.upper()}]") for name in NAMES])
    return F.aggregate(
        found, F.struct(F.lit(0).alias("end"), F.lit("").alias("text")),
        lambda seen, span: F.when(span["start"] < seen["end"], seen).otherwise(F.struct(span["end"].alias("end"), F.concat(
            seen["text"], F.substr(text, seen["end"] + 1, span["start"] - seen["end"]), F.get(names, span["kind"])).alias("text"))),
        lambda seen: F.concat(seen["text"], F.substr(text, seen["end"] + 1)))


def _count_of(number: int) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == number)).cast("long")


def corpus_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data and revealing terms of every document, as counts and places."""
    return personal_data(documents(spark, root)).select(
        "doc_id", *[_count_of(number).alias(f"n_{kind.name}") for number, kind in enumerate(KINDS)],
        F.sha2(described(F.col("base")), 256).alias("base_sha256"), described(F.col("spans")).alias("spans"))

"""Quality rules: a table of thresholds over text ratios, compiled into one projection.

The projection reads a text once, derives counts from it with Spark's own functions
and compares their ratios with the thresholds. There is no shuffle and no user
function, so rules can be added to the table without touching the code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import WORD, documents

SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 8
# frequent function words of the languages below: English, French, German and Spanish
STOP_WORDS = ("a and are as at be by de del den der des die du el en est et for für from in is it la las le les los mit of on para "
              "por pour que qui se that the this to un una und une von was with y zu").split()

STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")


class Rule(NamedTuple):
    """A text passes if ``count / per`` lies between the bounds, or if the rule is for other languages only."""

    name: str
    count: str
    per: str
    least: float
    most: float
    languages: tuple[str, ...] | None = None  # None: all


RULES = (
    Rule("word length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.2),
    Rule("stop words", "n_stop_words", "n_words", 0.02, 0.8, STOP_WORD_LANGUAGES),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.0, 0.4),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _longer_runs(runs: Column, step: int) -> Column:
    """Join the hash at each place with the one ``step`` places on."""
    return _let(runs, lambda runs: F.zip_with(
        F.slice(runs, 1, F.greatest(F.size(runs) - step, F.lit(0))), F.slice(runs, step + 1, F.size(runs)),
        lambda first, second: F.xxhash64(first, second)))


def _run_hashes(words: Column, window: int) -> Column:
    """A hash of the ``window`` words from each place on, from runs that double in length."""
    hashes, length = F.transform(words, lambda word: F.xxhash64(word)), 1
    while length < window:
        step = min(length, window - length)
        hashes, length = _longer_runs(hashes, step), length + step
    return hashes


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words of ``words`` covered by a run of ``window`` words that occurs twice or more there.

    Runs are compared by 64-bit hashes within one text.
    """
    runs = F.when(F.size(words) > window, _run_hashes(words, window))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        again = _let(placed, lambda runs: F.filter(runs, lambda run, i: (
            (F.get(runs, i - 1)["run"] == run["run"]) | F.coalesce(F.get(runs, i + 1)["run"] == run["run"], F.lit(False)))))
        return F.aggregate(
            F.array_sort(F.transform(again, lambda run: run["at"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda seen, at: F.struct((seen["n"] + window - F.greatest(F.lit(0), seen["end"] - at)).alias("n"), (at + window).alias("end")),
            lambda seen: seen["n"])

    return F.coalesce(_let(runs, lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs))), F.lit(0))


def text_counts(text: Column) -> Column:
    """The counts that rules are written in, as one struct; a null text counts as empty."""
    def counts(text: Column, words: Column, lines: Column) -> Column:
        return F.struct(*[count.cast("long").alias(name) for name, count in {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        }.items()])

    return _let(F.coalesce(text, F.lit("")), lambda text: _let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: _let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)), lambda lines: counts(text, words, lines))))


def base_failed(counts: Column, least_words: int = 20, most_repeated: float = 0.3) -> Column:
    """Too few words, or too large a share of them in repeated runs."""
    return (counts["n_words"] < least_words) | (counts["n_repeat_words"] > most_repeated * counts["n_words"])


def passes(counts: Column, lang: Column, rules: Sequence[Rule] = RULES) -> Column:
    """True if the text passes the base check and every rule for its language; a null language has the rules for all."""
    verdict = ~base_failed(counts)
    for rule in rules:
        ratio = F.try_divide(counts[rule.count], counts[rule.per])
        other = F.lit(False) if rule.languages is None else ~F.coalesce(lang.isin(*rule.languages), F.lit(False))
        verdict = verdict & (other | F.coalesce(ratio.between(rule.least, rule.most), F.lit(False)))
    return verdict


def _language(docs: DataFrame) -> Column:
    return F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    A null or empty text has no words and fails. Repeated rows are judged alike. ``docs`` may
    do without ``lang``.
    """
    counts = F.col("counts")
    return (docs.select("doc_id", _language(docs).alias("lang"), text_counts(F.col("text")).alias("counts"))
            .select("doc_id", "counts.*", base_failed(counts).alias("base_failed"), passes(counts, F.col("lang"), rules).alias("kept")))


def good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    Null and empty texts don't pass. Repeated rows all stay or all go; an empty table gives an empty one.
    """
    return (docs.select(F.struct("*").alias("doc"), _language(docs).alias("lang"), text_counts(F.col("text")).alias("counts"))
            .where(passes(F.col("counts"), F.col("lang"), rules)).select("doc.*"))


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    return judged(documents(spark, root)).drop("n_lines")

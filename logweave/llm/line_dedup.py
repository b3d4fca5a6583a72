"""Removal of recurring lines by a fixed-depth tree of line templates.

Lines descend the tree by their number of words and their leading words, where words
with digits count as variable. Lines made mostly of such words, like rows of numbers,
are compared unchanged. The lines that meet in a leaf are sorted into templates
by their other words, each distinct line counting once. The main template has the words
that most lines have at a place, and a wildcard elsewhere; a line belongs to it if enough
of its fixed words match. The other lines share a template if their most frequent words are the same.
Once the lines of recurring templates are found, the rest of their leaf is sorted anew.
Lines of templates that recur in many documents are dropped everywhere but in the
first document that holds the template, so no line vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import WORD, documents, staged

DEPTH = 3
LEAST_DOCS = 10
SIMILARITY = 0.6
MOST_VARIABLE = 0.5
VARIABLE = "<*>"


def _words(line: Column) -> Column:
    return F.transform(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)),
                       lambda word: F.when(word.rlike("[0-9]"), VARIABLE).otherwise(word))


def _mostly_variable(line: Column, n_words: Column) -> Column:
    with_digits = F.regexp_count(line, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"))
    numbers = F.regexp_count(line, F.lit("[0-9]++"))  # never fewer than the words with digits, and quicker to count
    return (numbers > MOST_VARIABLE * n_words) & (with_digits > MOST_VARIABLE * n_words)


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """Every line that has words: ``doc_id, text_hash, at, line, leaf``; lines made mostly of variable words share a leaf only if equal."""
    leading = f"{WORD}(?:[\\x20\\x09-\\x0D]+{WORD}){{0,{depth - 1}}}"
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .withColumn("n_words", F.regexp_count("line", F.lit(WORD))).where("n_words > 0")
            .select("doc_id", "text_hash", "at", "line",
                    F.when(_mostly_variable(F.col("line"), F.col("n_words")), F.xxhash64(F.regexp_extract_all("line", F.lit(WORD), F.lit(0))))
                    .otherwise(F.xxhash64("n_words", _words(F.regexp_extract("line", leading, 0)))).alias("leaf")))


def _in_many_documents(lines: DataFrame, key: str, least_docs: int) -> DataFrame:
    """Values of ``key`` found in enough documents, with the first of these."""
    once = lines.groupBy(key, "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    return (once.groupBy(key).agg(F.count("*").alias("n_docs"), first.alias("first")).where(F.col("n_docs") >= least_docs)
            .select(key, "n_docs", F.struct("first.doc_id", "first.text_hash").alias("first")))


def _templates(lines: DataFrame, similarity: float) -> DataFrame:
    """``line, leaf, words, template`` for distinct lines, ``words`` being those after the leading ones."""
    words = lines.select("leaf", "line", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    counts = staged(words.groupBy("leaf", "place", "word").agg(F.count("*").alias("n")), "line-words")
    common = (counts.groupBy("leaf", "place").agg(F.max(F.struct("n", "word")).alias("top"), F.sum("n").alias("all"))
              .select("leaf", "place", F.when(F.col("top.n") * 2 > F.col("all"), F.col("top.word")).otherwise(VARIABLE).alias("word")))
    main = (common.groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("main"))
            .select("leaf", F.col("main.word").alias("main")))
    main = staged(main, "main-templates")  # so that the join may split a busy leaf
    fixed = F.filter("words", lambda word: word != VARIABLE)
    alike = F.size(F.filter(F.zip_with("words", "main", lambda word, common: (word == common) & (word != VARIABLE)), lambda same: same))
    of_main = F.when(alike >= similarity * F.size(fixed), F.xxhash64("leaf", "main"))
    judged = staged(lines.join(main, "leaf", "left").select("line", "leaf", "words", of_main.alias("template")), "judged-lines")
    # the other lines go by their most frequent words, as many as have to match
    others = judged.where("template is null").select("leaf", "line", F.size(fixed).alias("size"), F.posexplode("words").alias("place", "word"))
    others = others.where(F.col("word") != VARIABLE)
    ranked = (others.join(counts.where("n > 1"), ["leaf", "place", "word"]).groupBy("line", "leaf", "size")
              .agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "place", "word"))).alias("ranked")))
    needed = F.ceil(similarity * F.col("size")).cast("int")
    grouped = ranked.where(F.size("ranked") >= needed).select("line", F.xxhash64("leaf", F.slice("ranked", 1, needed)).alias("group"))
    return judged.join(grouped, "line", "left").select("line", "leaf", "words", F.coalesce("template", "group", "line").alias("template"))


def recurring_lines(docs: DataFrame, depth: int = DEPTH, least_docs: int = LEAST_DOCS, similarity: float = SIMILARITY) -> DataFrame:
    """Lines to drop: ``doc_id, text_hash, at`` with ``at`` an array of line numbers from 0."""
    leaves = staged(_in_many_documents(_lines(docs, depth).drop("line"), "leaf", least_docs).select("leaf"), "busy-leaves")
    words = F.filter(_words(F.col("line")), lambda word, i: i >= depth)
    lines = staged(_lines(docs, depth).join(leaves, "leaf").select("doc_id", "text_hash", "at", "leaf", words.alias("words"))
                   .withColumn("line", F.xxhash64("leaf", "words")), "busy-lines")
    left = staged(lines.select("line", "leaf", "words").dropDuplicates(["line"]), "distinct-lines")
    dropped = None
    while True:
        templates = staged(_templates(left, similarity), "templates")
        known = staged(lines.drop("leaf", "words").join(templates.select("line", "template"), "line"), "line-templates")
        recurring = staged(_in_many_documents(known, "template", least_docs), "recurring-templates")  # as above
        found = (known.join(recurring, "template").where(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")))
                 .select("doc_id", "text_hash", "at"))
        dropped = found if dropped is None else dropped.unionAll(found)
        # without the lines just found, others of their leaves may show a template
        settled = templates.join(recurring.select("template"), "template", "left_semi").select("leaf").distinct()
        left = staged(templates.join(recurring.select("template"), "template", "left_anti").join(settled, "leaf", "left_semi")
                      .select("line", "leaf", "words"), "distinct-lines")
        if left.isEmpty():
            return dropped.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("at"))


def without_recurring_lines(docs: DataFrame, depth: int = DEPTH, least_docs: int = LEAST_DOCS,
                            similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` with ``text`` cleaned; all columns and rows stay.

    A text may become empty; a null text stays null. Rows that repeat another row are
    cleaned alike and count as one document. An empty table gives an empty one.
    """
    drop = recurring_lines(docs, depth, least_docs, similarity).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "at")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))

    def without_dropped(lines: Column) -> Column:
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "at"), lambda i: F.get(lines, i)), "\n")

    kept = F.element_at(F.transform(F.array(F.split("doc.text", "\n")), without_dropped), 1)  # so that the text is split once
    text = F.when(F.col("at").isNull(), F.col("doc.text")).otherwise(kept)
    joined = rows.join(drop, F.col("row_id").eqNullSafe(F.col("of")) & (F.col("row_hash") == F.col("hash")), "left")
    return joined.select(*[(text if name == "text" else F.col("doc")[name]).alias(name) for name in docs.columns])


def corpus_without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after recurring lines are dropped."""
    return without_recurring_lines(documents(spark, root)).select("doc_id", "text")

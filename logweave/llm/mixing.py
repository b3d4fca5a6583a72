"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated for a
number of passes. A document's virtual finish time is the number of words its
source has sent up to and including it, divided by the source's weight. The
documents of all sources, sorted by virtual time, form the mix, which ends where
its total budget is used up. A source whose passes run out leaves its share to
the others, in proportion to their weights.

Running totals are taken in two steps, inside blocks and over the blocks' sums.
A source has about as many blocks as a block has rows, so neither step puts more
than the square root of a source's rows into one group, however large the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.common import WORD, documents, staged, unit_interval

SEED = 20240301


def n_words() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def shuffle_position(seed: int = SEED) -> Column:
    """A document's place in its source's shuffled order, in [0, 1); reruns agree."""
    return unit_interval(F.xxhash64(F.lit(seed), "doc_id", "text"))


def source_targets(queue: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                   passes: int = 2) -> DataFrame:
    """One row per source of ``queue (source, size)`` with its weight and target words.

    Sources in code-point order, null last, take the ``weights`` in turn. They
    divide ``share`` times all words by weight; a target stops at ``passes`` times
    the source's size, and what is left over goes to the other sources by weight.
    """
    totals = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    ranked = totals.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
    most = F.col("source_size") * passes
    everything = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    filling = W.orderBy(most / F.col("weight"), "source_no")
    earlier = filling.rowsBetween(W.unboundedPreceding, -1)
    full_before = F.coalesce(F.sum(most).over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    # if the sources before this one are full, the others are sent this many words per unit of weight;
    # the largest such level is the one at which the budget is used up
    return (ranked
            .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("all_rows", F.sum("source_rows").over(everything))
            .withColumn("level", (F.col("budget") - full_before) / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(most.cast("double"), F.col("weight") * F.col("level"))))


def _with_due_times(queue: DataFrame, targets: DataFrame, passes: int) -> DataFrame:
    """Queue entries ``(source_no, pass, position, size, due, slice)``, one per document and pass.

    ``due`` is the virtual time at which half of the document has been sent. The
    cut then falls within half a document of a source's target, not a whole one.
    """
    rows = (queue.where("size > 0").join(targets, queue["source"].eqNullSafe(targets["source"]))
            .select("source_no", "source_size", "weight", "level", "all_rows", "position", "size",
                    F.floor(F.col("position") * F.ceil(F.sqrt("source_rows"))).alias("block")))
    blocks = (rows.groupBy("source_no", "block").agg(F.sum("size").alias("block_size"))
              .select("source_no", "block", F.coalesce(F.sum("block_size").over(
                  W.partitionBy("source_no").orderBy("block").rowsBetween(W.unboundedPreceding, -1)),
                  F.lit(0)).alias("sent_before")))
    inside = F.sum("size").over(W.partitionBy("source_no", "block").orderBy("position", "size")
                                .rowsBetween(W.unboundedPreceding, 0))
    finish = F.col("sent_before") + F.col("sent_inside") + F.col("pass") * F.col("source_size")
    due = (finish - F.col("size") / 2) / F.col("weight")
    return (rows.withColumn("sent_inside", inside).join(blocks, ["source_no", "block"])
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
            .select("source_no", "pass", "position", "size", due.alias("due"),
                    F.floor(due / F.col("level") * F.ceil(F.sqrt("all_rows"))).alias("slice")))


def mixing_plan(queue: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                passes: int = 2) -> DataFrame:
    """One row per source: ``source, source_size, target`` and ``cuts``.

    ``cuts`` has, for each pass over the source that the mix takes at least partly,
    the last shuffle position taken: a document is in the mix as many times as
    there are cuts at or after its position.
    """
    targets = staged(source_targets(queue, weights, share, passes), "mix-targets")
    entries = staged(_with_due_times(queue, targets, passes), "mix-entries")
    budget = targets.agg(F.max("budget")).scalar()
    # global order by virtual time: slices of virtual time first, then inside the slice the budget ends in
    by_slice = W.orderBy("slice").rowsBetween(W.unboundedPreceding, 0)
    last_slice = (entries.groupBy("slice").agg(F.sum("size").alias("slice_size"))
                  .withColumn("sent", F.sum("slice_size").over(by_slice))
                  .where((F.col("sent") >= budget) & (F.col("sent") - F.col("slice_size") < budget))
                  .select("slice", (F.col("sent") - F.col("slice_size")).alias("sent_before")))
    in_order = W.partitionBy("slice").orderBy("due", "source_no", "size").rowsBetween(W.unboundedPreceding, 0)
    half_sent = F.col("sent_before") + F.sum("size").over(in_order) - F.col("size") / 2
    end = (entries.join(last_slice, "slice").withColumn("half_sent", half_sent)
           .agg(F.struct(F.max("slice").alias("slice"),
                         F.coalesce(F.max(F.when(F.col("half_sent") <= budget, F.col("due"))), F.lit(-1.0)).alias("due"))
                .alias("end"), F.count("*").alias("n"))
           .select(F.when(F.col("n") > 0, F.col("end"))))
    taken = entries.where(F.coalesce(F.struct("slice", "due") <= end.scalar(), F.lit(True)))
    cuts = (taken.groupBy("source_no", "pass").agg(F.max("position").alias("cut"))
            .groupBy("source_no").agg(F.collect_list("cut").alias("cuts")))  # at most one per pass
    return staged(targets.join(cuts, "source_no", "left").select(
        "source", "source_size", "target", F.coalesce("cuts", F.array().cast("array<double>")).alias("cuts")), "mix-plan")


def _queue(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", n_words().alias("size"), shuffle_position().alias("position"))


def _copies(position: Column) -> Column:
    return F.size(F.filter("cuts", lambda cut: position <= cut))


def mixed_amounts(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                  passes: int = 2) -> DataFrame:
    """How much of every document the mix takes: ``doc_id, size, source_size, target, taken``.

    ``size`` counts words (0 for a null text), ``target`` is the source's in words,
    ``taken`` counts the words that the mix takes, repeats included. Null is a source
    of its own; documents without words are never taken. Repeated rows are separate
    documents with a common place in the order. An empty table gives no rows.
    """
    queue = staged(_queue(docs), "mix-queue")
    plan = mixing_plan(queue, weights, share, passes)
    return (queue.join(plan, queue["source"].eqNullSafe(plan["source"]))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * _copies(F.col("position"))).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                    passes: int = 2) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as many times as the mix takes it.

    Texts aren't shuffled: a row is kept by its position against its source's cuts.
    """
    plan = mixing_plan(staged(_queue(docs), "mix-queue"), weights, share, passes)
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("of"), shuffle_position().alias("position"))
    return (rows.join(plan, rows["of"].eqNullSafe(plan["source"]))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), _copies(F.col("position")))))
            .select("doc.*"))


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixed_amounts(documents(spark, root))

"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Shards own the stretches of a hash ring that end in their virtual nodes, and a
document belongs to the shard that owns its place. Each shard has room for an
equal number of rows. The rows that a full shard can't hold continue clockwise to
the next nodes with room, so row counts differ by one at most, and when a shard is
added most documents stay where they are.

The ring has a fixed number of cells. Room and overflow are settled between cells,
in tables whose size depends on the ring alone; documents only need their rank
within their cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.common import documents, staged

RING_CELLS = 1 << 14
NODES_PER_SHARD = 64


def ring(spark: SparkSession, shards: int, cells: int = RING_CELLS, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """``cell, shard, is_node``: the owner of each cell is the next virtual node clockwise."""
    points = (spark.range(shards * nodes)
              .select((F.col("id") % shards).cast("int").alias("node_shard"),
                      F.pmod(F.xxhash64((F.col("id") % shards), F.floor(F.col("id") / shards)), F.lit(cells)).alias("cell"))
              .groupBy("cell").agg(F.min("node_shard").alias("node_shard")))
    onward = W.orderBy(F.col("cell").desc()).rowsBetween(W.unboundedPreceding, 0)
    whole = W.orderBy("cell").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    owner = F.coalesce(F.last("node_shard", ignorenulls=True).over(onward),
                       F.first("node_shard", ignorenulls=True).over(whole))
    return (spark.range(cells).withColumnRenamed("id", "cell").join(points, "cell", "left")
            .select("cell", owner.alias("shard"), F.col("node_shard").isNotNull().alias("is_node")))


def _before(column, window):
    return F.coalesce(F.sum(column).over(window.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))


def placement(spark: SparkSession, loads: DataFrame, shards: int, cells: int = RING_CELLS,
              nodes: int = NODES_PER_SHARD) -> DataFrame:
    """Where the rows of each cell go: ``cell, from_rank, to_rank, shard, first_slot``.

    ``loads (cell, load)`` counts rows. A cell's rows of rank ``from_rank`` to just
    below ``to_rank`` go to ``shard``, in the slots from ``first_slot`` on.
    """
    everywhere = W.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    clockwise = W.orderBy("cell")
    of_shard = W.partitionBy("shard")
    total = F.sum("load").over(everywhere)
    room = F.floor(total / shards) + (F.col("shard") < total % shards).cast("long")
    owned = (ring(spark, shards, cells, nodes).join(loads, "cell", "left").fillna(0, ["load"])
             .withColumn("room", room)
             .withColumn("own_before", _before("load", of_shard.orderBy("cell")))
             .withColumn("stays", F.greatest(F.lit(0), F.least("load", F.col("room") - F.col("own_before"))))
             .withColumn("over", F.col("load") - F.col("stays"))
             .withColumn("free", F.col("room") - F.sum("stays").over(of_shard))
             .withColumn("nth_node", F.sum(F.col("is_node").cast("int")).over(of_shard.orderBy("cell")))
             .withColumn("n_nodes", F.sum(F.col("is_node").cast("int")).over(of_shard)))
    # a shard's free room is divided over its nodes
    through = F.floor(F.col("free") * F.col("nth_node") / F.col("n_nodes"))
    earlier = F.floor(F.col("free") * (F.col("nth_node") - 1) / F.col("n_nodes"))
    owned = (owned.withColumn("spare", F.when(F.col("is_node"), through - earlier).otherwise(0))
             .withColumn("spare_slot", F.col("room") - F.col("free") + earlier)
             # the walk starts where no row is on its way: after the lowest balance of overflow and room
             .withColumn("balance", F.sum(F.col("over") - F.col("spare")).over(clockwise))
             .withColumn("start", F.min(F.struct("balance", "cell")).over(everywhere)["cell"])
             .withColumn("turn", F.pmod(F.col("cell") - F.col("start") - 1, F.lit(cells))))
    walk = W.orderBy("turn")
    owned = staged(owned.withColumn("over_before", _before("over", walk)).withColumn("spare_before", _before("spare", walk)),
                   "ring")
    stay = owned.where("stays > 0").select("cell", F.lit(0).cast("long").alias("from_rank"), F.col("stays").alias("to_rank"),
                                           "shard", F.col("own_before").alias("first_slot"))
    # overflowing rows and free places, both numbered clockwise, meet in stretches that start where either changes
    leaving = owned.where("over > 0").select(F.col("over_before").alias("nth"), F.struct("cell", "stays", "over_before").alias("leave"))
    places = owned.where("spare > 0").select(F.col("spare_before").alias("nth"), F.struct("shard", "spare_slot", "spare_before").alias("place"))
    so_far = W.orderBy("nth").rowsBetween(W.unboundedPreceding, 0)
    moved = F.sum("over").alias("all_over")
    stretches = (leaving.unionByName(places, allowMissingColumns=True)
                 .groupBy("nth").agg(F.max("leave").alias("leave"), F.max("place").alias("place"))
                 .select("nth", F.last("leave", True).over(so_far).alias("leave"), F.last("place", True).over(so_far).alias("place"),
                         F.lead("nth").over(W.orderBy("nth")).alias("until"))
                 .withColumn("until", F.coalesce("until", owned.agg(moved).scalar())))
    rank = F.col("leave.stays") + F.col("nth") - F.col("leave.over_before")
    move = stretches.select(F.col("leave.cell").alias("cell"), rank.alias("from_rank"),
                            (rank + F.col("until") - F.col("nth")).alias("to_rank"), F.col("place.shard").alias("shard"),
                            (F.col("place.spare_slot") + F.col("nth") - F.col("place.spare_before")).alias("first_slot"))
    return stay.unionByName(move)


def sharded(docs: DataFrame, shards: int = 24, cells: int = RING_CELLS, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's length in UTF-8 bytes plus 8; a null text counts as
    empty. Slots number a shard's rows from 0 without gaps. A row without ``doc_id``
    is placed by its text. Repeated rows share a cell and have slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.xxhash64(F.coalesce("doc_id", F.xxhash64("text")))
    rows = staged(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), place.alias("place"),
                              F.pmod(place, F.lit(cells)).alias("cell")), "shard-rows")
    plan = placement(docs.sparkSession, rows.groupBy("cell").agg(F.count("*").alias("load")), shards, cells, nodes)
    ranked = rows.withColumn("rank", F.row_number().over(
        W.partitionBy("cell").orderBy("place", "doc_id", "text_crc32", "size")).cast("long") - 1)
    # the plan has at most two rows per cell and one per node, whatever the number of documents
    joined = ranked.join(F.broadcast(staged(plan, "shard-plan").withColumnRenamed("cell", "of")),
                         (F.col("cell") == F.col("of")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
    return joined.select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard of 24 and its slot there; row counts differ by one at most."""
    return sharded(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Mixes documents of several sources to target weights, by a low-discrepancy
schedule, in DataFrame operations.

The mix is a row of slots of equal token counts. Slot i has the van
der Corput point of i, which a source owns if it falls into the source's share
of the unit interval: at any point of the mix, all sources are close to their
shares. The n-th slot of a source takes the n-th block of its documents, which
stand in shuffled (hash) order and are cut into blocks of the same token count;
after the last block it begins again. A source has as many slots as its target
fills; what it then lacks comes from the documents that follow, so that sources
smaller than a slot meet their targets too.

Ranks and running sums are taken in two steps, within small cells and over the
cells, so that no source has to be sorted in one task."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most slots of a mix, as a power of two. At any point of the mix, shares are
#: met to a few slots.
SLOT_BITS = 17
#: Cells of the unit interval, of a source's documents and of the schedule.
CELLS = 1024


@dataclass
class Mix:
    """``targets``: a row per source. ``schedule``: a row per slot with its
    source and block. ``documents``: every document with its tokens taken, in
    slots and after them."""

    targets: DataFrame
    schedule: DataFrame
    documents: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``sizes (source, source_size)`` with ``target``.

    Sources by name, null last, get the weights in turn, and share the sum of
    all sizes. No target exceeds ``most`` times its source's size; what is cut
    goes to the others by weight. Sources reach that limit in the order of
    size per weight, so one pass over the sources finds those that do."""
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))
    weighted = weighted.withColumn("limit", F.col("source_size") * F.lit(most))
    level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = weighted.withColumns(
        {
            "left": F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
            "open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
            "place": F.row_number().over(level),
        }
    )
    left = left.withColumn("share", F.col("left") / F.col("open"))
    # The first source below its limit fixes the tokens per unit of weight.
    final = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct("place", "share")))
    left = left.withColumn("rate", final.over(everything)["share"])
    target = F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), F.col("limit")))
    return left.select("source", "source_size", target.alias("target"))


def running(frame: DataFrame, group: list[str], cell: str, order: list, value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the earlier rows of the group, where
    rows are ordered by ``cell``, then ``order``."""
    cells = frame.groupBy(*group, cell).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*group, cell, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = frame.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return ranked.join(cells, [*group, cell]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def passed(reach: str) -> Column:
    """Tokens of a document (``begin``, ``size``) among the first ``reach`` of
    its source, whose ``source_size`` tokens repeat without end."""
    whole = F.floor(F.col(reach) / F.greatest("source_size", F.lit(1)))
    part = F.col(reach) - whole * F.col("source_size") - F.col("begin")
    return whole * F.col("size") + F.greatest(F.lit(0), F.least("size", part))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 0) -> Mix:
    """Mixes ``documents (id, source, size)`` to the targets of
    :func:`source_targets`.

    Sizes are token counts; a null size counts as 0. Rows that are repeated
    count as documents of their own, and other columns are ignored. Each source
    gives its target, rounded to whole tokens, and no document is taken more
    than ``most`` times (rounded up). An empty table gives an empty mix."""
    spark = documents.sparkSession
    sized = documents.select("id", "source", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    slots = 1 << SLOT_BITS
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    shares = targets.select(
        "*",
        F.row_number().over(ordered).alias("number"),
        F.greatest(F.lit(1), F.ceil(F.sum("source_size").over(Window.partitionBy()) / slots)).cast("long").alias("block_size"),
        F.sum("source_size").over(Window.partitionBy()).alias("total"),
        (F.sum("target").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) / F.sum("target").over(Window.partitionBy())).alias("high"),
    )
    shares = shares.withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
    shares = shares.withColumn("blocks", F.ceil(F.col("source_size") / F.col("block_size")).cast("long"))
    shares = shares.withColumn("goal", F.round("target").cast("long"))

    # Slots meet sources by the cell of their point, then by the point itself.
    owned = shares.where("high > low").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.least(F.lit(CELLS - 1), F.floor(F.col("high") * CELLS))))
    )
    points = spark.range(slots).select(
        F.col("id").alias("slot"),
        (F.conv(F.reverse(F.lpad(F.bin("id"), SLOT_BITS, "0")), 2, 10).cast("double") / slots).alias("point"),
    )
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    met = points.join(owned, "cell").where("point >= low AND point < high AND slot * block_size < total")
    met = met.withColumns({"part": F.floor(F.col("slot") / (slots // CELLS)), "one": F.lit(1)})
    met = met.select("slot", "number", "blocks", "block_size", "source_size", "goal", "part", "one")
    ranked = running(met, ["number"], "part", ["slot"], "one", "rank").withColumn("block", F.pmod("rank", "blocks"))
    # Tokens that the source has given once the slot is full.
    given = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + F.least(
        "source_size", (F.col("block") + 1) * F.col("block_size")
    )
    filled = ranked.withColumn("given", given).where("given <= goal")
    schedule = filled.select("slot", "number", "block")
    taken = schedule.groupBy("number", "block").agg(F.count("*").alias("times"))
    scheduled = filled.groupBy("number").agg(F.max("given").alias("scheduled"))
    shares = shares.join(scheduled, "number", "left").withColumn("scheduled", F.coalesce("scheduled", F.lit(0)))

    # Documents in shuffled order, cut where blocks end.
    placed = sized.join(shares.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumns({"hash": F.xxhash64("id", F.lit(seed)), "copy": F.monotonically_increasing_id()})
    placed = placed.withColumn("cell", F.pmod("hash", F.lit(CELLS)))
    placed = running(placed, ["number"], "cell", ["hash", "id", "copy"], "size", "begin")
    # What the source lacks after its slots comes from the next documents.
    placed = placed.withColumn("rest", passed("goal") - passed("scheduled"))
    ends = F.col("begin") + F.greatest("size", F.lit(1)) - 1
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / F.col("block_size")), F.floor(ends / F.col("block_size")))))
    inside = F.least(F.col("begin") + F.col("size"), (F.col("block") + 1) * F.col("block_size")) - F.greatest(
        "begin", F.col("block") * F.col("block_size")
    )
    pieces = pieces.withColumn("inside", inside).join(taken, ["number", "block"], "left")
    amounts = pieces.groupBy("copy", "id", "source", "size", "source_size", "target", "rest").agg(
        F.sum(F.col("inside") * F.coalesce("times", F.lit(0))).alias("taken")
    )
    amounts = amounts.withColumn("taken", F.col("taken") + F.col("rest")).drop("rest")
    named = shares.select("number", "source")
    return Mix(targets, schedule.join(named, "number").drop("number"), amounts.drop("copy"))

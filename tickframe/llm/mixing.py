"""Mixing sources to target weights: weighted sampling without replacement up to each source's words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.runtime import cut_lineage

#: Documents whose keys are sorted in one task, about.
SORTED = 10_000


def mix_sources(docs: DataFrame, shares: list[float], budget: float, most: float, weights: DataFrame | None = None, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``(id, size, source_size, target, taken, copies)``: how often the mix takes each document.

    Sizes are numbers of words, 0 for null texts. The mix holds ``budget`` times the words of all
    sources. Sources, sorted by name with null last, weigh ``shares`` in turn. No source is taken more
    than ``most`` times: what it can't give goes to the others by weight.

    A source is taken whole as often as its target holds it. The rest of the target goes to documents in
    the order of exponential keys, divided by their quality weight, so better documents tend to come
    first; the last one is taken if over half of it fits. ``weights`` holds ``(id, weight)``; documents
    without a positive weight weigh 1. Keys depend on the id and ``seed`` alone, so reruns agree, and rows
    that repeat an id follow each other. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), words.alias("size"))
    if weights is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        ones = weights.toDF("id", "weight").groupBy("id").agg(F.max("weight").cast("double").alias("weight"))
        usable = (F.col("weight") > 0) & (F.col("weight") < float("inf"))
        rows = rows.join(ones, "id", "left").withColumn("weight", F.when(usable, F.col("weight")).otherwise(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / 2.0**53
    rows = cut_lineage(rows.withColumn("key", -F.log(uniform) / F.col("weight")))
    n, least = rows.agg(F.count("*"), F.min("weight")).first()
    # Keys are dealt to ranges that hold about as many documents each; sums of whole ranges come first.
    ranges = n // SORTED + 1
    rows = rows.withColumn("range", F.least(F.floor((1 - F.exp(-F.col("key") * (least or 1.0))) * ranges), F.lit(ranges - 1)))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    goals = targets(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), shares, budget, most)
    sums = sums.alias("s").join(goals.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source"))).select(F.col("s.source").alias("of"), F.col("range").alias("at"), "before", "source_size", "target")
    inside = Window.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("until", F.sum("size").over(inside))
    rows = rows.join(sums, rows["source"].eqNullSafe(sums["of"]) & (rows["range"] == sums["at"]))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - epochs * F.col("source_size")
    part = F.when(F.col("before") + F.col("until") - F.col("size") / 2 <= left, 1).otherwise(0)
    copies = (epochs + part).cast("int")
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", (copies * F.col("size")).cast("long").alias("taken"), copies.alias("copies"))


def targets(sources: DataFrame, shares: list[float], budget: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``: the words the mix wants of each.

    All uncapped sources get the same number of words for each unit of weight. That level is found by
    going through the sources in the order in which a rising level would reach their caps.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(share)) for share in shares]), F.pmod(F.row_number().over(turn) - 1, F.lit(len(shares))) + 1)
    rows = sources.withColumn("share", weight).withColumn("cap", F.col("source_size") * float(most)).withColumn("reach", F.col("cap") / F.col("share"))
    whole = Window.partitionBy()
    order = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(whole) * float(budget) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    among = F.sum("share").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", wanted / among).withColumn("place", F.row_number().over(order))
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("place", "level"))).over(whole)["level"]
    rows = rows.withColumn("level", level)
    return rows.select("source", "source_size", F.coalesce(F.least("cap", F.col("share") * F.col("level")), "cap").alias("target"))

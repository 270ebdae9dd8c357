"""Shards of near equal size whose groups stay together, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.runtime import cut_lineage

#: Bundles of small groups for each shard. A shard's size is off by about one bundle at most.
BUNDLES = 1000
#: Rows that are numbered in one task at most, whatever their shard.
NUMBERED = 50_000


def assign_shards(rows: DataFrame, shards: int, id_col: str, size_col: str, group_col: str) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), balanced by size.

    Rows of equal ``group_col`` go to one shard. Groups go, largest first, to the shard with the least
    so far. Groups under a thousandth of a shard are first bundled by a hash, so that the schedule holds
    ``2 * shards * BUNDLES`` entries at most, however many groups there are. A group larger than a shard's
    even share fills a shard by itself. Null groups form one group; null and negative sizes count as 0.
    Rows that repeat an id get slots of their own. No rows give no shards.
    """
    group = F.coalesce(F.xxhash64("_group"), F.lit(0))
    rows = cut_lineage(rows.withColumn("_group", F.coalesce(F.col(group_col).cast("string"), F.lit(""))).withColumn("_size", F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long")))
    n, total = rows.agg(F.count("*"), F.sum("_size")).first()
    pieces = shards * BUNDLES
    sums = rows.groupBy("_group").agg(F.sum("_size").alias("size")).withColumn("large", F.col("size") * pieces > (total or 0))
    entries = sums.groupBy(F.when(F.col("large"), F.col("_group")).alias("name"), F.when(~F.col("large"), F.pmod(group, F.lit(pieces))).alias("bundle")).agg(F.sum("size").alias("size"))
    placed = longest_first([(entry["size"], entry["name"], entry["bundle"]) for entry in entries.toLocalIterator()], shards)
    spark = rows.sparkSession
    large = spark.createDataFrame([(name, shard) for name, bundle, shard in placed if bundle is None], "_group string, _own int")
    bundles = spark.createDataFrame([(bundle, shard) for name, bundle, shard in placed if bundle is not None], "_bundle long, _shared int")
    # Both tables hold shards * BUNDLES rows at most.
    found = rows.withColumn("_bundle", F.pmod(group, F.lit(pieces))).join(F.broadcast(large), "_group", "left").join(F.broadcast(bundles), "_bundle", "left")
    found = found.withColumn("shard", F.coalesce("_own", "_shared")).drop("_own", "_shared", "_bundle")
    return _numbered(found, n, F.col(id_col)).drop("_group", "_size")


def longest_first(entries: list[tuple], shards: int) -> list[tuple]:
    """``(name, bundle, shard)`` of each ``(size, name, bundle)``: the largest first, each to the least loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for size, name, bundle in sorted(entries, key=lambda entry: (-entry[0], entry[1] or "", entry[2] or 0)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((name, bundle, shard))
    return placed


def _numbered(rows: DataFrame, n: int, by: Column) -> DataFrame:
    """Adds ``slot``: rows are numbered in parts of bounded size, each from where the part before it ends."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(by, "_group"), F.lit(n // NUMBERED + 1)) if n else F.lit(0).cast("long"))
    part = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_part").agg(F.count("*").alias("_rows")).select("shard", "_part", F.coalesce(F.sum("_rows").over(part), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(by, "_group"))
    return rows.withColumn("_place", place).join(starts, ["shard", "_part"]).withColumn("slot", (F.col("_start") + F.col("_place") - 1).cast("long")).drop("_part", "_start", "_place")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``: whole documents in ``shards`` shards; equal texts stay together.

    A document's size is its UTF-8 length plus 16 bytes for its frame. A null text is an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(id_col, (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text.cast("binary"), 256).alias("text_sha"))
    return assign_shards(rows, shards, id_col, "size", "text_sha").select(id_col, "size", "text_crc32", "shard", "slot")

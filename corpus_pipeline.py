"""From raw documents to training shards: score, deduplicate, decontaminate, mix, shard.

``run`` applies the stages to the documents of a table folder. Each stage takes the session, the rows
that the stage before it kept, and the folder; its result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import decontamination, mixing, quality, queries, sharding, simhash
from tickframe.llm.rows import numbered
from tickframe.runtime import run_dir
from tickframe.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier scores at least 0.5."""
    scored = quality.classify(docs, queries.good_labels(spark, root))
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Each row without an id is a document of its own, and comes after those with one.
    """
    rows = numbered(docs, "doc_id", "_id")
    groups = simhash.near_duplicates(rows, width=4, radius=4, id_col="_id")
    return rows.join(groups.where("_id = component_id").select("_id"), "_id", "left_semi").dropDuplicates(["_id"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item, whether they have an id or not."""
    rows = numbered(docs, "doc_id", "_id")
    leaks = decontamination.contained_items(rows, read_table(spark, root, "benchmark"), id_col="_id")
    return rows.join(leaks.select("_id"), "_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; each row without an id is a document of its own."""
    rows = numbered(docs, "doc_id", "_id")
    taken = mixing.mix_sources(rows, shares=[5, 2, 1], budget=1.5, most=2, weights=queries.label_weights(spark, root), id_col="_id")
    copies = taken.where("copies > 0").select("_id", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return rows.join(copies, "_id").select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's shard and place in it; copies of a text share a shard."""
    return sharding.shard_documents(docs, shards=40)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The result of all stages over the documents of ``root``; each stage's rows go to the shared folder."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

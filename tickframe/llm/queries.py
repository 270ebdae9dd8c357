"""The corpus operators applied to the tables of a folder; each function takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import alignment, decontamination, language_model, mixing, quality, repeats, repetition, sentences, sharding, simhash, vectors, warc, whitening
from tickframe.runtime import run_dir
from tickframe.sources.tables import read_table


def good_labels(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, good)`` of labelled documents: good ones are of high quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return read_table(spark, root, "labels").select("doc_id", good.alias("good"))


def label_weights(spark: SparkSession, root: str) -> DataFrame:
    """``(doc_id, weight)`` for mixing: documents labelled good weigh four times those labelled bad."""
    return good_labels(spark, root).select("doc_id", F.when(F.col("good"), 2.0).otherwise(0.5).alias("weight"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint over runs of four words and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), width=4, radius=4)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    found = sharding.shard_documents(read_table(spark, root, "documents"), shards=40)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of one and a half times all words takes each document; sources weigh 5, 2, 1 in turn."""
    docs = read_table(spark, root, "documents")
    return mixing.mix_sources(docs, shares=[5, 2, 1], budget=1.5, most=2, weights=label_weights(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    scored = quality.classify(read_table(spark, root, "documents"), good_labels(spark, root))
    return scored.select("doc_id", "quality_score", "site_score", (F.col("quality_score") >= 0.5).alias("keep"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item's five-word runs they hold."""
    return decontamination.contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier documents hold."""
    return repeats.digests(repeats.remove_repeats(read_table(spark, root, "documents"), length=50))


def repeated_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every document without runs of three sentences, and passages of 50 words, that occur before in the corpus."""
    return sentences.remove_repeated_sentences(read_table(spark, root, "documents"), run=3)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to web archives, made readable record by record, and read back."""
    folder = run_dir(spark, "archives")
    raw = warc.write_archives(read_table(spark, root, "pages"), f"{folder}/raw")
    records = warc.read_archives(warc.normalise_archives(raw, f"{folder}/raw", f"{folder}/records"), f"{folder}/records")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more, whatever their labels."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"), least=0.95)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likelihood under a model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = language_model.score_texts(read_table(spark, root, "documents"), train=~held_out)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece tokenizer of the folder ``TOKENIZER_DIR`` cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_tokenizers(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the sixteen main axes of all, each scaled to variance one."""
    return whitening.whiten(read_table(spark, root, "embeddings"), most=16)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """How much every document repeats itself, and whether it is little enough to keep it."""
    return repetition.repetition_rules(read_table(spark, root, "documents"))

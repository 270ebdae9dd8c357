"""Removal of repeated passages: runs of sentences, and of many words, that occur more than once in the corpus."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.rows import numbered
from tickframe.llm.words import PLAIN, word_hashes
from tickframe.runtime import cut_lineage

#: A sentence ends after stops that white space follows, or at the end of a line.
_SENTENCE = re.compile(rb"[^\n]+?(?:[.!?]+[ \t]+|\n+|$)|\n+", re.DOTALL)
#: What goes with a removed word: punctuation right after it, and white space.
_AFTER = re.compile(rb"[^\sA-Za-z0-9\x80-\xff]*\s*")
#: Words of the runs that are compared, and of the shortest passage that surely holds such a run.
_RUN, _PASSAGE = 40, 50
#: Places from here on, below 0, are those of words; others are those of sentences.
_WORDS = -(1 << 31)


def remove_repeated_sentences(docs: DataFrame, run: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, n_sentences, removed)``: each text without its repeated passages.

    Every run of ``run`` consecutive sentences is compared with all others in the corpus, without case and
    punctuation. The first occurrence, by document id and place, stays; the sentences of all others go,
    wherever they are. A text with fewer sentences is one run, so short exact copies lose all. Runs without
    any word are never repeats.

    Passages of 50 words or more are found however their sentences lie: of each 50 words in a row, one run
    of 40 is compared too, chosen by its hash alone, so that copies choose the same. Of such a passage all
    words go, but for up to ten at either end. ``removed`` holds the numbers, from 0, of the sentences that
    are gone whole.

    Null texts stay null. Rows that repeat an id are taken for copies of one document, and lose the same
    sentences. Each row without an id is a document of its own, and comes after those with one.
    """
    keyed = numbered(docs.select(F.col(id_col).alias("own"), F.col(text_col).cast("binary").alias("text")), "own", "id")
    rows = keyed.select("id", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                texts = part.column(1).to_pylist()
                found = [_runs(text or b"", run) for text in texts]
                owner, words, long_runs = _long_runs(texts)
                ids = part.column(0).take(pa.array(np.append(np.repeat(np.arange(len(found)), [len(x) for x in found]), owner)))
                places = np.concatenate([*(np.arange(len(x), dtype=np.int32) for x in found), (words + _WORDS).astype(np.int32)])
                hashes = np.concatenate([*found, long_runs]).view(np.int64)
                kept = hashes != 0
                yield pa.RecordBatch.from_arrays([pa.array(hashes[kept]), ids.filter(pa.array(kept)), pa.array(places[kept])], ["hash", "id", "place"])

    spans = rows.mapInArrow(hashed, "hash long, id long, place int")
    # Runs within one document repeat too, so a run's first occurrence is its smallest (id, place).
    often = spans.groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = cut_lineage(spans.join(cut_lineage(often.select("hash", "first")), "hash"))
    within = again.where("id = first").groupBy("hash").agg(F.min("place").alias("kept"))
    apart = F.when(F.col("kept") < 0, _RUN).otherwise(1)  # the words of the occurrence that stays are no repeats
    later = again.where("id > first").select("id", "place")
    inside = again.where("id = first").join(within, "hash").where(F.col("place") >= F.col("kept") + apart).select("id", "place")
    found = later.unionAll(inside).groupBy("id").agg(F.collect_set("place").alias("places"))
    joined = keyed.join(cut_lineage(found), "id", "left").select("own", "text", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 2000):
                part = batch.slice(begin, 2000)
                texts, counts, removed = [], [], []
                for text, places in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    split = _SENTENCE.findall(text or b"")
                    ends = np.cumsum([len(sentence) for sentence in split]).tolist()
                    starts = [0, *ends[:-1]]
                    gone = _gone(text, places or [], starts, ends, run)
                    texts.append(text if not gone else b"".join(text[a:b] for a, b in zip([0, *(end for _, end in gone)], [*(start for start, _ in gone), len(text)])))
                    counts.append(len(split))
                    removed.append([k for start, end in gone for k in range(bisect_left(starts, start), bisect_right(ends, end))])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary()), pa.array(counts, pa.int32()), pa.array(removed, pa.list_(pa.int32()))], ["id", "text", "n_sentences", "removed"])

    kind = joined.schema["own"].dataType.simpleString()
    cleaned = joined.mapInArrow(cut, f"id {kind}, text binary, n_sentences int, removed array<int>")
    return cleaned.select(F.col("id").alias(id_col), F.col("text").cast("string").alias(text_col), "n_sentences", "removed")


def _runs(text: bytes, run: int) -> np.ndarray:
    """A hash of every run of sentences; 0 for runs without words."""
    plain = [b" ".join(sentence.translate(PLAIN).split()) for sentence in _SENTENCE.findall(text)]
    joined = [b"\n".join(plain[k : k + run]) for k in range(max(len(plain) - run, 0) + 1)] if plain else []
    return np.array([xxhash.xxh64_intdigest(x) if len(x) > run else 0 for x in joined], np.uint64)


def _long_runs(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the chosen runs of ``_RUN`` words: the text, the first word's number there, and a hash.

    Of all runs within ``_PASSAGE`` words in a row, the one with the smallest hash is chosen.
    """
    mixed, counts = word_hashes([text and text.translate(PLAIN) for text in texts])
    none = np.empty(0, np.int64)
    if len(mixed) < _PASSAGE:
        return none, none, none.view(np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    for ahead in _doubled(_RUN):
        mixed = (mixed[:-ahead] * np.uint64(0x9E3779B97F4A7C15)) ^ mixed[ahead:]
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
    among = _PASSAGE - _RUN + 1
    low = mixed
    for ahead in _doubled(among):
        low = np.minimum(low[:-ahead], low[ahead:])
    low = np.where(text[: len(low)] == text[_PASSAGE - 1 :], low, 0)  # not across texts
    chosen = np.pad(low, among - 1)
    for ahead in _doubled(among):
        chosen = np.maximum(chosen[:-ahead], chosen[ahead:])
    at = np.flatnonzero((chosen == mixed) & (mixed != 0))
    return text[at], at - (np.cumsum(counts) - counts)[text[at]], mixed[at]


def _doubled(width: int) -> list[int]:
    """Steps by which values of one place become values of ``width`` places, each joining two that may overlap."""
    steps, known = [], 1
    while known < width:
        steps.append(min(known, width - known))
        known += steps[-1]
    return steps


def _gone(text: bytes | None, places: list[int], starts: list[int], ends: list[int], run: int) -> list[tuple[int, int]]:
    """The bytes of the repeated runs at ``places``, as ``(start, end)`` in order and apart."""
    spans = [(starts[k], ends[min(k + run, len(ends)) - 1]) for k in places if k >= 0]
    words = [k - _WORDS for k in places if k < 0]
    if words:
        found = [word.span() for word in re.finditer(rb"[^ ]+", text.translate(PLAIN))]
        spans += [(found[k][0], _AFTER.match(text, found[k + _RUN - 1][1]).end()) for k in words]
    gone: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if gone and start <= gone[-1][1]:
            gone[-1] = gone[-1][0], max(gone[-1][1], end)
        else:
            gone.append((start, end))
    return gone

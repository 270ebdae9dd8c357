"""Benchmark items inside documents: containment search by MinHash over windows sized for the items."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.words import PLAIN, shingle_hashes, word_hashes

#: Hash functions: odd factors from a fixed generator.
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, 32, np.uint64) * np.uint64(2) + np.uint64(1)


def contained_items(docs: DataFrame, items: DataFrame, width: int = 5, least: float = 0.8, shortest: int = 2, block: int = 20_000, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(id, item_id, containment)``: each item of which a document holds a share of ``least`` or more.

    The share is that of the item's distinct runs of ``width`` words, without case and punctuation. Items
    are sorted by size into classes that double; for each class, documents are cut into overlapping
    windows a little longer than its items, since a short item in a long document has a tiny similarity to
    the whole. A window that shares a minimum hash with an item makes the document a candidate, and the
    exact shares decide. Items of one or two runs are looked up by each run's hash instead, and items under
    ``width`` words as a whole: a document holds all of their words in a row, or not. Items go to the executors
    in blocks of ``block`` rows, so any number of them can be searched.

    Null and empty texts match nothing, and neither do items under ``shortest`` words, since single words occur
    in all kinds of texts. Rows that repeat a document or
    an item repeat its matches. Without items or documents the result is empty.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))
    kinds = rows.schema[0].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, containment double"
    wanted = items.where(F.col(item_text).isNotNull()).select(item_id, F.col(item_text).cast("binary")).toLocalIterator()
    found, some = [], []
    for item in wanted:
        some.append(tuple(item))
        if len(some) == block:
            found.append(rows.mapInArrow(_search(some, width, least, shortest, kinds[1]), schema))
            some = []
    if some or not found:
        found.append(rows.mapInArrow(_search(some, width, least, shortest, kinds[1]), schema))
    return reduce(DataFrame.unionAll, found).toDF(id_col, "item_id", "containment")


def _search(items: list[tuple], width: int, least: float, shortest: int, kind: str):
    """The task that finds ``items`` in batches of documents."""
    words = word_hashes([bytes(text).translate(PLAIN) for _, text in items])
    hashes, counts = shingle_hashes(*words, width)
    # For each number of words under ``width``, the hashes of such items in order, and whose they are.
    short = {}
    for size in range(shortest, width):
        members = np.flatnonzero(words[1] == size)
        if len(members):
            each, times = shingle_hashes(*words, size)
            whole = each[(np.cumsum(times) - times)[members]]
            short[size] = np.sort(whole), members[np.argsort(whole)]
    runs = [np.unique(run) for run in np.split(hashes, np.cumsum(counts)[:-1])] if items else []
    classes: dict[int, list[int]] = {}
    for k, run in enumerate(runs):
        if len(run):
            classes.setdefault(max(int(counts[k] - 1).bit_length(), 3) if counts[k] > 2 else 0, []).append(k)
    # For each class and hash function, the items' minimum hashes in order, and whose they are.
    index = {}
    for size, members in classes.items():
        if not size:  # few runs: all of them are known
            every, whose = np.concatenate([runs[k] for k in members]), np.repeat(members, [len(runs[k]) for k in members])
            order = np.argsort(every)
            index[size] = every[order], whose[order]
            continue
        lows = np.array([[(runs[k] * factor).min() for k in members] for factor in _FACTORS])
        order = np.argsort(lows, axis=1)
        index[size] = np.take_along_axis(lows, order, 1), np.array(members)[order]
    names = [name for name, _ in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                texts = [text and text.translate(PLAIN) for text in part.column(1).to_pylist()]
                words = word_hashes(texts)
                hashes, counts = shingle_hashes(*words, width)
                ends = np.cumsum(counts)
                whole = sorted({pair for size, known in short.items() for pair in _equal(*shingle_hashes(*words, size), *known)})
                docs, found, shares = [doc for doc, _ in whole], [names[k] for _, k in whole], [1.0] * len(whole)
                for doc, k in sorted(_candidates(hashes, counts, index)):
                    share = np.isin(runs[k], hashes[ends[doc] - counts[doc] : ends[doc]]).mean()
                    if share >= least:
                        docs.append(doc)
                        found.append(names[k])
                        shares.append(float(share))
                kept = part.column(0).take(pa.array(docs, pa.int64()))
                items_found = pa.array(found, _ARROW.get(kind))
                yield pa.RecordBatch.from_arrays([kept, items_found, pa.array(shares, pa.float64())], ["id", "item", "containment"])

    return run


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _equal(hashes: np.ndarray, counts: np.ndarray, known: np.ndarray, members: np.ndarray) -> Iterator[tuple[int, int]]:
    """``(document, item)`` for each of the documents' runs that is ``known``; ``members`` tells whose a known run is."""
    begin, end = np.searchsorted(known, hashes, "left"), np.searchsorted(known, hashes, "right")
    at = np.flatnonzero(end > begin)
    for doc, a, b in zip(np.searchsorted(np.cumsum(counts), at, "right").tolist(), begin[at], end[at]):
        yield from ((doc, k) for k in members[a:b].tolist())


def _candidates(hashes: np.ndarray, counts: np.ndarray, index: dict) -> set[tuple[int, int]]:
    """``(document, item)`` for each window of a document that shares a minimum hash with an item, or a run with a short one."""
    found: set[tuple[int, int]] = set()
    if not len(hashes) or not index:
        return found
    ends = np.cumsum(counts)
    for size, (lows, members) in index.items():
        if not size:
            found.update(_equal(hashes, counts, lows, members))
            continue
        # Windows are three steps of half the class's largest item long, so one holds any item whole.
        step = 1 << size - 1
        steps = -(-counts // step)
        doc = np.repeat(np.arange(len(counts)), steps)
        first = np.arange(len(doc)) - np.repeat(np.cumsum(steps) - steps, steps)
        starts = (ends - counts)[doc] + first * step
        for factor, known, whose in zip(_FACTORS, lows, members):
            low = np.minimum.reduceat(hashes * factor, starts)
            window = low.copy()
            for ahead in (1, 2):
                same = doc[ahead:] == doc[:-ahead]
                window[:-ahead] = np.where(same, np.minimum(window[:-ahead], low[ahead:]), window[:-ahead])
            begin, end = np.searchsorted(known, window, "left"), np.searchsorted(known, window, "right")
            for at in np.flatnonzero(end > begin):
                found.update((int(doc[at]), int(k)) for k in whose[begin[at] : end[at]])
    return found

"""Quality rules for texts that repeat themselves, by the common prefixes of neighbours in suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.words import word_hashes

#: Text bytes that are looked at together; a longer text is looked at alone.
_CHUNK = 1_000_000
_SYMBOLS = b"#*$%&|<>"
#: White space, and bytes that continue a character.
_NO_LETTERS = b" \t\n\v\f\r" + bytes(range(128, 192))


def repetition_rules(docs: DataFrame, window: int = 8, shortest: int = 4, most_covered: float = 0.4, longest: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, longest_repeat, repeats, base_failed, kept)``.

    A text's words are the letters of its suffix array. Neighbours in suffix order share the longest
    prefixes; each such interval is a repeated run of words that can't be made longer. ``repeats`` holds
    what runs of ``shortest`` words or more cover together, first occurrences included, as ``(start, end)``
    in words. ``n_repeat_words`` counts the words that runs of at least ``window`` words cover, and
    ``longest_repeat`` is the length of the longest run.

    Texts fail the base rules with under 20 words or over 30 % of them in ``n_repeat_words``. They are kept if
    they pass, ``repeats`` cover no more than ``most_covered`` of the words, and no run is longer than ``longest``.
    ``word_chars`` counts characters in words, ``n_symbols`` those of ``#*$%&|<>``, and ``n_dup_lines`` lines
    with a word that equal an earlier one.

    Null and empty texts have no words and fail. Each row is judged by itself, so repeated rows are judged
    alike; ids may be null, and other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            begin = 0
            while begin < len(batch):
                end = max(begin + 1, int(np.searchsorted(sizes, (sizes[begin - 1] if begin else 0) + _CHUNK)))
                found = _measured([text or b"" for text in batch.column("text").slice(begin, end - begin).to_pylist()], window, shortest)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(begin, end - begin), *found], ["id", *_MEASURED])
                begin = end

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{name} long' for name in _MEASURED[:-1])}, repeats array<struct<start:long,end:long>>"
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    covered = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    good = (covered <= most_covered * F.col("n_words")) & (F.col("longest_repeat") <= longest)
    return rows.mapInArrow(judge, schema).select(F.col("id").alias(id_col), *_MEASURED, failed.alias("base_failed"), (~failed & good).alias("kept"))


_MEASURED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "repeats"]


def _measured(texts: list[bytes], window: int, shortest: int) -> list[pa.Array]:
    words, counts = word_hashes(texts)
    chars = [len(text.translate(None, _NO_LETTERS)) for text in texts]
    symbols = [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts]
    again = []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line.strip()]
        again.append(len(lines) - len(set(lines)))
    runs = longest_repeats(words, counts)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.repeat(np.arange(len(texts)), counts), runs)
    text, start, end = _covered(runs, counts, window)
    repeated = np.bincount(text, end - start, len(texts))
    text, start, end = _covered(runs, counts, shortest)
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=len(texts)))), pa.int32())
    return [*(pa.array(np.array(x, np.int64)) for x in (counts, chars, symbols, again, repeated, longest)), pa.ListArray.from_arrays(offsets, spans)]


def _covered(runs: np.ndarray, counts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What repeated runs of ``least`` words or more cover together: text, first word and end of each span."""
    first = np.cumsum(counts) - counts + np.arange(len(counts))  # a free place between texts keeps their spans apart
    place = np.arange(len(runs)) + np.repeat(np.arange(len(counts)), counts)
    # A run that starts one word after a longer one is part of it.
    at = np.flatnonzero((runs >= least) & (runs >= np.append(0, runs)[:-1]))
    steps = np.bincount(place[at], minlength=len(runs) + len(counts) + 1) - np.bincount(place[at] + runs[at], minlength=len(runs) + len(counts) + 1)
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    text = np.searchsorted(first, edges[::2], "right") - 1
    return text, edges[::2] - first[text], edges[1::2] - first[text]


def longest_repeats(letters: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each letter, the longest run from it on that also starts elsewhere in the same text.

    ``letters`` are 64-bit codes of texts joined, ``counts`` the texts' lengths. Suffixes are ranked by their
    first letter, then by twice as many letters from the ranks of both halves, until no two are equal. Only
    suffixes that still have an equal are ranked again. The ranks of all steps then give the common prefix
    of neighbours in suffix order.
    """
    n = len(letters)
    if not n:
        return np.zeros(0, np.int64)
    # A letter's code tells its text, so that no two texts share one.
    keys = (letters ^ np.repeat(np.arange(len(counts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), counts)) * np.uint64(0xD6E8FEB86659FD93)
    order = np.argsort(keys)
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])
    # A rank is the place of its first suffix in suffix order; the place after the last letter has one of its own.
    rank = np.full(n + 1, n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, length = [rank.copy()], 1
    order = order[~(new & np.append(new[1:], True))]
    while len(order):
        pair = rank[order] * (n + 1) + rank[np.minimum(order + length, n)]
        by = np.argsort(pair)
        order, pair = order[by], pair[by]
        high = pair // (n + 1)
        place = np.arange(len(order))
        new = np.append(True, pair[1:] != pair[:-1])
        group = np.append(True, high[1:] != high[:-1])
        rank[order] = high + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        levels.append(rank.copy())
        length *= 2
        order = order[~(new & np.append(new[1:], True))]
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    one, other = suffixes[:-1], suffixes[1:]
    alike = np.flatnonzero(levels[0][one] == levels[0][other])
    one, other = one[alike], other[alike]
    common = np.zeros(len(alike), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        common += (levels[k][np.minimum(one + common, n)] == levels[k][np.minimum(other + common, n)]).astype(np.int64) << k
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, one, common)
    np.maximum.at(longest, other, common)
    return longest

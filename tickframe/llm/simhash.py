"""Near-duplicate documents by SimHash fingerprints compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components, join_trees
from tickframe.runtime import cut_lineage

#: Fingerprints of one bucket that are compared in one task; larger buckets are compared tile by tile.
TILE = 2048
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_ITEMS = 1 << 15


def near_duplicates(docs: DataFrame, width: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)``: documents linked, directly or through others, by close fingerprints.

    Two documents are linked if their 64-bit fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that can be reached. Equal fingerprints are compared once.
    Fingerprints are cut into ``radius + 2`` blocks of bits: close ones agree in two blocks at least, so
    only fingerprints that share two blocks are compared, and no link is lost. Within such a bucket the
    links found become a spanning forest, so a large group of near copies gives as many rows as members.

    Null, empty and blank texts have fingerprint zero and are linked like others. Repeated rows are kept
    and fall into one component. A document without an id links nothing by itself and gets the component
    of the documents with its fingerprint, null if there are none. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, width, id_col, text_col))
    classes = cut_lineage(prints.where(F.col(id_col).isNotNull()).groupBy("fingerprint").agg(F.min(id_col).alias("first_id")))
    found = connected_components(close_links(classes, "fingerprint", "first_id", radius), "one", "other")
    named = classes.join(found, classes["first_id"] == found["node"], "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(cut_lineage(named), "fingerprint", "left").select(id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)``: the SimHash of each whole text over its runs of ``width`` words, as a long."""
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text.as_py() or b"", width) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def simhash(text: bytes, width: int) -> int:
    """Each bit is set if it is set in over half of the XXH64 hashes of the word runs; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends)]
    spans = zip(starts, ends[min(width, len(words)) - 1 :])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def close_links(classes: DataFrame, print_col: str, id_col: str, radius: int) -> DataFrame:
    """``(one, other)``: links that connect all fingerprints within ``radius`` bits of each other.

    ``classes`` holds each fingerprint once with an id.
    """
    n = radius + 2
    blocks = [sum(1 << bit for bit in range(k, 64, n)) for k in range(n)]
    masks = [blocks[a] | blocks[b] for a, b in combinations(range(n), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keys = F.explode(F.array(*[F.struct(F.lit(k).alias("pair"), F.col(print_col).bitwiseAND(F.lit(m)).alias("shared")) for k, m in enumerate(signed)]))
    rows = classes.select(F.col(print_col).alias("fingerprint"), F.col(id_col).alias("id"), keys.alias("key")).select("key.*", "fingerprint", "id")
    large = cut_lineage(rows.groupBy("pair", "shared").count().where(F.col("count") > TILE).withColumn("tiles", F.ceil(F.col("count") / TILE).cast("int")).drop("count"))
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).cast("int")
    against = F.explode(F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1))
    tiled = rows.join(large, ["pair", "shared"], "left").withColumn("tile", tile).withColumn("against", against)
    low, high = F.least("tile", "against"), F.greatest("tile", "against")
    tiled = tiled.select("pair", "shared", low.alias("low"), high.alias("high"), (F.col("tile") != low).alias("second"), "fingerprint", "id")
    order = ["pair", "shared", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            group = _groups(table)
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            rest = table.slice(whole)
            if whole:
                yield _links(table.slice(0, whole), group[:whole], radius)
        if rest is not None and len(rest):
            yield _links(rest, _groups(rest), radius)

    return tiled.repartition(*order).sortWithinPartitions(*order, "second").mapInArrow(run, "one long, other long")


def _groups(table: pa.Table) -> np.ndarray:
    """Numbers the groups of rows, which are sorted by the first four columns."""
    columns = [table.column(k).to_numpy() for k in range(4)]
    new = np.zeros(len(table), bool)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return np.cumsum(new)


def _links(table: pa.Table, group: np.ndarray, radius: int) -> pa.RecordBatch:
    prints = table.column("fingerprint").to_numpy().view(np.uint64)
    ids, second = table.column("id").to_numpy(), table.column("second").to_numpy(zero_copy_only=False)
    split = table.column("low").to_numpy() != table.column("high").to_numpy()
    at = np.arange(len(group))
    end = np.searchsorted(group, group, side="right")
    # Within one tile a row meets the rows after it; between two tiles the first's rows meet the second's.
    first_second = np.searchsorted(group * 2 + second, group * 2 + 1)
    start = np.where(split, np.where(second, end, first_second), at + 1)
    root = np.arange(len(group))
    for one, other in close_pairs(prints, start, end, radius):
        root = join_trees(root, one, other)
    linked = np.flatnonzero(root != at)
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["one", "other"])


def close_pairs(prints: np.ndarray, start: np.ndarray, end: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(i, j)`` with ``start[i] <= j < end[i]`` whose fingerprints differ in at most ``radius`` bits.

    Bit k of 64 fingerprints lies in one word of plane k. Each step takes one plane, adds the differing
    bits of 64 pairs to counters held bit by bit, and drops the words in which every pair is too far.
    """
    n = len(prints)
    bits = np.zeros((-(-n // 64) * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)
    words = np.where(end > start, (end - 1) // 64 - start // 64 + 1, 0)
    total = np.concatenate([[0], np.cumsum(words)])
    for begin in range(0, int(total[-1]), _ITEMS):
        item = np.arange(begin, min(begin + _ITEMS, int(total[-1])))
        row = np.searchsorted(total, item, side="right") - 1
        word = start[row] // 64 + item - total[row]
        low, high = np.maximum(start[row] - word * 64, 0), np.minimum(end[row] - word * 64, 64)
        far = ~((_ALL << low.astype(np.uint64)) & (_ALL >> (64 - high).astype(np.uint64)))
        counter = [np.zeros(len(item), np.uint64) for _ in range(max(radius.bit_length(), 1))]
        for k, plane in enumerate(planes):
            carry = plane[word] ^ (np.uint64(0) - (prints[row] >> np.uint64(k) & np.uint64(1)))
            for digit in counter:
                digit ^= carry
                carry &= ~digit
            far |= carry
            if k % 8 == 7:
                far |= _above(counter, radius)
                near = far != _ALL
                row, word, far, counter = row[near], word[near], far[near], [digit[near] for digit in counter]
        lanes = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        hit, lane = np.nonzero(lanes)
        if len(hit):
            yield row[hit], word[hit] * 64 + lane


def _above(counter: list[np.ndarray], radius: int) -> np.ndarray:
    """Lanes whose counter, lowest binary digit first, is over ``radius``."""
    above, equal = np.zeros_like(counter[0]), np.full_like(counter[0], _ALL)
    for k in reversed(range(len(counter))):
        if radius >> k & 1:
            equal &= counter[k]
        else:
            above |= equal & counter[k]
            equal &= ~counter[k]
    return above


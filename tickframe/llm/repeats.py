"""Removal of long byte strings that earlier documents already hold, by suffix order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.rows import numbered
from tickframe.runtime import cut_lineage

#: Bytes of a marker: a string's markers decide which bucket it is compared in.
_MARKER = 10
#: Text bytes that a task looks at together, and those it cuts up at a time.
_TOGETHER, _CHUNK = 8_000_000, 1_000_000
#: Text bytes for each bucket; overlapping pieces make about three times as many.
_BUCKET = 2_000_000


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, spans, kept)``: the UTF-8 bytes left when later copies of long strings are removed.

    Removed is every byte covered by a string of ``length`` bytes that also starts in a document with a
    smaller id. ``spans`` holds the removed runs as ``(start, end)``, ``kept`` the other bytes joined.
    Strings are compared as they are in the input and never reach across documents.

    All strings with the same smallest marker (a short hashed substring) are next to each other in a
    document, as one piece a little longer than a string; pieces are sent to buckets by that marker, so
    equal strings always meet. A piece that occurs again in the same task is settled there, which keeps a
    passage found in very many documents from filling its bucket. In a bucket, the suffixes of the pieces
    that share a marker are sorted; of equal ones, all but those in the first document are repeats.

    Ids are integers and name one document: rows that repeat an id should be copies, and spans found in one
    are removed from all. Each row without an id is a document of its own, and comes after those with one.
    Null and short texts lose nothing.
    """
    if length < 3 * _MARKER:
        raise ValueError(f"strings of {length} bytes are too short to find by markers; the least is {3 * _MARKER}")
    keyed = numbered(docs.select(F.col(id_col).alias("own"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")), "own", "id")
    rows = keyed.select("id", "text")
    buckets = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BUCKET + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for one, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(one)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= _TOGETHER:
                    yield _dealt(ids, texts, length, buckets)
                    ids, texts, size = [], [], 0
        if texts:
            yield _dealt(ids, texts, length, buckets)

    def repeats(table: pa.Table) -> pa.Table:
        return _repeats([_unpacked(part.as_py()) for part in table.column("pieces")], length)

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([zstandard.compress(text.as_py(), 6) for text in batch.column(2)], pa.binary())], ["own", "id", "text"])

    found = rows.mapInArrow(cut, "bucket long, pieces binary").groupBy("bucket").applyInArrow(repeats, "id long, start long, end long")
    spans = cut_lineage(found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                texts = [zstandard.decompress(text.as_py()) for text in part.column("text")]
                joined = [_joined(spans or [], len(text)) for spans, text in zip(part.column("spans").to_pylist(), texts)]
                kept = [b"".join(text[a:b] for a, b in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)])) for text, spans in zip(texts, joined)]
                named = pa.array([[{"start": a, "end": b} for a, b in spans] for spans in joined], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([part.column("own"), pa.array([len(text) for text in texts], pa.int64()), named, pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    kind = keyed.schema["own"].dataType.simpleString()
    keyed = keyed.select("own", "id", "text").mapInArrow(compressed, f"own {kind}, id long, text binary")  # texts are sorted by id below
    return keyed.join(spans, "id", "left").select("own", "text", "spans").mapInArrow(remove, f"id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_col)


def digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Sums up ``remove_repeats``: bytes, removed bytes and runs, and the SHA-256 of what is left."""
    return found.select(id_col, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _joined(spans: list[dict], size: int) -> list[tuple[int, int]]:
    """Overlapping and adjoining spans as one, none beyond ``size``."""
    joined: list[list[int]] = []
    for start, end in sorted((span["start"], min(span["end"], size)) for span in spans):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        elif start < end:
            joined.append([start, end])
    return [(start, end) for start, end in joined]


def _pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """For texts joined chunk by chunk: of each piece, its text, start there, end there and marker; and the chunk."""
    begin = 0
    while begin < len(texts):
        end, size = begin, 0
        while end < len(texts) and (size == 0 or size + len(texts[end]) <= _CHUNK):
            size += len(texts[end])
            end += 1
        chunk = b"".join(texts[begin:end])
        ends = np.cumsum([len(text) for text in texts[begin:end]])
        if len(chunk) >= length:
            yield _cut(chunk, ends, length, begin)
        begin = end


def _markers(text: bytes) -> np.ndarray:
    """A hash of the marker that starts at each byte."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    mixed = words[: len(text) - _MARKER + 1] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= words[_MARKER - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


def _cut(chunk: bytes, ends: np.ndarray, length: int, first: int):
    mixed = _markers(chunk)
    # The smallest marker of each string: minima over ranges that double, then two that overlap.
    width, among = 1, length - _MARKER + 1
    while width * 2 <= among:
        mixed = np.minimum(mixed[:-width], mixed[width:])
        width *= 2
    if width < among:
        mixed = np.minimum(mixed[: len(mixed) - (among - width)], mixed[among - width :])
    sizes = np.diff(ends, prepend=0)
    strings = np.maximum(sizes - length + 1, 0)
    text = np.repeat(np.arange(len(ends)), strings)
    at = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings) + (ends - sizes)[text]
    low = mixed[at]
    new = np.ones(len(at), bool)
    new[1:] = (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(new)
    last = np.append(starts[1:], len(at)) - 1
    return text[starts] + first, at[starts], at[last] + length, low[starts], (ends - sizes)[text[starts]], chunk


def _dealt(ids: list[int], texts: list[bytes], length: int, buckets: int) -> pa.RecordBatch:
    """The pieces of ``texts`` by bucket, each bucket's packed. Pieces that a smaller id here has too are settled."""
    codes: dict[bytes, int] = {}
    whose, starts, ends, marks, code = [], [], [], [], []
    for text, start, end, mark, base, chunk in _pieces(texts, length):
        code.append(np.fromiter((codes.setdefault(chunk[a:b], len(codes)) for a, b in zip(start.tolist(), end.tolist())), np.int64, len(start)))
        whose.append(text)
        starts.append(start - base)
        ends.append(end - base)
        marks.append(mark)
    if not code:
        return pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.binary())], ["bucket", "pieces"])
    code, start, end, mark = (np.concatenate(x) for x in (code, starts, ends, marks))
    owner = np.array(ids, np.int64)[np.concatenate(whose)]
    first = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(first, code, owner)
    settled = owner > first[code]
    pieces = np.array([*codes, b""], object)
    bucket = (mark % np.uint64(buckets)).astype(np.int64)
    # Settled pieces travel without their bytes; those that adjoin in a document become one.
    s, e, o = start[settled], end[settled], owner[settled]
    new = np.ones(len(s), bool)
    new[1:] = (o[1:] != o[:-1]) | (s[1:] > e[:-1]) | (s[1:] < s[:-1])
    runs = np.flatnonzero(new)
    s, e, o = s[runs], e[np.append(runs[1:], len(s)) - 1] if len(s) else e, o[runs]
    code = np.concatenate([code[~settled], np.full(len(s), len(codes))])
    start, end, owner = (np.concatenate([x[~settled], y]) for x, y in ((start, s), (end, e), (owner, o)))
    bucket = np.concatenate([bucket[~settled], o % buckets])
    order = np.argsort(bucket, kind="stable")
    names, at = np.unique(bucket[order], return_index=True)
    packed = []
    for part in np.split(order, at[1:]):
        packed.append(_packed(pieces[code[part]].tolist(), owner[part], start[part], end[part]))
    return pa.RecordBatch.from_arrays([pa.array(names), pa.array(packed, pa.binary())], ["bucket", "pieces"])


def _packed(pieces: list[bytes], *columns: np.ndarray) -> bytes:
    """Pieces and their columns in little space: differences of numbers, all their lowest bytes first."""
    numbers = np.stack([np.array([len(piece) for piece in pieces]), *(np.diff(column, prepend=0) for column in columns)])
    numbers[-1] = columns[-1] - columns[-2] - numbers[0]  # 0 but for settled pieces
    head = np.array([len(pieces), len(columns) + 1]).tobytes()
    return zstandard.compress(head + np.ascontiguousarray(numbers.view(np.uint8).reshape(*numbers.shape, 8).transpose(0, 2, 1)).tobytes() + b"".join(pieces), 6)


def _unpacked(packed: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    data = zstandard.decompress(packed)
    n, columns = np.frombuffer(data, np.int64, 2)
    numbers = np.frombuffer(data, np.uint8, n * columns * 8, 16).reshape(columns, 8, n).transpose(0, 2, 1)
    size, owner, start, more = np.ascontiguousarray(numbers).view(np.int64)[..., 0]
    at = 16 + n * columns * 8 + np.cumsum(size)
    owner, start = np.cumsum(owner), np.cumsum(start)
    return [data[a:b] for a, b in zip((at - size).tolist(), at.tolist())], owner, start, start + size + more


def _repeats(parts: list[tuple], length: int) -> pa.Table:
    """``(id, start, end)``: what is repeated of a bucket's pieces."""
    pieces = [piece for part in parts for piece in part[0]]
    owner, start, end = (np.concatenate([part[k] for part in parts]) for k in (1, 2, 3))
    codes: dict[bytes, int] = {}
    code = np.fromiter((codes.setdefault(piece, len(codes)) for piece in pieces), np.int64, len(owner))
    first = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(first, code, owner)
    settled = owner > first[code]
    if b"" in codes:
        settled |= code == codes.pop(b"")
    found = [(owner[settled], start[settled], end[settled])]
    rest = np.flatnonzero(~settled)
    if len(rest):
        rest = rest[_shared([pieces[k] for k in rest], owner[rest], length)]
    if len(rest):
        at, ahead = _suffix_repeats([pieces[k] for k in rest], owner[rest], length)
        found.append((owner[rest][at], start[rest][at] + ahead, start[rest][at] + ahead + length))
    owner, start, end = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] > end[:-1])
    runs = np.flatnonzero(new)
    longest = np.maximum.reduceat(end, runs) if len(runs) else end
    return pa.table({"id": owner[runs], "start": start[runs], "end": longest})


def _shared(texts: list[bytes], owner: np.ndarray, length: int) -> np.ndarray:
    """Which pieces can hold a repeat.

    A common string has the pieces' marker and, before or after it, half of the string's other bytes. So a
    piece needs a partner of another owner with the same marker and the same such half. Where a marker
    occurs twice in a piece, its place isn't certain, and all pieces with that marker stay.
    """
    half = -(-(length - _MARKER) // 2)
    text = bytes(half) + b"".join(texts) + bytes(half + _MARKER)
    sizes = np.array([len(piece) for piece in texts])
    start = half + np.cumsum(sizes) - sizes
    mixed = _markers(text)
    mark = np.minimum.reduceat(mixed, np.column_stack([start, start + length - _MARKER + 1]).ravel())[::2]
    hits = half + np.flatnonzero(mixed[half : half + sizes.sum()] == np.repeat(mark, sizes))
    at = np.searchsorted(hits, start)
    several = np.append(hits, len(text))[at + 1] < start + sizes - _MARKER + 1
    kind = np.unique(mark, return_inverse=True)[1]
    keep = np.bincount(kind, several)[kind] > 0
    place = hits[at]
    for side in (place - half, place + _MARKER):
        key = mark.copy()
        for k in {*range(0, half - _MARKER + 1, _MARKER), half - _MARKER}:
            key = (key ^ mixed[side + k]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(32)
        keep |= _other_owner(np.unique(key, return_inverse=True)[1], owner)
    return keep


def _other_owner(kind: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which rows have a row of the same kind with another owner."""
    low, high = np.full(len(kind), np.iinfo(np.int64).max), np.full(len(kind), np.iinfo(np.int64).min)
    np.minimum.at(low, kind, owner)
    np.maximum.at(high, kind, owner)
    return (low < high)[kind]


def _suffix_repeats(texts: list[bytes], owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(piece, offset)`` of each string of ``length`` bytes that a piece of a smaller owner has too.

    Suffixes are ranked by their first 8 bytes, then by twice as many from the ranks of both halves, up to
    ``length``. Strings with equal ranks are neighbours in suffix order; sorted by owner, the first of them
    is the earlier occurrence of all others.
    """
    text = b"".join(texts) + bytes(8)
    sizes = np.array([len(piece) for piece in texts])
    rank = np.ndarray(len(text) - 8, ">u8", text, strides=(1,)).astype(np.uint64)
    strings = np.maximum(sizes - length + 1, 0)
    piece = np.repeat(np.arange(len(texts)), strings)
    ahead = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = (np.cumsum(sizes) - sizes)[piece] + ahead
    known = 8
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        if known == length:
            break
        step = min(known, length - known)
        rank = rank[:-step] << np.uint64(32) | rank[step:]
        known += step
    order = np.lexsort((owner[piece], rank[at]))
    ranked = rank[at][order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = order[owner[piece][order] > owner[piece][first]]
    return piece[later], ahead[later]

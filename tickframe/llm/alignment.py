"""How two tokenizers cut the same texts: groups of tokens with common ends, and which ids lie on which."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.packing import packed, unpacked
from tickframe.runtime import cut_lineage, run_dir

#: Text bytes whose id pairs are counted together, and words encoded at a time.
_BLOCK, _WORDS = 6_000_000, 500
_SUMS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`` of whole texts.

    ``byte_level`` is the file of a byte-level tokenizer (A), which gets a space and the text; ``pieces`` is
    that of a piece tokenizer (B), which adds the space itself. A group ends where tokens of both end. Two
    tokens that share bytes are linked, and the count of an id pair is its number of links in all texts.
    ``n_best`` counts a text's links whose pair has the highest count of its B id, ``count_sum`` adds up the
    counts of its links, and the hash is of the ids, group by group.

    Texts are encoded word by word, each distinct word of a block of texts once. That gives the same tokens as
    long as no token reaches over a single space between two words, which is checked in both vocabularies.

    An A id is mapped beforehand to the B id with the same bytes. Groups of two such tokens are counted in
    vectors as long as the vocabulary. Only the id pairs of other groups are shuffled, once for each block
    of texts that holds them; their counts then go back to those blocks.

    Texts that are null or empty, or that a tokenizer alters, have no tokens: zeros and an empty hash.
    Repeated rows are texts of their own, ids may be null, and other columns are ignored.
    """
    files = Path(byte_level).read_text("utf-8"), Path(pieces).read_bytes()
    blocks = _encoded(docs, files, id_col, text_col)
    counts = _pair_counts(blocks, files)
    best = counts.groupBy("b").agg(F.max("n").alias("most"))  # no more rows than B has ids
    counts = cut_lineage(counts.join(F.broadcast(best), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"), "mapped"))
    alike = counts.where("mapped").toArrow()  # no more rows than A has ids
    first_ids = len(_tokenizers(*files).first_bytes)
    values = np.zeros((2, first_ids), np.int64)
    values[:, alike["a"].to_numpy()] = alike["n"].to_numpy(), alike["best"].to_numpy()

    def look_up(rows: pa.Table) -> pa.Table:
        own = rows["texts"].is_valid()
        block = rows.filter(own)
        texts, links = (pa.ipc.open_stream(block[name][0].as_buffer()).read_all() for name in ("texts", "links"))
        links = links["codes"].combine_chunks()
        keys, times = unpacked(block["words"][0].as_py())
        words = (keys % np.uint64(max(len(links), 1))).astype(np.int64)
        others = rows.filter(pc.invert(own)).sort_by([("a", "ascending"), ("b", "ascending")])
        sums = []
        for name, mapped in (("best", values[1]), ("n", values[0])):
            each = np.concatenate([mapped, others[name].to_numpy().astype(np.int64)])[links.flatten().to_numpy()]
            each = np.diff(np.append(0, np.cumsum(each))[links.offsets.to_numpy()])  # for each word
            sums.append(np.diff(np.append(0, np.cumsum(each[words] * times))[np.cumsum(texts["n_words"].to_numpy())], prepend=0))
        digests = pa.array([digest.hex() for digest in texts["digest"].to_pylist()], pa.string())
        return pa.table([*texts.select(["id", *_SUMS]).columns, *map(pa.array, sums), digests], ["id", *_SUMS, "n_best", "count_sum", "groups_sha256"])

    asked = blocks.where("a is not null").select("block", "a", "b").join(counts, ["a", "b"]).select("block", "a", "b", "n", "best")
    rows = blocks.where("texts is not null").select("block", "texts", "words", "links").unionByName(asked, allowMissingColumns=True)
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, {', '.join(f'{name} long' for name in [*_SUMS, 'n_best', 'count_sum'])}, groups_sha256 string"
    return rows.groupBy("block").applyInArrow(look_up, schema).withColumnRenamed("id", id_col)


def linked_ids(docs: DataFrame, byte_level: str, pieces: str, text_col: str = "text") -> DataFrame:
    """``(a, b, n)``: how often each A id and B id are linked in all texts, by the rules of ``align_tokenizers``."""
    files = Path(byte_level).read_text("utf-8"), Path(pieces).read_bytes()
    return _pair_counts(_encoded(docs.select(F.lit(0).alias("id"), text_col), files, "id", text_col), files).select("a", "b", "n")


class _Tokenizers(NamedTuple):
    first: Any
    second: Any
    first_bytes: list[bytes]
    second_bytes: list[bytes]
    first_sizes: np.ndarray
    second_sizes: np.ndarray
    #: For each A id the B id with the same bytes, or -1.
    same: np.ndarray
    #: Each id followed by a comma or, at a group's end, by another mark: A's, then B's.
    labels: np.ndarray


def _tokenizers(byte_level: str, pieces: bytes) -> _Tokenizers:
    import sentencepiece
    import tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallel part
    first = tokenizers.Tokenizer.from_str(byte_level)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    # In a byte-level vocabulary printable Latin-1 characters stand for themselves, other bytes for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(sorted({*range(256)} - {*plain}))}
    vocabulary = first.get_vocab()
    first_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        first_bytes[k] = bytes(map(letters.get, token)) if letters.keys() >= set(token) else token.encode()
    second_bytes = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in range(second.vocab_size())]
    if any(re.search(r"\S ", token.decode("utf-8", "replace")) for token in first_bytes + second_bytes):
        raise ValueError("a token reaches over a space between words, so texts can't be encoded word by word")
    named = {token: k for k, token in reversed([*enumerate(second_bytes)])} | {token: k for k, token in enumerate(second_bytes) if not second.is_byte(k)}
    labels = [b"%d%s" % (k, mark) for size, marks in ((len(first_bytes), (b",", b"|")), (len(second_bytes), (b",", b";"))) for mark in marks for k in range(size)]
    sizes = [np.array([len(token) for token in tokens], np.int64) for tokens in (first_bytes, second_bytes)]
    return _Tokenizers(first, second, first_bytes, second_bytes, *sizes, np.array([named.get(token, -1) for token in first_bytes]), np.array(labels, object))


def _encoded(docs: DataFrame, files: tuple[str, bytes], id_col: str, text_col: str) -> DataFrame:
    """Texts in blocks, encoded once and written: ``(block, texts, words, links)``, each block's other pairs as
    ``(block, a, b, n)``, and for each task the vector ``same`` of its groups of two tokens alike, by A id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = _tokenizers(*files)
        alike, some, size = np.zeros(len(tools.first_bytes), np.int64), [], 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
            begin = 0
            for end, octets in enumerate(sizes, 1):
                size += octets
                if size >= _BLOCK or end == len(sizes):
                    some.append(batch.slice(begin, end - begin))
                    begin = end
                if size >= _BLOCK:
                    yield from _block(pa.Table.from_batches(some), alike, tools)
                    some, size = [], 0
        if some:
            yield from _block(pa.Table.from_batches(some), alike, tools)
        if alike.any():
            yield pa.RecordBatch.from_pylist([{"same": alike}], _WRITTEN)

    folder = run_dir(docs.sparkSession, "alignment")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Blocks are named at random, so they are written once.
    rows.mapInArrow(encode, "block long, texts binary, words binary, links binary, a int, b int, n long, same array<long>").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


_WRITTEN = pa.schema([("block", pa.int64()), ("texts", pa.binary()), ("words", pa.binary()), ("links", pa.binary()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64()), ("same", pa.list_(pa.int64()))])
#: No token reaches over a single space between other characters, so texts are encoded word by word.
_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


def _tokens(words: list[str], tools: _Tokenizers) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """Both tokenizers' ids of some words after each other, and each word's bytes with a space before it.

    Words that a tokenizer alters have no ids and no bytes.
    """
    text = " ".join(words)
    data = f" {text}".encode()
    a, b = tools.first.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, tools.second.encode(text)
    if b"".join([tools.first_bytes[x] for x in a]) == data == b"".join([tools.second_bytes[x] for x in b]):
        yield a, b, [len(word.encode()) + 1 for word in words]
    elif len(words) == 1:
        yield [], [], [0]
    else:
        yield from _tokens(words[: len(words) // 2], tools)
        yield from _tokens(words[len(words) // 2 :], tools)


def _stream(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _block(rows: pa.Table, alike: np.ndarray, tools: _Tokenizers) -> Iterator[pa.RecordBatch]:
    """A block's texts, words and what these link, and its other pairs; groups of two tokens alike are added to ``alike``."""
    first_ids, second_ids = len(tools.first_bytes), len(tools.second_bytes)
    numbers: dict[str, int] = {}
    found = [[numbers.setdefault(word, len(numbers)) for word in _BETWEEN.split(text)] if text else [] for text in rows["text"].to_pylist()]
    # Words with white space at an end would run into the next one.
    inner = [word for word in numbers if word == word.strip()]
    outer = [word for word in numbers if word != word.strip()]
    parts = [inner[k : k + _WORDS] for k in range(0, len(inner), _WORDS)] + [[word] for word in outer]
    tokens = [ids for part in parts for ids in _tokens(part, tools)]
    a, b, octets = (np.fromiter(chain.from_iterable(x), np.int64) for x in zip(*tokens)) if tokens else np.zeros((3, 0), np.int64)
    place = np.empty(len(numbers), np.int64)
    place[[numbers[word] for word in chain(inner, outer)]] = np.arange(len(numbers))

    ends_a, ends_b = np.cumsum(tools.first_sizes[a]), np.cumsum(tools.second_sizes[b])
    at_a, at_b = np.zeros((2, octets.sum() + 1), bool)
    at_a[ends_a] = at_b[ends_b] = True
    last_a, last_b = at_b[ends_a], at_a[ends_b]  # whether a token is the last of its group
    # Two tokens that share bytes do so up to the next end of either, so each end stands for one link.
    cuts = np.flatnonzero(at_a | at_b)
    at_a, at_b = at_a[cuts], at_b[cuts]
    link_a, link_b, shared = a[np.cumsum(at_a) - at_a], b[np.cumsum(at_b) - at_b], at_a & at_b
    plain = shared & np.append(True, shared)[:-1] & (tools.same[link_a] == link_b)
    ends = np.cumsum(octets)
    word = np.searchsorted(ends, cuts)
    sums = [np.bincount(np.searchsorted(ends, x), minlength=len(octets)) for x in (ends_a, ends_b, cuts[shared], cuts)]
    # The ids in order: a group's A tokens come after the B tokens of the groups before it.
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[np.cumsum(last_a) - last_a]] = a + last_a * first_ids
    order[np.arange(len(b)) + np.append(np.flatnonzero(last_a) + 1, 0)[np.cumsum(last_b) - last_b]] = b + last_b * second_ids + 2 * first_ids
    labels, ends = tools.labels[order].tolist(), np.cumsum(sums[0] + sums[1]).tolist()
    names = np.array([b"".join(labels[begin:end]) for begin, end in zip([0, *ends], ends)] + [b""], object)[:-1]

    counts = np.array([len(words) for words in found], np.int64)
    text, words = np.repeat(np.arange(len(found)), counts), place[np.fromiter(chain.from_iterable(found), np.int64, counts.sum())]
    known = counts > 0
    known[text[octets[words] == 0]] = False
    text, words = text[known[text]], words[known[text]]
    joined, ends = names[words].tolist(), np.cumsum(counts * known).tolist()
    digests = [hashlib.sha256(b"".join(joined[begin:end])[:-1]).digest() if begin < end else b"" for begin, end in zip([0, *ends], ends)]
    times = np.bincount(words, minlength=len(octets))
    alike += np.bincount(link_a[plain], times[word[plain]], first_ids).astype(np.int64)
    # What a word links, as codes: A ids of tokens alike, then the block's other pairs.
    used = times[word] > 0
    link_a, link_b, plain, word = link_a[used], link_b[used], plain[used], word[used]
    pairs, code = np.unique(link_a[~plain] * second_ids + link_b[~plain], return_inverse=True)
    n = np.bincount(code, times[word[~plain]], len(pairs)).astype(np.int64)
    codes = link_a.copy()
    codes[~plain] = first_ids + code
    links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(word, minlength=len(octets)))), pa.int32()), pa.array(codes, pa.int32()))
    keys, repeats = np.unique(text * len(octets) + words, return_counts=True)
    each = [np.bincount(text, x[words], len(found)).astype(np.int64) for x in sums]
    n_words = np.bincount(keys // max(len(octets), 1), minlength=len(found))
    texts = pa.table([rows["id"], *map(pa.array, each), pa.array(digests, pa.binary()), pa.array(n_words)], ["id", *_SUMS, "digest", "n_words"])
    name = uuid.uuid4().int >> 65
    yield pa.RecordBatch.from_pylist([{"block": name, "texts": _stream(texts), "words": packed(keys, repeats), "links": _stream(pa.table({"codes": links}))}], _WRITTEN)
    columns = {"block": np.full(len(pairs), name), "a": (pairs // second_ids).astype(np.int32), "b": (pairs % second_ids).astype(np.int32), "n": n}
    yield pa.RecordBatch.from_arrays([pa.array(columns[field.name], field.type) if field.name in columns else pa.nulls(len(pairs), field.type) for field in _WRITTEN], schema=_WRITTEN)


def _pair_counts(blocks: DataFrame, files: tuple[str, bytes]) -> DataFrame:
    """``(a, b, n, mapped)``: each id pair's links in all texts, and whether some are groups of two tokens alike."""
    alike = blocks.where("same is not null").select(F.posexplode("same").alias("a", "n")).where("n > 0").groupBy("a").agg(F.sum("n").alias("n")).toArrow()
    same = _tokenizers(*files).same[alike["a"].to_numpy()].astype(np.int32)
    alike = blocks.sparkSession.createDataFrame(pa.table({"a": alike["a"], "b": same, "n": alike["n"]}), "a int, b int, n long")  # no more rows than A has ids
    others = blocks.where("a is not null").select("a", "b", "n", F.lit(False).alias("mapped"))
    return others.unionAll(alike.withColumn("mapped", F.lit(True))).groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("mapped").alias("mapped"))

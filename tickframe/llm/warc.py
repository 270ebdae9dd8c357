"""Web archives: pages written as WARC files, and whole-file gzip streams made readable record by record."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.runtime import cut_lineage

#: Payload bytes after which a task starts another archive.
_ARCHIVE = 256_000_000
#: Revisits up to this number are sent to every task; more are joined by shuffling the pages.
_FEW = 200_000
_ID = "urn:x-page:"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Writes every page as a WARC record into archives under ``folder``, each one gzip stream; returns ``(archive)``.

    Of pages with equal bodies, also empty ones, the one with the largest id is a response; the others are
    revisits that refer to it and hold no body. A null body is an empty one, a null url is left out, and a
    page without an id is always a response. An archive counts only if it is in the result: tasks that run
    again write new files. ``folder`` must be one that all executors reach.
    """
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), body.alias("body")).withColumn("sha", F.sha1("body"))
    keys = rows.where("id is not null").select("id", "sha")
    groups = cut_lineage(keys.groupBy("sha").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha", "first"))
    revisits = cut_lineage(keys.join(groups, "sha").where("id < first").select("id", "sha", "first").distinct())
    revisits = F.broadcast(revisits) if revisits.count() <= _FEW else revisits
    rows = rows.join(revisits, ["id", "sha"], "left").select("id", "url", "body", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        store.create_dir(path)
        name, out, size = "", None, 0
        for batch in batches:
            for page, url, content, first in zip(*(batch.column(k) for k in range(4))):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    raw = store.open_output_stream(f"{path}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=6, mtime=0)
                out.write(_record(page.as_py(), url.as_py(), content.as_py(), first.as_py(), date))
                size += len(content.as_py())
                if size >= _ARCHIVE:
                    out.close()
                    raw.close()
                    out = None
                    yield _column("archive", [name])
        if out is not None:
            out.close()
            raw.close()
            yield _column("archive", [name])

    return cut_lineage(rows.mapInArrow(write, "archive string"))


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, and the folder's path there."""
    return fs.FileSystem.from_uri(address(folder))


def address(folder: str) -> str:
    """A folder's address as Arrow names it: Spark's names for S3 have a letter more."""
    return re.sub("^s3[an]://", "s3://", folder)


def _column(name: str, values: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, pa.string())], [name])


def _digest(body: bytes) -> str:
    return base64.b32encode(hashlib.sha1(body).digest()).decode()


def _record(page: int | None, url: str | None, body: bytes, first: int | None, date: str) -> bytes:
    reply = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = reply + body if first is None else reply
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{_digest(body)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if first is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{_ID}{first}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def normalise_archives(archives: DataFrame, folder: str, target: str) -> DataFrame:
    """Rewrites archives of ``folder`` into ``target`` with one gzip member for each record; returns ``(archive)``.

    Each archive is inflated once from start to end, whatever members it has. Beside it lies a sidecar,
    ``<archive>.index``: for each record a line of JSON with its offset, length, type and id. Archives without
    records give empty files. A broken archive ends the job with an error that names it. Each partition of
    ``archives`` is a task; those that ``write_archives`` returns are spread as they were written.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, path = _store(folder)
        store, to = _store(target)
        store.create_dir(to)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                # A new name for each attempt, so that two of the same task never write one file.
                new, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                with source.open_input_stream(f"{path}/{name}", compression=None) as raw, store.open_output_stream(f"{to}/{new}", compression=None) as out, store.open_output_stream(f"{to}/{new}.index", compression=None) as index:
                    for record in _records(_inflated(raw, name), name):
                        member = gzip.compress(record, 6, mtime=0)
                        head = headers(record)[0]
                        line = {"offset": offset, "length": len(member), "type": head.get("warc-type"), "id": head.get("warc-record-id")}
                        index.write(json.dumps(line).encode() + b"\n")
                        out.write(member)
                        offset += len(member)
                yield _column("archive", [new])

    return cut_lineage(archives.mapInArrow(rewrite, "archive string"))


def _inflated(raw, name: str) -> Iterator[bytes]:
    """The content of a gzip file in pieces, over all its members."""
    unzip = None
    while data := raw.read(1 << 20):
        while data:
            unzip = unzip or zlib.decompressobj(31)
            yield unzip.decompress(data)
            data = unzip.unused_data
            if unzip.eof:
                unzip = None
    if unzip:
        raise ValueError(f"{name} ends inside a gzip member")


def _records(pieces: Iterator[bytes], name: str) -> Iterator[bytes]:
    """The records of an inflated archive, each with the empty lines that end it."""
    held = bytearray()
    more = True
    while more:
        while (end := held.find(b"\r\n\r\n")) < 0 and more:
            piece = next(pieces, None)
            more = piece is not None
            held += piece or b""
        if end < 0:
            break
        size = end + 4 + int(headers(bytes(held[: end + 4]))[0]["content-length"]) + 4
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError(f"{name} ends inside a record")
            held += piece
        yield bytes(held[:size])
        del held[:size]
    if held.strip():
        raise ValueError(f"{name} has text outside its records")


def headers(text: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields at the start of ``text``, named in lower case, and what follows them."""
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """``(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to)`` of each record.

    Records are read one by one from where the archives' indexes say, with a task for each partition of ``archives``. A revisit's payload is null; its size
    and digest are those of the page it refers to. A payload that doesn't match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{path}/{name}") as archive, store.open_input_stream(f"{path}/{name}.index", compression=None) as index:
                    rows = []
                    for line in index.read().splitlines():
                        place = json.loads(line)
                        rows.append(_page(gzip.decompress(archive.read_at(place["length"], place["offset"])), name))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, _PAGE)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, _PAGE)

    return archives.mapInArrow(read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


_PAGE = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _page(record: bytes, name: str) -> dict:
    head, block = headers(record)
    reply, body = headers(block[: int(head["content-length"])])
    digest = head["warc-payload-digest"].removeprefix("sha1:")
    response = head["warc-type"] == "response"
    if response and _digest(body) != digest:
        raise ValueError(f"{name}: the payload of {head['warc-record-id']} doesn't match its digest")
    number = lambda field: int(text) if (text := head.get(field, "").strip("<>").removeprefix(_ID)) else None
    return {"page_id": number("warc-record-id"), "url": head.get("warc-target-uri"), "payload": body if response else None, "payload_bytes": int(reply["content-length"]), "payload_digest": digest, "record_type": head["warc-type"], "refers_to": number("warc-refers-to")}

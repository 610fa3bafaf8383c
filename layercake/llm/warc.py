"""Web archives (WARC 1.1, a gzip member per record) with a two-level capture index.

The index lists captures in order of their URL key, the host reversed so that a site's pages lie
together (``org,example,www)/path``), in compressed blocks. A sparse directory holds the first
and last key of each block. A look-up searches the directory in binary steps, reads only the
blocks that can hold the key, and then only the records' own bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.llm.storage import new_file, opened, stored

MAX_BLOCKS = 100_000  # the directory is held in memory, so blocks grow once there would be more
FLUSH = 8 << 20  # bytes read at once where records lie side by side
_CAPTURE = "key string, id string, file string, at long, size long"


class Archive(NamedTuple):
    """The directory of an archive's index: a row per block, in key order."""

    directory: DataFrame


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host in lower case, then the rest; ``-`` for null. Holds no white space."""
    if url is None:
        return "-"
    _, found, rest = url.partition("://")
    if not found:
        return quote(url, safe="%/?#=&:;,@!$'()*+[]~") or "-"
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    host = ",".join(reversed(rest[:cut].lower().split(".")))
    return quote(f"{host}){rest[cut:] or '/'}", safe="%/?#=&:;,@!$'()*+[]~")


def record(page: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed record; a revisit (``refers_to`` set) keeps the headers of its payload only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to is not None else head + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>", "WARC-Date": date,
              "WARC-Target-URI": None if url is None else quote(url, safe="%/?#=&:;,@!$'()*+[]~"), "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
              "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 5, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:]), payload


def write_archive(pages: DataFrame, folder: str, id_col: str, url_col: str, payload_col: str, min_revisit: int = 1000, block_lines: int = 3000) -> Archive:
    """Write a record per row to WARC files in ``folder``, and the index over them.

    Of rows with equal payloads of at least ``min_revisit`` bytes, that with the largest id is
    stored as a response and the others revisit it; smaller payloads are always stored. A null
    payload is empty, a null URL has a key of its own, and null ids are stored without one. Rows
    that share the largest id are all responses. Other columns are ignored, whatever their names.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (rows.where(F.octet_length("payload") >= min_revisit).groupBy("digest")
                .agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(repeated, "digest", "left").select(
        F.col("id").cast("string").alias("id"), "url", "payload", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder").cast("string")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, at, out = new_file(folder, ".warc.gz"), 0, None
        for part in parts:
            if out is None:
                store, name = opened(path)
                store.create_dir(name.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(name, compression=None)
            found = []
            for page, url, data, digest, refers_to in part.itertuples(index=False):
                packed = record(page, url, data, digest, refers_to, date)
                out.write(packed)
                found.append((url_key(url), page, path, at, len(packed)))
                at += len(packed)
            yield pd.DataFrame(found, columns=["key", "id", "file", "at", "size"])
        if out is not None:
            out.close()

    captures = stored(rows.mapInPandas(write, _CAPTURE), "captures")
    return Archive(_write_index(captures, f"{folder}/index", max(block_lines, captures.count() // MAX_BLOCKS)))


def _write_index(captures: DataFrame, folder: str, block_lines: int) -> DataFrame:
    """Sort captures by key into compressed blocks; return the directory of the blocks."""
    parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, at, out, held, blocks = new_file(folder, ".cdx.gz"), 0, None, [], []

        def flush() -> None:
            nonlocal at
            packed = gzip.compress("\n".join(held).encode(), 5, mtime=0)
            out.write(packed)
            blocks.append((held[0].split(" ", 1)[0], held[-1].split(" ", 1)[0], path, at, len(packed)))
            at += len(packed)
            held.clear()

        for batch in batches:
            if out is None:
                store, name = opened(path)
                store.create_dir(name.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(name, compression=None)
            for key, page, file, offset, size in batch[["key", "id", "file", "at", "size"]].itertuples(index=False):
                held.append(f"{key} {json.dumps({'id': page, 'filename': file, 'offset': offset, 'length': size})}")
                if len(held) == block_lines:
                    flush()
        if held:
            flush()
        if out is not None:
            out.close()
        yield pd.DataFrame(blocks, columns=["first", "last", "file", "at", "size"])

    order = ("key", "file", "at")  # a key of very many captures is spread over several ranges
    return stored(captures.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(
        write, "first string, last string, file string, at long, size long"), "directory")


def look_up(archive: Archive, urls: DataFrame) -> DataFrame:
    """The captures of the given URLs (first column, repeats and null allowed): key, id, file, at, size."""
    spark = urls.sparkSession
    blocks = sorted((tuple(r) for r in archive.directory.collect()), key=lambda b: (b[0], b[1]))  # at most about MAX_BLOCKS
    shared = spark.sparkContext.broadcast(([b[0] for b in blocks], [b[1] for b in blocks], blocks))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        firsts, lasts, all_blocks = shared.value
        for part in parts:
            found = []
            for key in map(url_key, part["url"].where(part["url"].notna(), None)):
                for i in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                    found.append((*all_blocks[i][2:], key))
            yield pd.DataFrame(found, columns=["file", "at", "size", "key"])

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, lines = None, {}
        for part in parts:
            found = []
            for file, at, size, key in part.itertuples(index=False):
                if (file, at) != now:
                    now, lines = (file, at), {}
                    store, name = opened(file)
                    with store.open_input_file(name) as index:
                        for line in gzip.decompress(index.read_at(size, at)).decode().split("\n"):
                            own, _, capture = line.partition(" ")
                            lines.setdefault(own, []).append(capture)
                for capture in map(json.loads, lines.get(key, ())):
                    found.append((key, capture["id"], capture["filename"], capture["offset"], capture["length"]))
            yield pd.DataFrame(found, columns=["key", "id", "file", "at", "size"])

    wanted = urls.select(F.col(urls.columns[0]).cast("string").alias("url")).distinct()
    hits = wanted.mapInPandas(search, "file string, at long, size long, key string").distinct()
    return hits.repartition("file", "at").sortWithinPartitions("file", "at").mapInPandas(read, _CAPTURE)


def read_captures(captures: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the records of captures from their files.

    Returns id, payload_bytes and payload_digest (both of the full payload, also for a revisit),
    record_type, refers_to and, if asked for, the payload (null for a revisit).
    """

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file, start, buffer = None, None, 0, b""
        for part in parts:
            found = []
            for name_, at, size in part[["file", "at", "size"]].itertuples(index=False):
                if name_ != path:
                    store, name = opened(name_)
                    path, file, buffer = name_, store.open_input_file(name), b""
                if not start <= at <= at + size <= start + len(buffer):
                    start, buffer = at, file.read_at(max(size, FLUSH), at)
                fields, http, payload = parse(buffer[at - start : at - start + size])
                page, refers_to = (fields.get(k, "<urn:page:>")[10:-1] or None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                full = fields["WARC-Type"] == "response"
                digest = hashlib.sha1(payload).hexdigest() if full else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                found.append((page, len(payload) if full else int(http["Content-Length"]), digest, fields["WARC-Type"], refers_to, *([payload if full else None] * with_payload)))
            yield pd.DataFrame(found, columns=["id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload)

    return captures.repartition("file", (F.col("at") / (64 << 20)).cast("long")).sortWithinPartitions("file", "at").mapInPandas(
        read, "id string, payload_bytes long, payload_digest string, record_type string, refers_to string" + ", payload binary" * with_payload)

"""WARC archives: one gzip member for each record, written by tasks and read back in sequence."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagewise.llm import files
from wagewise.llm.shared import pieces, stored
from wagewise.session import job_dir

#: A revisit record of this profile has the digest of its payload but not the payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, name: str, url: str, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One gzip member with a response record, or a revisit record, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              "WARC-Target-URI": "".join(url.split()), "WARC-Block-Digest": f"sha1:{digest(block)}",
              "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO, chunk: int = 1 << 16) -> Iterator[bytes]:
    """The contents of a file's gzip members, one at a time, inflated as the file is read."""
    data = stream.read(chunk)
    while data:
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else stream.read(chunk)
        yield b"".join(parts)
        data = data or stream.read(chunk)


def parse(content: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, in lower case, and block of one record; ValueError if its length or a digest is wrong."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = int(fields["content-length"])
    block = rest[:length]
    if not version.startswith("WARC/") or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its content length")
    if fields["warc-block-digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its block digest")
    return fields, block


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2025-01-01T00:00:00Z", least: int = 0, most: int = 1 << 30) -> DataFrame:
    """Write a record for each row of ``pages`` to archives in ``folder``; returns (path, records).

    Of pages with equal payloads of ``least`` bytes or more, that with the
    smallest id is a response; the others revisit it. A NULL page is empty, a
    NULL url too. Pages without an id are responses. Each task writes archives
    of its own of about ``most`` bytes.
    """
    folder = files.shared(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    keys = stored(rows.select("id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
                  .where(f"id IS NOT NULL AND size >= {least}").drop("size").distinct(), "payload-keys")
    first = keys.groupBy("sha1").agg(F.min("id").alias("refers_to"))
    revisits = keys.join(first, "sha1").where("id > refers_to")
    marked = rows.withColumn("sha1", F.sha1(payload)).join(revisits, ["id", "sha1"], "left").drop("sha1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, count = None, None, 0
        done: list[tuple[str, int]] = []
        for batch in pieces(batches, "html"):
            for row in batch.to_pylist():
                if out is None:
                    path, out = files.create(folder, ".warc.gz")
                name = "urn:page:" + ("" if row["id"] is None else str(row["id"]))
                to = row["refers_to"]
                out.write(record("response" if to is None else "revisit", name, row["url"] or "", date,
                                 (row["html"] or "").encode(), None if to is None else f"urn:page:{to}"))
                count += 1
                if out.tell() >= most:
                    out.close()
                    done.append((path, count))
                    out, count = None, 0
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_pylist([{"path": p, "records": n} for p, n in done],
                                         pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return stored(marked.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``path``, in sequence within each.

    Returns page_id, url, record_type, payload_bytes and payload_digest (both
    of the full payload), refers_to (page revisited) and payload, which is NULL
    for revisits. A record that is cut short or fails a digest stops the job.
    """
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
              "refers_to long, payload binary")
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                       ("payload", pa.binary())])
    page = lambda urn: int(urn.strip("<>").rpartition(":")[2]) if urn and urn[-2] != ":" else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            with files.read(path) as stream:
                for content in members(stream):
                    fields, block = parse(content)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    promised = fields["warc-payload-digest"].removeprefix("sha1:")
                    whole = fields["warc-type"] == "response"
                    if whole and promised != digest(payload):
                        raise ValueError(f"{path}: record {fields['warc-record-id']} does not match its payload digest")
                    rows.append({"page_id": page(fields["warc-record-id"]), "url": fields["warc-target-uri"],
                                 "record_type": fields["warc-type"],
                                 "payload_bytes": int(http.rpartition(b":")[2]), "payload_digest": promised,
                                 "refers_to": page(fields.get("warc-refers-to")), "payload": payload if whole else None})
                    size += len(payload)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, types)

    spread = max(1, archives.count())
    return archives.select("path").repartition(spread, "path").mapInArrow(read, schema)


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to fresh archives in the session's shared folder and read them back."""
    return read_archives(write_archives(pages, job_dir(pages.sparkSession, "warc")))

"""WARC archives compressed with Zstandard, written and read by Spark tasks.

An archive starts with a skippable frame that holds its dictionary; after it
each record is one frame.  Archives are written through Spark's text writer, so
they reach any file system that Spark can write, whole or not at all.  Its line
separator is an empty skippable frame, which every Zstandard reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import stage_table

FRAME, SKIPPABLE, DICTIONARY = 0xFD2FB528, 0x184D2A50, 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", SKIPPABLE, 0).decode()
# Payload bytes of each archive from which its dictionary is trained, and the dictionary's size.
SAMPLE_BYTES, DICTIONARY_BYTES = 2_000_000, 64_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names the page that has it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page into the archives of a new folder.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with
    the smallest id is a response and the others revisit it.  Rows that repeat
    the smallest id are responses too, as is a page whose equals all have null
    ids.  A null payload is empty; a null URL leaves out its header.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("payload"), F.sha1(html).alias("digest"))
    long_enough = rows.where(F.octet_length("payload") >= least_bytes)
    first = long_enough.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(stage_table(first, "first-payloads"), "digest", "left").select("id", "url", "payload", "first_id")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = None
        for batch in batches:
            records = [
                record(i, url, payload, None if first is None or first == i else first, date)
                for i, url, payload, first in zip(*(c.to_pylist() for c in batch.columns))
            ]
            out = []
            if frames is None and records:
                sample, size = [], 0
                for r in records:
                    if size < SAMPLE_BYTES:
                        sample.append(r[:100_000])
                        size += len(sample[-1])
                try:
                    trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 10)), sample)
                except zstandard.ZstdError:  # too few records to learn from
                    trained = None
                frames = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
                content = trained.as_bytes() if trained else b""
                out.append(struct.pack("<II", DICTIONARY, len(content)) + content)
            out += map(frames.compress, records) if frames else []
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    rows.mapInArrow(archive, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option("lineSep", EMPTY_FRAME).text(folder)


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, by its block headers."""
    descriptor = data[at + 4]
    end = at + zstandard.frame_header_size(data[at : at + 18])
    last = False
    while not last:
        head = int.from_bytes(data[end : end + 3], "little")
        if end + 3 > len(data):
            raise ValueError("frame is cut off")
        last, kind, size = head & 1, head >> 1 & 3, head >> 3
        end += 3 + (1 if kind == 1 else size)
    end += 4 * (descriptor >> 2 & 1)
    if end > len(data):
        raise ValueError("frame is cut off")
    return end


def parse_record(data: bytes) -> dict:
    """The parts of a record; raises ValueError if a header or length is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ValueError("no WARC header")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"{name} is missing")
    if not re.fullmatch(r"\d+", fields["content-length"]) or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("length doesn't match content-length")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    size = int(length[1]) if length else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response" and (size != len(payload) or digest != payload_digest(payload)):
        raise ValueError("payload doesn't match its length or digest")

    def page(name: str) -> str | None:
        return fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None

    return {
        "record_id": page("warc-record-id"), "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
        "url": fields.get("warc-target-uri"), "payload_bytes": size, "payload_digest": digest,
        "payload": payload if fields["warc-type"] == "response" else None, "error": None,
    }


def records_of(data: bytes) -> Iterator[dict]:
    """The records of an archive.  A damaged record gives a row with ``error``; damage to the framing ends the archive."""
    view, at, frames = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        try:
            magic, size = struct.unpack_from("<II", view, at)
            if magic & ~0xF == SKIPPABLE:
                if at + 8 + size > len(view):
                    raise ValueError("frame is cut off")
                if magic == DICTIONARY and at == 0 and size:
                    content = bytes(view[8 : 8 + size])
                    if content.startswith(struct.pack("<I", FRAME)):  # the dictionary may itself be compressed
                        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                    frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
                at += 8 + size
                continue
            if magic != FRAME:
                raise ValueError("no frame starts here")
            end = frame_end(view, at)
        except (ValueError, IndexError, struct.error, zstandard.ZstdError) as wrong:
            yield {"error": f"byte {at}: {wrong}"}
            return
        try:
            yield parse_record(frames.decompressobj().decompress(view[at:end]))
        except (ValueError, zstandard.ZstdError) as wrong:
            yield {"error": f"byte {at}: {wrong}"}
        at = end


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in a folder.

    Columns: ``archive``, ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload_bytes`` and ``payload_digest`` (both of the full payload, also for
    revisits), ``payload`` (null for revisits) and ``error`` (null if the record
    is sound).
    """
    kinds = {"archive": "string", "record_id": "string", "record_type": "string", "refers_to": "string", "url": "string", "payload_bytes": "bigint", "payload_digest": "string", "payload": "binary", "error": "string"}
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(k, types[v]) for k, v in kinds.items()])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for row in records_of(content.as_py()):
                    rows.append(row | {"archive": path.as_py()})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(parse, ", ".join(f"{k} {v}" for k, v in kinds.items()))

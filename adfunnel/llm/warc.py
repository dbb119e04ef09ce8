"""Web archives as seekable Zstandard bundles.

A bundle is a row of independent Zstandard frames, each holding some whole WARC
records, and ends with the format's seek table in a skippable frame.  Any
Zstandard tool unpacks it; a reader that knows a record's frame and offset unpacks
that frame only.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.storage import file_system, stored

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Uncompressed bytes after which a frame ends; a larger record has a frame of its own.
FRAME_BYTES = 1 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_SCHEMA = "record_id string, path string, frame int, offset long, length long"


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def page_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> tuple[str, bytes]:
    """The id and bytes of a page's WARC record: a response, or a revisit of the page ``refers_to``.

    A revisit keeps the response's header, with the payload's length, but no payload.
    """
    record = f"<urn:page:{page}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += payload if refers_to is None else b""
    head = _head("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record,
        "WARC-Date": captured,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    return record, head + block + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, HTTP header and payload of the records in ``data``."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4:end + 4 + int(fields["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        yield fields, http, payload
        at = end + 8 + len(block)


class Bundle:
    """Reads a bundle frame by frame."""

    def __init__(self, path: str) -> None:
        system, name = file_system(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE or flags:
            raise ValueError(f"{path} has no seek table of the expected kind")
        table = self.file.read_at(8 * frames, size - 9 - 8 * frames)
        self.frames, at = [], 0
        for packed, plain in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, plain))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, plain = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=plain)

    def record(self, frame: int, offset: int, length: int) -> bytes:
        return self.frame(frame)[offset:offset + length]


def revisits(pages: DataFrame, key: str = "page_id", payload: str = "html", min_bytes: int = 1000) -> DataFrame:
    """``(key, digest, refers_to)`` for pages whose payload a page with a larger key holds too.

    Only keys, digests and lengths are shuffled, and digests are combined before
    that.  Payloads under ``min_bytes``, and rows without a key, are never revisits.
    """
    data = F.col(payload).cast("binary")
    digests = stored(
        pages.where(F.col(key).isNotNull() & (F.octet_length(payload) >= min_bytes))
        .select(F.col(key).alias("page"), F.sha1(data).alias("digest")), "digests",
    )
    last = digests.groupBy("digest").agg(F.max("page").alias("refers_to"), F.min("page").alias("first")).where("first < refers_to")
    return (
        digests.join(last, "digest").where("page < refers_to")
        .select(F.col("page").alias(key), "digest", "refers_to").distinct()
    )


def write_bundles(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 1000,
    captured: datetime | None = None,
) -> DataFrame:
    """Write a WARC record for each page and return where each record lies.

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the
    largest key is stored as a response and the others as revisits of it.  Returns
    ``(record_id, path, frame, offset, length)``; the offset is relative to the
    unpacked frame.  A task that runs again writes a bundle of its own name, so only
    listed bundles count.  A NULL payload is empty.  ``captured`` dates all records, by
    default with the time of this call.
    """
    date = (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, held, table, rows = f"{folder}/{uuid.uuid4().hex}.warc.zst", None, bytearray(), [], []
        packer = zstandard.ZstdCompressor(level=3)

        def end_frame() -> None:
            frame = packer.compress(bytes(held))
            out.write(frame)
            table.append((len(frame), len(held)))
            held.clear()

        for batch in batches:
            if out is None and batch.num_rows:
                system, name = file_system(path)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                out = system.open_output_stream(name, compression=None)
            for page, address, content, refers_to in zip(*batch.columns, strict=True):
                record, data = page_record(page.as_py(), address.as_py(), content.as_py() or b"", refers_to.as_py(), date)
                if held and len(held) + len(data) > FRAME_BYTES:
                    end_frame()
                rows.append((record, path, len(table), len(held), len(data)))
                held += data
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                ["record_id", "path", "frame", "offset", "length"],
            )
            rows.clear()
        if out is not None:
            end_frame()
            out.write(struct.pack("<II", SKIPPABLE, 8 * len(table) + 9))
            out.write(b"".join(struct.pack("<II", *sizes) for sizes in table) + struct.pack("<IBI", len(table), 0, SEEKABLE))
            out.close()

    data = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    known = revisits(pages, key, payload, min_bytes).select(F.col(key).alias("known"), "digest", "refers_to")
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    same = (F.col("page") == F.col("known")) & (F.sha1(data) == F.col("digest"))
    return stored(
        rows.join(known.hint("shuffle_hash"), same, "left").select("page", "url", data.alias("payload"), F.col("refers_to").cast("long"))
        .mapInArrow(run, RECORDS_SCHEMA), "records",
    )


def read_bundles(records: DataFrame, key: str = "page_id") -> DataFrame:
    """Unpack all bundles that ``records`` lists: one row for each record in them.

    Returns ``(key, payload_bytes, payload_digest, record_type, refers_to)``.  Length
    and hexadecimal SHA-1 of a response are taken from the payload that was read;
    a revisit states those of the payload that it refers to.
    """
    def page(name: str | None) -> int | None:
        number = (name or "<urn:page:None>").removeprefix("<urn:page:").removesuffix(">")
        return None if number == "None" else int(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                bundle = Bundle(path)
                for number in range(len(bundle.frames)):
                    rows = []
                    for fields, http, payload in parse_records(bundle.frame(number)):
                        revisit = fields["WARC-Type"] == "revisit"
                        stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        rows.append({
                            "page": page(fields["WARC-Record-ID"]),
                            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
                            "payload_digest": stated if revisit else hashlib.sha1(payload).hexdigest(),
                            "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")),
                        })
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    paths = records.select("path").distinct()
    return (
        paths.repartition(max(1, paths.count()))
        .mapInArrow(run, "page long, payload_bytes long, payload_digest string, record_type string, refers_to long")
        .withColumnRenamed("page", key)
    )

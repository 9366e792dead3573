"""Web archives (WARC 1.1): write pages as records and read them back, damaged files included.

Equal payloads are stored once: one record is the response, the others are
revisits that name it. The reader checks every record's framing and digest.
After a failed check it looks for the next gzip member or version line that
starts a valid record, goes on from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from railboard.llm.files import read_whole, spread_files, write_whole
from railboard.llm.tables import stored
from railboard.session import work_dir

FILE_BYTES = 64 << 20
PIECE_BYTES = 64 << 10
MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(MEMBER) + b"|" + VERSION.pattern)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """Bytes ``start`` to ``stop`` of a file that belong to no valid record."""

    start: int
    stop: int
    reason: str


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, original: int, date: str, level: int = 6) -> bytes:
    """A gzip member with a page's response record, or a revisit of page ``original``."""
    revisit = original != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date)]
    if url:
        fields.append(("WARC-Target-URI", re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url)))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{original}>"), ("WARC-Profile", SAME_PAYLOAD)]
    fields += [("WARC-Payload-Digest", f"sha1:{sha1_base32(payload)}"), ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}


def _parse(data: bytes, at: int) -> tuple[Record, int]:
    """The record at ``at`` and the place after it; ValueError says what is wrong with it."""
    if not VERSION.match(data, at):
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("header not ended")
    fields = _fields(data[at:end])
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start, stop = end + 4, end + 4 + int(fields["content-length"])
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("content length is wrong")
    block = data[start:stop]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != sha1_base32(block):
        raise ValueError("block digest differs")
    http, cut, payload = block.partition(b"\r\n\r\n")
    return Record(fields, _fields(http) if cut else {}, payload if cut else block), stop + 4


def _member(data: bytes, at: int) -> tuple[list[Record], int, str]:
    """The records of the compressed member at ``at``, the place after it, and what is wrong with the rest.

    Of a damaged member, which has no known end, the last record is left out, as
    nothing shows that it is whole; the place is then ``at``. ValueError if there is no record.
    """
    unpacker, content, to, wrong = zlib.decompressobj(31), bytearray(), at, ""
    try:
        while not unpacker.eof and to < len(data):
            # a small first piece, as most false starts fail on it
            piece = data[to : to + (PIECE_BYTES if content else 512)]
            content += unpacker.decompress(piece)
            to += len(piece)
            if not b"WARC/1.".startswith(content[:7]):
                raise ValueError("member holds no record")
    except zlib.error as error:
        wrong = f"member is damaged: {error}"
    if not unpacker.eof:
        wrong = wrong or "member is cut off"
    found = list(read_records(bytes(content))) if content else []
    records = [x for x in found if not isinstance(x, Gap)]
    if wrong:
        del records[-1:]
    wrong = wrong or next((x.reason for x in found if isinstance(x, Gap)), "")
    if not records:
        raise ValueError(wrong or "member holds no record")
    return records, to - len(unpacker.unused_data) if unpacker.eof else at, wrong


def read_records(data: bytes) -> Iterator[Record | Gap]:
    """All valid records of a file, compressed by record, as a whole or not at all, and the gaps between them, in file order.

    A compressed member with valid and damaged records gives the valid ones and
    then a gap that spans the member.
    """
    at, lost, reason = 0, -1, ""
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                records, after, wrong = _member(data, at)
            else:
                record, after = _parse(data, at)
                records, wrong = [record], ""
        except ValueError as error:
            records, after, wrong = [], at, str(error)
        if records and lost >= 0:
            yield Gap(lost, at, reason)
            lost = -1
        yield from records
        if wrong and after > at:
            yield Gap(at, after, wrong)
        elif wrong:
            if lost < 0:
                lost, reason = at, wrong
            following = RECORD_START.search(data, at + 1)
            after = following.start() if following else len(data)
        at = after
    if lost >= 0:
        yield Gap(lost, len(data), reason)


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)`` into archives in ``folder``; returns their paths.

    Of pages with equal payloads of at least ``least`` bytes, that with the
    largest ``page_id`` is the response and the others revisit it. Null html is
    an empty payload. Rows without ``page_id`` are left out, since no record
    could name them; repeated rows are each written.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).filter("page_id is not null")
    digests = pages.select("page_id", F.unhex(F.sha1(F.col("html").cast("binary"))).alias("digest"), F.octet_length("html").alias("size"))
    # the digests meet by content, which may be one for many pages; the pages themselves move by id only
    shared = digests.filter(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("original"), F.min("page_id").alias("first")).filter("first < original")
    revisits = digests.filter(F.col("size") >= least).join(shared, "digest").filter("page_id <> original").select("page_id", "digest", "original").distinct()
    rows = pages.withColumn("digest", F.unhex(F.sha1(F.col("html").cast("binary")))).join(revisits, ["page_id", "digest"], "left")

    def run(batches):
        part, number, records, size = TaskContext.get().partitionId(), 0, [], 0

        def flush():
            path = f"{folder}/pages-{part:06d}-{number:05d}.warc.gz"
            write_whole(path, records)
            return pa.record_batch([pa.array([path])], ["path"])

        for batch in batches:
            for page_id, url, html, original in zip(*(batch.column(c) for c in ("page_id", "url", "html", "original"))):
                page_id, original = page_id.as_py(), original.as_py()
                records.append(page_record(page_id, url.as_py(), html.as_py().encode(), page_id if original is None else original, date))
                size += len(records[-1])
                if size >= FILE_BYTES:
                    yield flush()
                    number, records, size = number + 1, [], 0
        if records:
            yield flush()

    return stored(rows.select("page_id", "url", "html", "original").mapInArrow(run, "path string"), "archive-list")


READ_SCHEMA = """path string, page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long,
    gap_start long, gap_stop long, gap_reason string"""


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives at ``path``, and a row for each byte gap that held none.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload,
    also for revisits, whose stored response header states the length. Gap rows
    have ``gap_start``, ``gap_stop`` and ``gap_reason`` only.
    """
    schema = pa.schema([("path", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("gap_start", pa.int64()), ("gap_stop", pa.int64()), ("gap_reason", pa.string())])
    name = lambda uri: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")) else None

    def row(path, x):
        if isinstance(x, Gap):
            return {"path": path, "gap_start": x.start, "gap_stop": x.stop, "gap_reason": x.reason}
        kind = x.fields.get("warc-type")
        size = int(x.http.get("content-length", 0)) if kind == "revisit" else len(x.payload)
        return {"path": path, "page_id": name(x.fields.get("warc-record-id")), "url": x.fields.get("warc-target-uri"), "payload_bytes": size,
                "payload_digest": x.fields.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit" else sha1_base32(x.payload),
                "record_type": kind, "refers_to": name(x.fields.get("warc-refers-to"))}

    def run(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = [row(path, x) for x in read_records(read_whole(path))]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spread_files(archives.select("path")).mapInArrow(run, READ_SCHEMA)


def archive_round_trip(pages: DataFrame, least: int = 0) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and list what reading them back finds."""
    return read_archives(write_archives(pages, work_dir(pages.sparkSession, "archives"), least))

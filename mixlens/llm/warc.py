"""WARC archives: writing pages with revisit records, and a reader that salvages damaged files.

Every record is a gzip member of its own; the reader also takes plain records.  Where a member or
record fails its checks, the reader searches for the next valid member or version line, goes on
from there, and returns the bytes in between as a gap.  Files are read in byte ranges: a range
owns the records that begin in it and the gaps behind them, so large archives are read in parallel.
Digests are checked by the algorithm that they name; where it is unknown, the lengths alone decide.

Pages with equal payloads of ``min_revisit`` bytes or more are stored once, under the smallest
page id; the others point to it.  A null payload is empty.  Rows without an id, and repeated ids
with equal payloads, are stored in full.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixlens.llm.files import create, new_folder, open_file, spread
from mixlens.sources.sinks import materialize

CHUNK = 1 << 18
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
ALGORITHMS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One WARC record; ``first`` names the page that a revisit repeats."""
    name = "" if page_id is None else page_id
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http + (payload if first is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if first is None else [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, min_revisit: int = 100, date: str = "2024-01-01T00:00:00Z", level: int = 1) -> DataFrame:
    """Write one archive per task and return the table of files: ``path`` and ``bytes``."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))  # strings are UTF-8 already
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    repeated = materialize(
        digests.where(F.col("size") >= min_revisit)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first"),
        "repeated-payloads",
    )
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    folder = new_folder(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size, out = None, 0, None
        for batch in batches:
            for page_id, url, body, digest, first in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if out is None:
                    path, out = create(folder, ".warc.gz")
                same = first is None or page_id is None or page_id == first
                member = gzip.compress(record(page_id, url, body, digest, None if same else first, date), level, mtime=0)
                size += out.write(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "bytes": [size]})

    joined = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", "first")
    return materialize(joined.mapInArrow(write, "path string, bytes long"), "archive-files")


class Archive:
    """A window on a file that moves forward with the reader."""

    def __init__(self, file):
        self.file, self.start, self.data, self.size = file, 0, b"", file.size()

    def at(self, place: int, length: int) -> memoryview:
        """Up to ``length`` bytes from ``place``; fewer only at the end of the file."""
        if place < self.start or min(place + length, self.size) > self.start + len(self.data):
            self.file.seek(place)
            self.start, self.data = place, self.file.read(max(length, 16 * CHUNK))
        return memoryview(self.data)[place - self.start :][:length]

    def member(self, place: int) -> tuple[bytes, int] | None:
        """The unpacked gzip member at ``place`` and where it ends, if its checksum holds."""
        unpack, parts, here = zlib.decompressobj(31), [], place
        try:
            while not unpack.eof:
                if not (chunk := self.at(here, CHUNK)):
                    return None
                parts.append(unpack.decompress(chunk))
                here += len(chunk)
        except zlib.error:
            return None
        return b"".join(parts), here - len(unpack.unused_data)

    def plain(self, place: int) -> tuple[bytes, int] | None:
        """The plain record at ``place`` and where it ends."""
        head, length = b"", CHUNK
        while b"\r\n\r\n" not in head:
            if len(head) == self.size - place or length > 64 * CHUNK:
                return None
            head, length = bytes(self.at(place, length)), 2 * length
        found = re.search(rb"(?i)\r\ncontent-length: *(\d+) *\r\n", head)
        if not found:
            return None
        end = place + head.index(b"\r\n\r\n") + 8 + int(found[1])
        return (bytes(self.at(place, end - place)), end) if end <= self.size else None

    def record(self, place: int) -> tuple[dict, int] | None:
        """The valid record at ``place`` as a row, and where the next one begins."""
        begin = bytes(self.at(place, 10))
        found = self.member(place) if begin[:3] == b"\x1f\x8b\x08" else self.plain(place) if START.match(begin) else None
        row = found and parse(found[0])
        return (row | {"offset": place, "length": found[1] - place}, found[1]) if row else None

    def search(self, place: int, end: int) -> tuple[int, tuple[dict, int] | None]:
        """The first place from ``place`` and before ``end`` where a valid record begins."""
        while place < end:
            block = bytes(self.at(place, CHUNK))
            for m in START.finditer(block):
                if place + m.start() < end and (found := self.record(place + m.start())):
                    return place + m.start(), found
            place += max(1, len(block) - 9) if len(block) == CHUNK else max(1, len(block))
        return end, None

    def rows(self, start: int, end: int) -> Iterator[dict]:
        """The records that begin in the range, and the gaps behind them; a gap belongs to the record before it."""
        place, found = (0, self.record(0)) if start == 0 else self.search(start, end)
        if start and found is None:
            return
        while place < self.size:
            if found is None:
                there, found = self.search(place + 1, self.size)
                yield {"kind": "gap", "offset": place, "length": there - place}
                place = there
            if place >= end or found is None:
                return
            yield found[0]
            place = found[1]
            found = self.record(place)


def joined_chunks(payload: bytes) -> bytes:
    """A payload sent in chunks, without their size lines; as far as they can be read."""
    parts, place = [], 0
    while (line := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(payload, place)) and (size := int(line[1], 16)):
        parts.append(payload[line.end() : line.end() + size])
        place = line.end() + size + 2
    return b"".join(parts)


def holds(label: str, payload: bytes) -> bool:
    """Whether a digest such as ``sha1:`` with base32, or ``sha256:`` with hex, is that of the payload."""
    name, _, value = label.partition(":")
    name = name.strip().lower().replace("-", "")
    if name not in ALGORITHMS:
        return True
    digest, value = hashlib.new(name, payload, usedforsecurity=False).digest(), value.strip()
    if len(value) == 2 * len(digest):
        return value.lower() == digest.hex()
    return value.rstrip("=") in (base64.b64encode(digest).decode().rstrip("="), base64.urlsafe_b64encode(digest).decode().rstrip("=")) or (
        value.rstrip("=").upper() == base64.b32encode(digest).decode().rstrip("=")
    )


def parse(data: bytes) -> dict | None:
    """The fields and payload of a record, or None if its lengths or its digest don't hold."""
    head, gap, body = data.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"WARC/1."):
        return None
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    length = fields.get("content-length", "")
    if not length.isdigit() or len(body) != int(length) + 4 or not body.endswith(b"\r\n\r\n"):
        return None
    http, payload = b"", body[:-4]
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    label, kind = fields.get("warc-payload-digest", ""), fields.get("warc-type")
    size = len(payload)
    if kind == "revisit":
        declared = re.search(rb"(?i)content-length: *(\d+)", http)
        size = int(declared[1]) if declared else None
    elif not holds(label, payload):
        # Crawlers differ in whether they take the digest before or after chunks are joined.
        if not re.search(rb"(?i)\r\ntransfer-encoding:[^\r]*chunked", http) or not holds(label, joined_chunks(payload)):
            return None
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return {
        "kind": kind,
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": label.removeprefix("sha256:"),
        "refers_to": page("warc-refers-to"),
        "payload": payload,
    }


ROWS = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("kind", pa.string()),
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def read_archives(files: DataFrame, payloads: bool = True, range_bytes: int = 32 << 20) -> DataFrame:
    """Records and gaps (``kind`` 'gap') of the archives in ``files`` (``path``, ``bytes``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                rows, held = [], 0
                with open_file(path) as file:
                    for row in Archive(file).rows(start, start + range_bytes):
                        row["path"] = path
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        held += len(row.get("payload") or b"") + 200
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, ROWS)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, ROWS)

    starts = files.select("path", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(range_bytes))).alias("start"))
    types = "path string, offset long, length long, kind string, page_id long, url string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return spread(starts).mapInArrow(read, types)

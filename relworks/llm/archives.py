"""Web archives: WARC records in ZIP packages.

A package holds, both stored without compression, ``archive/data.warc.gz``, whose records are
gzip members of their own, and ``indexes/index.jsonl`` with the place of each. A reader finds all
archives and indexes in the ZIP directory (ZIP64 included), whatever their names, and reads single
records by their byte ranges; archives that no index names are read from start to end. Nothing is
extracted. Packages are written and read by Spark's own file formats, so they can lie in
any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.llm.common import small, written
from relworks.session import run_dir
from relworks.sources.tables import read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: A package is closed at this size; payloads from this size on are stored once.
PACKAGE_BYTES, STORED_ONCE = 16 << 20, 1000
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


class Member(NamedTuple):
    start: int
    size: int


def members(read: Callable[[int, int], bytes], size: int) -> dict[str, Member]:
    """Where the data of each stored member of a ZIP file lies. ``read`` gives the bytes at an
    offset; ``size`` is the file's. Compressed members are left out, as they have no ranges."""
    tail_at = max(0, size - 65_557)
    tail = bytes(read(tail_at, size - tail_at))
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        sign, _, wide_at = struct.unpack("<4sIQ", read(tail_at + at - 20, 16))
        if sign == b"PK\6\7":
            count, length, start = struct.unpack_from("<QQQ", read(wide_at, 56), 32)
    directory, found, at = bytes(read(start, length)), {}, 0
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, end = at + 46 + n_name, at + 46 + n_name + n_extra
        while extra + 4 <= end:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # ZIP64: only the values that don't fit their fields, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + n
        if method == 0:
            n_name, n_extra = struct.unpack("<HH", read(header + 26, 4))  # these may differ from the directory's
            found[name] = Member(header + 30 + n_name + n_extra, full)
        at = end + n_comment
    return found


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "")[10:-1]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record: a response with its payload, or a revisit that refers to the page that has it."""
    payload = payload or b""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        body += payload
    else:
        lines += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def places(read: Callable[[int, int], bytes], found: dict[str, Member]) -> Iterator[Member]:
    """Where each record of a package lies.

    An index has a line for each record, whose JSON part gives filename (of the archive), offset and
    length. It may be left out where the package has one archive only."""
    archives = {name.removeprefix("archive/"): member for name, member in found.items() if name.startswith("archive/") and name.endswith(".gz")}
    indexed, listed = set(), set()
    for name, index in found.items():
        if not name.startswith("indexes/") or name.endswith((".gz", ".idx")):
            continue
        for line in bytes(read(*index)).splitlines():
            entry = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
            archive = entry.get("filename", next(iter(archives)) if len(archives) == 1 else None)
            if "offset" in entry and archive in archives:
                place = Member(archives[archive].start + int(entry["offset"]), int(entry["length"]))
                if place not in listed:  # several indexes may list a record
                    yield place
                listed.add(place)
                indexed.add(archive)
    for name, (start, size) in archives.items():
        end = start + size
        while name not in indexed and start < end:
            yield (place := Member(start, _packed_length(read, start, end)))
            start += place.size


def _packed_length(read: Callable[[int, int], bytes], start: int, end: int) -> int:
    """How long the gzip member at ``start`` is."""
    unpack, at = zlib.decompressobj(31), start
    while not unpack.eof:
        if at >= end:
            raise ValueError("an archive ends within a record")
        part = read(at, min(1 << 16, end - at))
        unpack.decompress(part)
        at += len(part) - len(unpack.unused_data)
    return at - start


def parse(data: bytes) -> dict | None:
    """The values of one record, by the column names of ``RECORDS``; None if it is neither a response nor a revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "refers_to": _page(fields.get("WARC-Refers-To")), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if kind == "response" else None}


def _package(data: list[bytes], index: list[str]) -> bytes:
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        package.writestr(zipfile.ZipInfo(DATA), b"".join(data))
        package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
        package.comment = b"\n"
    return file.getvalue()


def write_archives(pages: DataFrame, location: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to packages in a new folder.

    Of pages with equal html of at least 1000 bytes that with the largest page_id is a response, the
    others revisit it; rows that repeat that page_id are responses too. Null html is empty. Rows with
    a null page_id never stand for others. An empty table gives no package.
    """
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"))
    stored = (rows.where(F.octet_length("html") >= STORED_ONCE).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").select(F.col("digest").alias("same"), "stored"))
    stored = written(stored, "archives")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to")
    rows = rows.join(small(stored, stored.count()), F.col("digest") == F.col("same"), "left").select("page_id", "url", "html", "digest", refers)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, index, size = [], [], 0
        for batch in batches:
            for page_id, url, payload, digest, refers_to in zip(*(column for column in batch.columns)):
                whole = record(page_id.as_py(), url.as_py(), payload.as_py(), digest.as_py(), refers_to.as_py(), date)
                squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
                data.append(squeeze.compress(whole) + squeeze.flush())
                index.append(json.dumps({"id": page_id.as_py(), "filename": DATA.removeprefix("archive/"), "offset": size, "length": len(data[-1])}))
                size += len(data[-1])
                if size >= PACKAGE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([_package(data, index)[:-1]], pa.binary())], ["package"])
                    data, index, size = [], [], 0
        if data:
            yield pa.RecordBatch.from_arrays([pa.array([_package(data, index)[:-1]], pa.binary())], ["package"])

    # The text format writes a string's bytes as they are, then a line break: the package's comment.
    packages = rows.mapInArrow(pack, "package binary").select(F.col("package").cast("string"))
    packages.write.option("maxRecordsPerFile", 1).option("compression", "none").text(location)


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """All records of the packages in a folder (see ``RECORDS``); a revisit has no payload, but the
    digest and length of the payload that it refers to. Records of other kinds are passed over."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for content in (x for batch in batches for x in batch["content"]):
            file = memoryview(content.as_buffer())
            if not len(file):
                continue

            def read(start: int, n: int) -> memoryview:
                return file[start:start + n]

            found = []
            for place in places(read, members(read, len(file))):
                values = parse(zlib.decompress(read(*place), 31))
                found += [values] if values else []
                if len(found) == 1000:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found = []
            yield pa.RecordBatch.from_pylist(found, schema)

    return spark.read.format("binaryFile").load(location).select("content").mapInArrow(records, RECORDS)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to archives and read back what each record says."""
    location = run_dir(spark, "archives") + "/packages"
    write_archives(read_table(spark, base, "pages"), location)
    return read_archives(spark, location).drop("payload")

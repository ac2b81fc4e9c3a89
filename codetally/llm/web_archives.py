"""Web archives in ZIP packages: written per task, read back by byte ranges.

A package holds ``archive/data.warc.gz``, one compressed member per record, and
``indexes/index.cdxj`` with each record's place.  Both are stored, not packed
again, so a reader finds them in the ZIP directory and then fetches single
records from the package without unpacking it.  Packages from elsewhere may hold
several archives and indexes, under any names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.session import bounded_broadcast, new_work_dir, write_table
from codetally.sources.tables import read_table

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
# Compressed bytes of records that one task reads back.
TASK_BYTES = 8 << 20

WRITTEN = "archive STRING, records BIGINT"
PLACES = "archive STRING, start BIGINT, length BIGINT"
READ = "page_id BIGINT, url STRING, payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT, payload BINARY"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digests(html: Column | str) -> Column:
    @F.arrow_udf("STRING")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([payload_digest((t.as_py() or "").encode()) for t in texts], pa.string())

    return digest(html)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit has the response's head but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(body)}",
    ]
    if url is not None:  # characters that would end the line are escaped
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, out_dir: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) and return the table of packages.

    Of equal payloads of at least ``min_revisit_bytes``, the smallest page_id is
    a response and the others revisit it; repeated rows of that page_id are all
    responses.  Null payloads are empty.  Each attempt of a task writes its own
    package, and only those of finished tasks are in the returned table."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{out_dir}/packages/{uuid.uuid4().hex}.wacz"
        system, inner = fs.FileSystem.from_uri(path)
        system.create_dir(inner.rpartition("/")[0], recursive=True)
        lines, at = [], 0
        with system.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for i in range(len(batch)):
                        row = {name: batch[name][i].as_py() for name in batch.schema.names}
                        record = gzip.compress(_record(
                            row["page_id"], row["url"], (row["html"] or "").encode(), row["digest"], row["response_id"],
                            row["revisit"]), 1, mtime=0)
                        records.write(record)
                        lines.append(json.dumps({"filename": RECORDS.rpartition("/")[2], "offset": at, "length": len(record)}))
                        at += len(record)
            package.writestr(INDEX, "\n".join(lines))
        yield pa.RecordBatch.from_pydict({"archive": [path], "records": [len(lines)]})

    rows = pages.select("page_id", "url", "html", _digests("html").alias("digest"))
    # Only payloads that occur more than once; a digest may be that of very many pages.
    responses = rows.groupBy("digest").agg(F.min("page_id").alias("response_id"), F.count("*").alias("pages")).where("pages > 1")
    large = F.octet_length(F.coalesce("html", F.lit(""))) >= min_revisit_bytes
    revisit = large & F.col("response_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    known = rows.join(bounded_broadcast(responses.drop("pages")), "digest", "left").withColumn("revisit", revisit)
    return write_table(known.mapInArrow(write, WRITTEN), f"{out_dir}/written")


def _field(extra: bytes, values: list[int]) -> list[int]:
    """Replace 32-bit values that are full by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def stored_members(file: io.IOBase, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member, by the central directory."""

    def read(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_at = max(0, size - 65_557 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide_at, = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", read(wide_at, 56), 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        full, packed, header = _field(extra, [full, packed, header])
        if method == 0:
            sizes = struct.unpack("<HH", read(header + 26, 4))
            members[name] = (header + 30 + sum(sizes), packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def record_places(file: io.IOBase, start: int, length: int) -> Iterator[tuple[int, int]]:
    """Start and length of each compressed record of an archive without an index,
    found by reading it through."""
    at, end = start, start + length
    while at < end:
        unpacker, read = zlib.decompressobj(31), at
        while not unpacker.eof:
            file.seek(read)
            part = file.read(min(1 << 20, end - read))
            if not part:
                raise ValueError("an archive ends inside a record")
            unpacker.decompress(part)
            read += len(part)
        read -= len(unpacker.unused_data)
        yield at, read - at
        at = read


def package_records(file: io.IOBase, size: int) -> list[tuple[int, int]]:
    """Start and length of every record of all stored archives of a package: those
    that its indexes list, and all of an archive that no index names."""
    members = stored_members(file, size)
    archives = {name.rpartition("/")[2]: place for name, place in members.items() if name.startswith("archive/") and name.endswith(".gz")}
    found: dict[str, set[tuple[int, int]]] = {}
    for name, (start, length) in members.items():
        if name.startswith("indexes/") and name.endswith((".cdxj", ".cdx")):
            file.seek(start)
            for line in file.read(length).splitlines():
                if b"{" in line:  # a key and a time may come first
                    entry = json.loads(line[line.index(b"{"):])
                    found.setdefault(entry["filename"].rpartition("/")[2], set()).add((int(entry["offset"]), int(entry["length"])))
    places = []
    for name, (start, length) in archives.items():
        listed = sorted(found.get(name, ()))
        places += [(start + at, n) for at, n in listed] or record_places(file, start, length)
    return places


def _parse(record: bytes) -> dict:
    head, _, body = record.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    payload, http = body[:int(fields["content-length"])], b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"

    def page(name: str) -> int | None:
        number = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return number and int(number[1])

    url = fields.get("warc-target-uri")
    size = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    return {
        "page_id": page("warc-record-id"),
        "url": url and re.sub(r"%([01][0-9A-F]|20|25|7F)", lambda m: chr(int(m[1], 16)), url),
        "payload_bytes": (size and int(size[1])) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to") if revisit else None,
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, work_dir: str) -> DataFrame:
    """Every record of the packages named in ``archive`` (see ``READ``); ``page_id``
    is null for records that ``write_archives`` did not write.

    The directories are read first.  The records' places are then dealt out by
    their size, so that one large package is read by many tasks."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                system, inner = fs.FileSystem.from_uri(path)
                with system.open_input_file(inner) as file:
                    places = package_records(file, file.size())
                yield pa.RecordBatch.from_arrays([
                    pa.array([path] * len(places), pa.string()), pa.array([at for at, _ in places], pa.int64()),
                    pa.array([n for _, n in places], pa.int64())], names=["archive", "start", "length"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        path, file = None, None
        for batch in batches:
            for at in range(0, len(batch), 200):
                found = []
                for row in batch.slice(at, 200).to_pylist():
                    if row["archive"] != path:
                        path = row["archive"]
                        system, inner = fs.FileSystem.from_uri(path)
                        file = system.open_input_file(inner)
                    file.seek(row["start"])
                    found.append(_parse(gzip.decompress(file.read(row["length"]))))
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    places = write_table(archives.select("archive").mapInArrow(locate, PLACES), f"{work_dir}/places")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    dealt = places.repartitionByRange(tasks, "archive", "start").sortWithinPartitions("archive", "start")
    return dealt.mapInArrow(fetch, READ)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, and list the records read back."""
    work_dir = new_work_dir(spark, "archived_pages")
    written = write_archives(read_table(spark, tables_dir, "pages"), work_dir)
    return read_archives(written, work_dir).drop("payload", "url")

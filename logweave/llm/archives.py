"""Write pages as WARC records into ZIP-packaged archives, and read records back by range.

An archive is a ZIP file with two stored members: the WARC data, one gzip
member per record, and an index with each record's place in it.  The reader
parses the ZIP directory at the file's end (the 64-bit form too), finds where
the stored members lie, and reads ranges of records from there; nothing is
extracted.  A payload that occurs on several pages is stored once; the other
pages get revisit records that name the page holding it.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.tables import stored
from logweave.session import cut_lineage, new_work_dir
from logweave.sources.tables import read_table

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/records.jsonl"

#: A task starts a new archive when the current one holds this many bytes.
ARCHIVE_BYTES = 1 << 30

#: Records read together, in bytes of the archive.
RANGE_BYTES = 4 << 20

#: Bytes handed to the unpacker at once.
STEP = 1 << 16

#: Fetch time written to every record: the pages carry none.
DATE = "1970-01-01T00:00:00Z"

#: Holds an address, wholly escaped, that cannot stand in a URI as it is.
EXACT_ADDRESS = "X-Exact-Address"

RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


#: Compressed bytes that one task reads back, about.
BYTES_PER_TASK = 4_000_000


def make_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload if another page holds it.

    Escapes in the address stay as they are.  An address with characters that a URI may not hold is
    escaped for other readers, and a header of our own keeps its exact text.
    """
    page = "" if page_id is None else page_id
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {DATE}",
             f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        address = quote(url, safe=":/?#[]@!$&'()*+,;=-._~%")
        lines.append(f"WARC-Target-URI: {address}")
        if address != url:
            lines.append(f"{EXACT_ADDRESS}: {quote(url, safe="")}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode() + body + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split("\r\n")[1:])


def read_record(record: bytes) -> tuple:
    """A record's fields in the order of ``RECORD``.  A stored payload must match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: warc.get(name, "")[len("<urn:page:"):-1]
    page = lambda name: int(number(name)) if number(name) else None
    url = unquote(warc[EXACT_ADDRESS]) if EXACT_ADDRESS in warc else warc.get("WARC-Target-URI")
    stated, kind = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"]
    if kind == "response" and digest(payload) != stated:
        raise ValueError(f"the payload of page {page('WARC-Record-ID')} does not match its digest")
    size = int(_headers(http)["Content-Length"])
    return page("WARC-Record-ID"), url, kind, page("WARC-Refers-To"), size, stated, payload if kind == "response" else None


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace(":/", ":///", 1))


def write_archive(folder: str, records: Iterator[tuple[int, bytes]]) -> tuple[str, bool]:
    """Fill one archive from page ids and records; its name, and whether records may be left."""
    system, path = _open_folder(folder)
    system.create_dir(path)
    name, index, size = f"{uuid.uuid4().hex}.zip", [], 0
    with system.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(DATA_MEMBER, "w", force_zip64=True) as data:
            for page_id, record in records:
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                packed = packer.compress(record) + packer.flush()
                data.write(packed)
                index.append(json.dumps([page_id, size, len(packed)]))
                size += len(packed)
                if size >= ARCHIVE_BYTES:
                    break
        archive.writestr(INDEX_MEMBER, "\n".join(index))
    return name, size >= ARCHIVE_BYTES


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Place and length of every stored member, from the directory at the end of a ZIP file."""
    size = file.size()
    tail_at = max(0, size - 66_000)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":  # 64-bit directory
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, at + 20)
        place, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_len].decode()
        extra, stop = at + 46 + name_len, at + 46 + name_len + extra_len
        while extra < stop:
            tag, n = struct.unpack_from("<HH", directory, extra)
            if tag == 1:  # 64-bit values, only of the fields that overflow, in this order
                values = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                plain, packed, place = (next(values) if v == 0xFFFFFFFF else v for v in (plain, packed, place))
            extra += 4 + n
        at = stop + note_len
        if method == 0:
            file.seek(place)
            own_name, own_extra = struct.unpack_from("<HH", file.read(30), 26)
            found[name] = (place + 30 + own_name + own_extra, packed)
    return found


def record_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Ranges of whole records by the archive's index, each of about RANGE_BYTES."""
    members = stored_members(file)
    data, (at, length) = members[DATA_MEMBER][0], members[INDEX_MEMBER]
    file.seek(at)
    start = stop = 0
    for line in file.read(length).splitlines():
        _, offset, size = json.loads(line)
        stop = offset + size
        if stop - start >= RANGE_BYTES:
            yield data + start, stop - start
            start = stop
    if stop > start:
        yield data + start, stop - start


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` below ``folder``; the names of the finished archives.

    Of equal payloads of at least ``least_revisit_bytes``, the page with the smallest id holds the
    payload and the others refer to it.  A null payload is empty.  Files of failed task attempts
    may stay in the folder but are not among the names, so each record is in exactly one named archive.
    """
    payloads = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
                            ).withColumn("digest", F.sha2("payload", 256))
    holders = payloads.groupBy("digest").agg(F.min("page_id").alias("holder"))
    refers = F.when((F.length("payload") >= least_revisit_bytes) & (F.col("holder") != F.col("page_id")), F.col("holder"))
    rows = payloads.join(holders, "digest").select("page_id", "url", "payload", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((page_id, make_record(page_id, url, payload, refers_to)) for batch in batches
                   for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        first = next(records, None)
        while first is not None:
            name, _ = write_archive(folder, _chain(first, records))
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])
            first = next(records, None)

    return cut_lineage(rows.mapInArrow(run, "archive string"))


def _chain(first: tuple[int, bytes], rest: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
    yield first
    yield from rest


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the named archives: page, address, type, payload and what it refers to."""
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_file(f"{path}/{name}") as file:
                    found = list(record_ranges(file))
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(found), pa.string()), pa.array([a for a, _ in found], pa.int64()),
                    pa.array([n for _, n in found], pa.int64())], ["archive", "start", "length"])

    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [field.split()[0] for field in RECORD.split(", ")]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)
        for batch in batches:
            for name, start, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(f"{path}/{name}") as file:
                    file.seek(start)
                    packed = file.read(length)
                rows, at = [], 0
                while at < length:
                    unpacker, record = zlib.decompressobj(31), b""
                    while not unpacker.eof:
                        step = packed[at:at + STEP]
                        record += unpacker.decompress(step)
                        at += len(step) - len(unpacker.unused_data)
                    rows.append(read_record(record))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    places = stored(archives.mapInArrow(ranges, "archive string, start long, length long"))
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_TASK + 1
    return places.repartition(tasks, "archive", "start").mapInArrow(records, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into archives in the shared work folder and read every record back."""
    folder = new_work_dir(spark, "archives")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Web archives: writing and reading WARC files, one gzip member per record.

The writer stores each distinct payload once; later copies become ``revisit``
records that refer to the first. The reader goes through a file from its
start with a bounded buffer: it decompresses one member after the other, frames
records by their content length and checks their digests.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wholesail.catalog import fresh_folder
from wholesail.llm.tables import small_side, stored

DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
READ_BYTES = 1 << 20
# A file is closed when it reaches this size.
FILE_BYTES = 256 << 20

RECORDS = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def record_bytes(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member. A revisit has headers only."""
    http = HTTP % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {DATE}",
        *([] if url is None else [f"WARC-Target-URI: {''.join(c if c > ' ' else f'%{ord(c):02X}' for c in url)}"]),
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record. Raises ``ValueError`` if a record is
    cut short, badly framed or doesn't match its block digest."""
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        member, unpacker = bytearray(), zlib.decompressobj(31)
        while not unpacker.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("the file ends inside a record")
            member += unpacker.decompress(rest)
            rest = unpacker.unused_data
        head, found, body = bytes(member).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers.get("Content-Length", -1))
        if not found or not version.startswith("WARC/") or size < 0 or body[size:] != b"\r\n\r\n":
            raise ValueError("a record's length doesn't fit its content")
        block = body[:size]
        if headers["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"the digest of {headers['WARC-Record-ID']} doesn't fit its content")
        yield headers, block


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", min_bytes: int = 100) -> DataFrame:
    """Write a record for each page into files in ``folder``; returns the
    table of files (``file, records``).

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is stored in full. Ids are unique and not null; a null
    payload counts as empty, and a null address is left out of its record. A
    task that runs again writes new files; only those of the attempt that
    counts are in the table, which is the one list of what belongs to the
    archive.
    """
    pages = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.coalesce(payload_column, F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    several = (
        pages.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    marked = pages.join(small_side(stored(several, "repeated-payloads")), "digest", "left")
    refers = F.when(F.col("first_id") != F.col("id"), F.col("first_id")).cast("string")
    rows = marked.select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        out, name, count = None, "", 0
        done = lambda: pa.RecordBatch.from_pydict({"file": [name], "records": [count]})
        for batch in batches:
            for at in range(len(batch)):
                id_, url, payload, digest, refers_to = (c[at].as_py() for c in batch.columns)
                if out is None:
                    name, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(record_bytes(id_, url, payload, digest, refers_to))
                count += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()

    return stored(rows.mapInArrow(write, "file string, records long"), "archive-files")


def read_archives(spark: SparkSession, folder: str, files: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the listed files. Payload digests are checked; the
    payload of a revisit is null, and its size is the one its headers name."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
        page = lambda x: None if x is None else x.removeprefix("<urn:page:").removesuffix(">")
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for headers, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        full = headers["WARC-Type"] == "response"
                        if full and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                            raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't fit its digest")
                        rows.append((
                            page(headers["WARC-Record-ID"]), headers["WARC-Type"], headers.get("WARC-Target-URI"),
                            page(headers.get("WARC-Refers-To")), digest, size, payload if full and with_payload else None,
                        ))
                        held += len(payload)
                        if held > 8 * READ_BYTES or len(rows) == 5000:
                            yield _batch(rows, names)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    # A task for each file, as files are large.
    listed = files.select("file").repartition(max(1, files.count()), "file")
    return listed.mapInArrow(read, RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive pages (``page_id, url, html``) and list what the archives say."""
    folder = fresh_folder(spark, "archives")
    if "://" not in folder:
        folder = folder.replace("file:", "")
        folder = f"file://{folder}"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    files = write_archives(pages, folder)
    return read_archives(spark, folder, files, with_payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )

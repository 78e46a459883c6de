"""Web archives (WARC): write pages, repair compression, and read records by offset.

An archive compressed as one gzip stream can only be read from its beginning.
The normalizer inflates such a stream once and writes every record as a gzip
member of its own, with an index beside it that names each record's offset and
length. A reader then fetches single records.

Files are written to a folder that all executors share. Each attempt of a task
writes files with names of their own, and only those of successful attempts are
passed on, so a repeated task leaves no damaged or double archive in use.
"""

from __future__ import annotations

import gzip
import io
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrank.llm import tables, words
from sessionrank.session import run_dir

# Uncompressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"


def payload_digest(payload: bytes) -> str:
    """The base32 SHA-1 that archives use."""
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's response, or a revisit of the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or f'{_ID}{page_id}', safe='%/:=&?~#+!$,;@()*[]')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head[5:5] = [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """Headers by lower-case name, head as written, and block of the next record; None at the end.

    A stream that ends within a record is an error.
    """
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
    head, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise ValueError("the archive ends within a record's head")
        head.append(line)
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    size = int(fields["content-length"])
    block = stream.read(size)
    if len(block) < size:
        raise ValueError("the archive ends within a record's block")
    return fields, b"".join([*head, line]), block


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest ``page_id`` of an equal payload, if that is another page.

    Payloads smaller than ``least_bytes`` refer to none.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    ).withColumn("digest", F.sha1("html"))
    copies = (
        pages.where(F.octet_length("html") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    refers_to = F.when((F.col("first") != F.col("page_id")), F.col("first"))
    return pages.join(tables.stored(copies, "first-copies"), "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))


def write_monolithic(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as archives of one gzip stream each; return their paths as ``archive``.

    ``pages`` needs ``page_id``, ``url``, ``html`` and ``refers_to``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        done, raw, out, size = [], None, None, 0
        for batch in batches:
            for part in words.slices(batch, "html"):
                for page_id, url, html, refers_to in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to")), strict=True):
                    if out is None:
                        done.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
                        raw = files.open_output_stream(done[-1], compression=None)
                        out, size = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1), 0
                    size += out.write(record(page_id, url, html.encode(), refers_to, date))
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        raw.close()
                        out = None
        if out is not None:
            out.close()
            raw.close()
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["archive"])

    return tables.stored(pages.mapInArrow(rows, "archive string"), "archives")


def normalize(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives so that every record is a gzip member of its own.

    ``archives`` has the paths of gzip files as ``archive``. Each is inflated
    once, record by record, whatever members it had. Returns the new paths as
    ``archive``; the index beside each, ``<archive>.idx``, has a line for each
    record with offset, compressed length and record id, separated by tabs.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                name, offset = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                with (
                    files.open_input_stream(path, compression=None) as raw,
                    io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) as stream,
                    files.open_output_stream(name, compression=None) as out,
                    files.open_output_stream(f"{name}.idx", compression=None) as index,
                ):
                    while (found := read_record(stream)) is not None:
                        fields, head, block = found
                        member = gzip.compress(head + block + b"\r\n\r\n", 6, mtime=0)
                        out.write(member)
                        index.write(f"{offset}\t{len(member)}\t{fields['warc-record-id']}\n".encode())
                        offset += len(member)
                yield pa.RecordBatch.from_arrays([pa.array([name])], names=["archive"])

    # A task for each archive, since they are large.
    return tables.stored(archives.repartition(max(1, archives.count()), "archive").mapInArrow(rows, "archive string"), "normalized")


def read_pages(archives: DataFrame, folder: str) -> DataFrame:
    """The records of normalized archives, each read at the offset that the index names.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and the ``payload`` (null for revisits, whose size and digest
    are those of the page they refer to). A damaged payload is an error.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                with files.open_input_stream(f"{path}.idx", compression=None) as index:
                    entries = [line.split(b"\t") for line in index.read().splitlines()]
                with files.open_input_file(path) as archive:
                    for start in range(0, len(entries), 64):
                        found = []
                        for offset, length, _ in entries[start : start + 64]:
                            archive.seek(int(offset))
                            found.append(_page(gzip.decompress(archive.read(int(length)))))
                        yield pa.RecordBatch.from_pylist(found, schema=_PAGE)

    return archives.mapInArrow(rows, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


_PAGE = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def _page(member: bytes) -> dict:
    fields, _, block = read_record(io.BytesIO(member))
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"damaged payload in {fields['warc-record-id']}")
    return {
        "page_id": int(fields["warc-record-id"].strip("<>").removeprefix(_ID)),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": int(fields["warc-refers-to"].strip("<>").removeprefix(_ID)) if revisit else None,
        "payload": None if revisit else payload,
    }


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page of ``pages``, normalize the archives, and report what they hold."""
    folder = run_dir(spark, "warc")
    raw = write_monolithic(with_first_copies(tables.read(spark, tables_dir, "pages")), f"{folder}/streams")
    return read_pages(normalize(raw, f"{folder}/records"), folder).drop("payload")

"""Web archives (WARC) compressed with a Zstandard dictionary of their own.

Each archive begins with a skippable frame that holds a dictionary built from its first
records. Every record is a frame of its own, so a reader can start at any of them. Pages
whose content an archive already holds are written as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.llm.tables import pages, saved, utf8_bytes
from promolake.settings import new_run_folder

#: The frame type that archive readers know to hold the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: Text that the dictionary is built from, and the most text in one archive.
SAMPLE_BYTES = 1 << 20
#: Longer records are several samples, since a dictionary is not built from a few.
PIECE_BYTES = 16 << 10
ARCHIVE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One archive record: a response with its payload, or a revisit without."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records share; None if they are too short."""
    pieces = [item[at : at + PIECE_BYTES] for item in records for at in range(0, len(item), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=512, d=8)
    except zstandard.ZstdError:
        return None


def write_archive(folder: str, records: Iterator[bytes]) -> tuple[str, int, int]:
    """Write one archive; returns its path, its records and its size."""
    first, size = [], 0
    for item in records:
        first.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    words = build_dictionary(first)
    packer = zstandard.ZstdCompressor(level=3, dict_data=words) if words else zstandard.ZstdCompressor(level=3)
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    path = f"{root}/{uuid.uuid4().hex}.warc.zst"
    count = 0
    with files.open_output_stream(path, compression=None) as out:
        if words:
            held = words.as_bytes()
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(held)) + held)
        for item in first:
            out.write(packer.compress(item))
            count += 1
        while size < ARCHIVE_BYTES and (item := next(records, None)) is not None:
            out.write(packer.compress(item))
            count += 1
            size += len(item)
        written = out.tell()
    return f"{folder}/{path.rpartition('/')[2]}", count, written


def read_archive(path: str) -> Iterator[tuple]:
    """The records of an archive as (page_id, url, type, refers_to, size, digest, payload).

    Size and digest are those of the full payload, also for revisits, whose payload is
    None. Raises ValueError if a payload does not match its digest.
    """
    files, place = open_folder(path)
    with files.open_input_stream(place, compression=None) as source:
        start = source.read(8)
        magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
        words = None
        if magic == DICTIONARY_FRAME:
            words, start = zstandard.ZstdCompressionDict(source.read(size)), b""
        unpacker = zstandard.ZstdDecompressor(dict_data=words) if words else zstandard.ZstdDecompressor()
        joined = source if not start else io.BytesIO(start + source.read())
        stream = io.BufferedReader(unpacker.stream_reader(joined, read_across_frames=True), 1 << 20)
        page = lambda name: int(name[10:-1]) if name and name[10:-1] else None
        while stream.readline():
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            block = stream.read(int(fields["Content-Length"]))
            stream.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", http)[1])
            digest = base64.b32decode(fields["WARC-Payload-Digest"][5:])
            whole = fields["WARC-Type"] == "response"
            if whole and hashlib.sha1(payload).digest() != digest:
                raise ValueError(f"{path}: the payload of {fields['WARC-Record-ID']} does not match its digest")
            yield (
                page(fields["WARC-Record-ID"]),
                fields.get("WARC-Target-URI"),
                fields["WARC-Type"],
                page(fields.get("WARC-Refers-To")),
                length,
                digest.hex(),
                payload.decode() if whole else None,
            )


def find_revisits(df: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to``: the largest page_id with the same html, for all other such pages.

    It is null for that page, for pages of fewer UTF-8 bytes, and for pages without an id.
    """
    thin = df.where("page_id is not null").select("page_id", F.sha1("html").alias("digest"), utf8_bytes(F.col("html")).alias("size"))
    thin = thin.where(F.col("size") >= least_bytes)
    last = thin.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    repeated = last.where("least < refers_to").drop("least")
    revisits = thin.join(repeated, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    keyed = df.drop("refers_to").withColumn("digest", F.sha1("html"))
    return keyed.join(revisits, ["page_id", "digest"], "left").drop("digest")


def write_archives(df: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url, html and refers_to of all rows as archives in a shared folder.

    Returns path, records and bytes of each archive. Only archives in this list count: a
    task that is run again writes under new names. ``date`` is when the pages were fetched.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            record(*(value.as_py() for value in row), date)
            for batch in batches
            for row in zip(*(batch.column(name) for name in ("page_id", "url", "html", "refers_to")), strict=True)
        )
        for first in rows:
            rest = (item for part in ([first], rows) for item in part)
            path, count, size = write_archive(folder, rest)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count], "bytes": [size]})

    columns = df.select("page_id", "url", "html", "refers_to")
    return saved(columns.mapInArrow(run, "path string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the archives listed in ``path``; ``html`` is null for revisits."""
    names = [*(field.split()[0] for field in RECORD.split(", ")), *(["html"] if payloads else [])]
    schema = RECORD + (", html string" if payloads else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()][: len(names)]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows: list[tuple] = []
                held = 0
                for row in read_archive(path):
                    rows.append(row[: len(names)])
                    held += row[4] if payloads else 100
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return archives.select("path").repartition("path").mapInArrow(run, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read the archives back; one row per record."""
    rows = find_revisits(pages(spark, folder).select("page_id", "url", "html"))
    written = write_archives(rows, new_run_folder(spark, "llm/warc"))
    return read_archives(written, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")

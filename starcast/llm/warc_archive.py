"""Write web pages to dictionary-compressed WARC archives, and read them back.

Each task writes its own ``.warc.zst`` archive: a Zstandard dictionary built from the first
records, held in a leading skippable frame, then every record as a frame of its own, so one
record can be read without the others. Of pages with equal payloads one is archived as a
response and the others as revisits that refer to it.

A task that fails leaves a file that no manifest names; readers follow the manifest.

Defined cases: a null payload is an empty one and a null address is written as
``about:blank``; white space and control characters in an address are percent-encoded; too
few records for a dictionary give an archive without one; an empty table gives no archive.
"""

from __future__ import annotations

import io
import struct
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
RECORD_ID = "urn:page:"
MANIFEST = "archive string, n_records long, n_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: the page with the same payload that is archived in full.

    That is the one with the largest ``page_id``; payloads under ``min_bytes`` never refer.
    """
    payload = F.coalesce("html", F.lit(""))
    keys = pages.where(F.octet_length(payload) >= min_bytes).select("page_id", F.unhex(F.sha1(payload)).alias("digest"))
    repeated = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = keys.join(repeated, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{RECORD_ID}{refers_to}>",
        ]
        payload = b""
    lines.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of at most ``size`` bytes, or none if the samples are too few for one."""
    try:
        return zstandard.train_dictionary(size, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(
    pages: DataFrame, folder: str, dictionary_bytes: int = 1 << 16, sample_bytes: int = 4 << 20, level: int = 6
) -> DataFrame:
    """Write the pages of :func:`with_revisits` under ``folder``; returns the manifest, a row per archive.

    The archives are written when the manifest is, so write it before reading any.
    ``sample_bytes`` bounds the records that are held to build an archive's dictionary.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                yield record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, samples, held = records(batches), [], 0
        for one in source:
            samples.append(one)
            held += len(one)
            if held >= sample_bytes:
                break
        if not samples:
            return
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, n_records = f"{uuid4().hex}.warc.zst", 0
        shared = dictionary(samples, dictionary_bytes)
        packer = zstandard.ZstdCompressor(level=level, dict_data=shared)
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            if shared:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared.as_bytes())
            for part in (samples, source):
                for one in part:
                    out.write(packer.compress(one))
                    n_records += 1
            n_bytes = out.tell()
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "n_records": [n_records], "n_bytes": [n_bytes]})

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, MANIFEST)


def archived_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record of an open archive."""
    start = stream.read(8)
    shared = None
    if len(start) == 8 and (frame := struct.unpack("<II", start))[0] == DICTIONARY_FRAME:
        shared, start = zstandard.ZstdCompressionDict(stream.read(frame[1])), b""
    unpacker = zstandard.ZstdDecompressor(dict_data=shared)
    stream.seek(stream.tell() - len(start))
    lines = io.BufferedReader(unpacker.stream_reader(stream, read_across_frames=True), 1 << 20)
    while lines.readline():
        fields = {}
        while line := lines.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, lines.read(int(fields["Content-Length"]))
        lines.read(4)


def described(fields: dict[str, str], content: bytes) -> tuple:
    """The row of a record: what a revisit leaves out comes from its headers."""
    headers, _, payload = content.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        n_bytes, digest, refers_to = len(payload), b32encode(sha1(payload).digest()).decode(), None
    else:
        n_bytes = int(headers.rpartition(b": ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        refers_to = int(fields["WARC-Refers-To"].strip("<>").removeprefix(RECORD_ID))
    page_id = fields["WARC-Record-ID"].strip("<>").removeprefix(RECORD_ID)
    return None if page_id == "None" else int(page_id), n_bytes, digest, fields["WARC-Type"], refers_to


def read_archives(manifest: DataFrame, rows_per_batch: int = 10_000) -> DataFrame:
    """A row per record of the archives that ``manifest`` names, each archive read by one task."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archives in batches:
            for archive in archives.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                rows = []
                with store.open_input_file(path) as stream:
                    for fields, content in archived_records(stream):
                        rows.append(described(fields, content))
                        if len(rows) == rows_per_batch:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    return manifest.select("archive").repartition("archive").mapInArrow(read, RECORDS)

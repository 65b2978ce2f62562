"""Web archives in WARC format, with a Zstandard dictionary in each file.

Every archive starts with a skippable frame (magic 0x184D2A5D) that holds the dictionary, built
from the archive's own records. Each record is then a frame of its own, so any of them can be
read alone once the dictionary is known. Payloads that occur several times are stored once; the
other pages get a revisit record that names the page with the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from sluice.llm.frames import partitions, read_table
from sluice.session import new_workspace

ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
MAGIC = 0x184D2A5D
#: Payloads of at least this size are stored once.
MIN_REVISIT_BYTES = 0

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``original``, whose payload is left out."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", f"X-Payload-Length: {len(payload)}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = _HTTP + (payload if original is None else b"")
    return "\r\n".join([*head, f"Content-Length: {len(body)}"]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on records spread over the archive (100 times its size); few records serve as they are."""
    total = sum(map(len, records))
    sample = records[::max(1, total // (100 * DICTIONARY_BYTES))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def pack(records: list[bytes]) -> bytes:
    own = build_dictionary(records)
    packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=own)
    content = own.as_bytes()
    return b"".join([struct.pack("<II", MAGIC, len(content)), content, *map(packer.compress, records)])


def unpack(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, payload) of every record of an open archive, read as a stream."""
    magic, size = struct.unpack("<II", archive.read(8))
    if magic != MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    content = archive.read(size)
    own = zstandard.ZstdCompressionDict(content)
    with zstandard.ZstdDecompressor(dict_data=own).stream_reader(archive, read_across_frames=True) as stream:
        held = b""
        while True:
            while b"\r\n\r\n" not in held:
                more = stream.read(1 << 16)
                if not more:
                    if held:
                        raise ValueError("the archive ends inside a record")
                    return
                held += more
            head, _, held = held.partition(b"\r\n\r\n")
            lines = head.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines[1:])
            need, parts, have = int(headers["Content-Length"]) + 4, [held], len(held)
            while have < need:
                parts.append(stream.read(max(1 << 16, need - have)))
                if not parts[-1]:
                    raise ValueError("the archive ends inside a record")
                have += len(parts[-1])
            held = b"".join(parts)
            body, held = held[:need - 4], held[need:]
            yield headers, body.partition(b"\r\n\r\n")[2]


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)

        def save(records: list[bytes]) -> pa.RecordBatch:
            # A name of its own for each attempt: a task that is run again leaves its first files unlisted.
            path = f"{base}/{uuid.uuid4().hex}.warc.zst"
            store.create_dir(base, recursive=True)
            with store.open_output_stream(path, compression=None) as out:
                out.write(pack(records))
            return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(records)], pa.int64())], ["path", "records"])

        held, size = [], 0
        for batch in batches:
            for page_id, url, payload, original in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "original"))):
                held.append(warc_record(page_id.as_py(), url.as_py(), payload.as_py(), original.as_py(), date))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield save(held)
                    held, size = [], 0
        if held:
            yield save(held)
    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a record; returns (path, records) of the archives.

    Null pages have an empty payload. Of pages with the same payload, that with the largest id
    holds it, as does every repeated row of that page. Pages without an id come last: they hold
    a payload only if no page with an id does. ``folder`` is a URI that all executors reach.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary").alias("payload"))
    same = (rows.filter(F.length("payload") >= MIN_REVISIT_BYTES).groupBy(F.sha1("payload").alias("sha")).agg(F.max("page_id").alias("last"), F.count("*").alias("of"))
            .filter("of > 1").select("sha", "last"))
    marked = rows.withColumn("own", F.sha1("payload")).join(same, F.col("own") == F.col("sha"), "left").select(
        "page_id", "url", "payload", F.when(~F.col("last").eqNullSafe(F.col("page_id")), F.col("last")).alias("original"))
    return marked.mapInArrow(_write(folder, date), "path string, records long").checkpoint()


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                out, size = [], 0
                with store.open_input_stream(path, compression=None) as archive:
                    for head, payload in unpack(archive):
                        page = lambda name: int(head[name][10:-1]) if head.get(name, "").startswith("<urn:page:") else None
                        revisit = head["WARC-Type"] == "revisit"
                        if not revisit and digest(payload) != head["WARC-Payload-Digest"][5:]:
                            raise ValueError(f"damaged payload of page {page('WARC-Record-ID')} in {path}")
                        out.append((page("WARC-Record-ID"), head.get("WARC-Target-URI"), int(head["X-Payload-Length"]), head["WARC-Payload-Digest"][5:],
                                    head["WARC-Type"], page("WARC-Refers-To"), None if revisit else payload))
                        size += len(payload)
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                            out, size = [], 0
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
    return run


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the archives listed by ``write_archives``; revisits have no payload of their own."""
    return archives.select("path").repartition(partitions(archives), "path").mapInArrow(
        _read(folder), "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and list the records as read back."""
    root = new_workspace(spark, "warc")
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    return read_archives(write_archives(read_table(spark, folder, "pages"), root), root).drop("payload", "url")

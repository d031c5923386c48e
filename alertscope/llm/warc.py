"""Web archives: write pages as WARC files and read them back.

Every record is a gzip member of its own, so an archive can be cut and read
from any record on.  A page whose payload another page repeats is stored once:
the page with the largest id is the response, the others become revisit records
that carry the payload's digest and length and name the response.

Writing: each task writes archives of bounded size straight to the shared
folder and reports their names.  Only reported archives are read, so what a
lost or repeated task left behind does no harm.  Reading: a sequential reader
decompresses one member at a time, frames its block by Content-Length, and
checks the digests of block and payload.

Defined results: a null html is an empty payload.  Rows repeated with the same
page id and payload are all responses.  Pages without an id count as older than
all others.  A damaged or cut archive raises ``DamagedArchive``.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertscope.llm.frames import materialised, read_table, shared_folder

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20
DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


class DamagedArchive(ValueError):
    """An archive that does not hold what its records promise."""


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None,
           revisit: bool = False) -> bytes:
    """One page as a gzip member."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        "WARC-Date": DATE,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Profile": PROFILE if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, one at a time."""
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise DamagedArchive("the archive ends inside a record")
            try:
                parts.append(unpack.decompress(rest))
            except zlib.error as e:
                raise DamagedArchive(str(e)) from e
            rest = unpack.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, with their digests checked."""
    for member in members(stream):
        head, found, body = member.partition(b"\r\n\r\n")
        if not found or not head.startswith(b"WARC/"):
            raise DamagedArchive("a member does not start with a WARC header")
        fields = _fields(head)
        length = int(fields["Content-Length"])
        block = body[:length]
        if len(block) != length or body[length:] != b"\r\n\r\n":
            raise DamagedArchive("a block is not as long as its Content-Length")
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["WARC-Type"] == "revisit"
        promised = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if f"sha1:{digest(block)}" != fields["WARC-Block-Digest"] or not revisit and digest(payload) != promised:
            raise DamagedArchive(f"digest mismatch in record {fields['WARC-Record-ID']}")
        number = lambda name: int(fields[name]) if name in fields else None
        yield {"page_id": number("Page-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
               "refers_to": number("Refers-To-Page-ID"), "payload_bytes": int(_fields(http)["Content-Length"]),
               "payload_digest": promised, "payload": None if revisit else payload}


def _open(uri: str, write: bool = False) -> BinaryIO:
    """A file of any store that Arrow reaches: mounted folders, HDFS, S3, GCS."""
    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(uri)
    return store.open_output_stream(path, compression=None) if write else store.open_input_stream(path, compression=None)


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, url, html, and the response page that a revisit refers to.

    Payloads below ``min_bytes`` are always stored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    key = F.unhex(F.sha1("html"))
    repeated = (rows.where(F.octet_length("html") >= min_bytes)
                .groupBy(key.alias("digest")).agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").select("digest", F.struct("first").alias("response")))
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response.first"))
    return (rows.withColumn("digest", key).join(repeated, "digest", "left")
            .select("page_id", "url", "html", revisit.alias("revisit"),
                    F.when(revisit, F.col("response.first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, min_bytes: int = 0) -> DataFrame:
    """Write the pages as archives into the shared ``folder``; returns path, records and bytes of each."""

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, len(batch), 100)
                for row in batch.slice(start, 100).to_pylist())
        row = next(rows, None)
        while row is not None:
            path, records, size = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
            with _open(path, write=True) as out:
                while row is not None and size < archive_bytes:
                    member = record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], row["revisit"])
                    out.write(member)
                    records, size, row = records + 1, size + len(member), next(rows, None)
            yield pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

    return materialised(with_revisits(pages, min_bytes).mapInArrow(write, ARCHIVES))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives named in the column ``path``."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with _open(path) as stream:
                rows, size = [], 0
                for row in read_records(stream):
                    rows.append(row)
                    size += row["payload_bytes"]
                    if size > READ_BYTES or len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").mapInArrow(read, RECORDS)


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe every record."""
    archives = write_archives(read_table(spark, tables_dir, "pages"), shared_folder(spark, "warc"))
    return read_archives(archives).drop("payload", "url").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

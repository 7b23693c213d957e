"""Web pages as WARC archives: written with one gzip member per record, read back sequentially.

Of records with equal payloads, the one with the smallest key is stored whole and the others only refer to it.
Tasks write their files straight to a shared folder; names carry the task attempt, and only files of attempts that
succeeded are listed, so a lost executor leaves no gap and no repeat.

Defined cases: a null payload is empty, a null url is empty, line breaks in urls are dropped; a row without a key comes
after all keys, so it refers to another row with the same payload if there is one; repeated rows of the smallest key are
all stored whole; an empty table gives no files and an empty result.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import ship_library
from marketlens.session import scratch_path

# Shorter payloads are always stored: a reference would take as much room.
MIN_SHARED_BYTES = 100
MOST_FILE_BYTES = 256_000_000
READ_BYTES = 65_536
DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def with_references(pages: DataFrame, key: str = "page_id", url: str = "url", text: str = "html") -> DataFrame:
    """Payload and digest of every page, and ``refers_to``: the key of the page that stores the payload in its place."""
    payload = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    shared = (
        rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first"))
        .where("n > 1 and first is not null").select("digest", "first")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: headers, then an HTTP response, without its body if another record holds that."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": DATE,
        "WARC-Target-URI": url.replace("\r", "").replace("\n", ""),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    if refers_to is not None:
        headers |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": name(refers_to), "Refers-To-Page-ID": refers_to}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``with_references`` below ``folder``, a shared one; returns the ``path`` of each file."""
    ship_library(pages.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        context, paths, out, size = TaskContext.get(), [], None, 0
        for batch in batches:
            for at in range(len(batch)):
                row = [batch.column(c)[at].as_py() for c in ("page_id", "url", "payload", "digest", "refers_to")]
                if out is None or size > MOST_FILE_BYTES:
                    if out:
                        out.close()
                    name = f"part-{context.partitionId():05d}-{context.taskAttemptId()}-{len(paths)}.warc.gz"
                    paths.append(f"{folder}/{name}")
                    out, size = store.open_output_stream(f"{base}/{name}", compression=None), 0
                gzip = zlib.compressobj(6, wbits=31)
                member = gzip.compress(_record(*row)) + gzip.flush()
                out.write(member)
                size += len(member)
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return pages.mapInArrow(write, "path string").checkpoint()


def _members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    rest = b""
    while rest or (rest := stream.read(READ_BYTES)):
        unzip, parts = zlib.decompressobj(wbits=31), []
        while not unzip.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("an archive ends within a record")
            parts.append(unzip.decompress(rest))
            rest = unzip.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORD``; raises ValueError if lengths or digests do not fit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    block = rest[:length]
    if version != "WARC/1.1" or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"wrong framing in {headers.get('WARC-Record-ID')}")
    if headers["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"wrong block digest in {headers['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"wrong payload in {headers['WARC-Record-ID']}")
    number = lambda name: int(headers[name]) if name in headers else None
    return number("Page-ID"), headers["WARC-Target-URI"], size, digest, kind, number("Refers-To-Page-ID"), payload if kind == "response" else None


def read_archives(paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in column ``path``. A revisit has no payload of its own, but its length and digest."""
    ship_library(paths.sparkSession)
    kept = RECORD if with_payload else RECORD.removesuffix(", payload binary")
    names = [f.split(" ")[0] for f in kept.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(f.split(" ")[0], kinds[f.split(" ")[1]]) for f in kept.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for member in _members(stream):
                        rows.append(dict(zip(names, parse_record(member))))
                        size += len(member) if with_payload else 500
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.mapInArrow(read, kept)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, then list the records read back from the archives."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    paths = write_archives(with_references(pages), scratch_path(spark, "warc"))
    return read_archives(paths, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

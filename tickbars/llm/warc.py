"""WARC archives of web pages, read back through an index of byte ranges.

Each task writes its pages to archives of its own and hands back one index row per record:
file, offset, length, URL and digest.  Only files that the stored index names count, so
what a lost or repeated task leaves behind is never read.  Readers take the index rows they
want, in file order, and fetch neighbouring records with one read.

Files go through ``pyarrow.fs``, which knows local and shared disks, HDFS and object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.common import materialize

INDEX = (
    "file string, offset long, length long, page_id long, url string, payload_digest string, record_type string"
)
FILE_BYTES = 1 << 30  # a new archive starts beyond this size
READ_BYTES = 8 << 20  # most bytes fetched with one read, unless one record is larger
GAP_BYTES = 64 << 10  # unwanted bytes worth reading to save a request
TASK_BYTES = 32 << 20  # archived bytes that one task reads
ROWS = 256
PAGE = "urn:page:"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, for a URI or a plain absolute path."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member: an HTTP response, or a revisit that repeats only its header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url))
    if refers_to is None:
        http += payload
    else:
        lines.append(f"WARC-Refers-To: <{PAGE}{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = "\r\n".join([*lines, f"Content-Length: {len(http)}", "", ""])
    return gzip.compress(head.encode("utf-8", "surrogatepass") + http + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse(member: bytes) -> dict:
    """What a record says of its page; the payload is None for a revisit."""
    data = gzip.decompress(member)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:])[b"Content-Length"])
    page = fields["WARC-Record-ID"].strip("<>").removeprefix(PAGE)
    original = fields.get("WARC-Refers-To", "").strip("<>").removeprefix(PAGE)
    kind = fields["WARC-Type"]
    return {
        "page_id": int(page) if page else None,
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": size,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": kind,
        "refers_to": int(original) if original else None,
        "payload": payload if kind == "response" else None,
    }


def _payload() -> Column:
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


def _payload_hash() -> Column:
    return F.unhex(F.sha2(_payload(), 256))


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, same, refers_to)`` of pages whose payload, with hash ``same``, an earlier page (by id) has too."""
    payload = _payload()
    keyed = materialize(
        pages.filter(F.col("page_id").isNotNull() & (F.length(payload) >= least_bytes)).select(
            F.col("page_id").cast("long").alias("page_id"), _payload_hash().alias("same")
        ),
        "payloads",
    )
    first = keyed.groupBy("same").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    first = first.filter("refers_to <> last").drop("last")
    return keyed.join(first, "same").filter("page_id <> refers_to").select("page_id", "same", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; return the index.

    Of pages with equal payloads of at least ``least_bytes``, the one with the smallest id is
    a response and the others revisit it.  A null ``html`` is an empty payload.  A page without
    id is always a response.  Rows that repeat a page are written each.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        out, offset, name = None, 0, ""
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                rows = []
                for page in batch.slice(at, ROWS).to_pylist():
                    if out is None or offset >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
                    digest = base32_sha1(payload)
                    member = record(page["page_id"], page["url"], payload, digest, page["refers_to"])
                    out.write(member)
                    kind = "response" if page["refers_to"] is None else "revisit"
                    rows.append((name, offset, len(member), page["page_id"], page["url"], digest, kind))
                    offset += len(member)
                if rows:
                    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        [x.split()[0] for x in INDEX.split(", ")],
                    )
        if out is not None:
            out.close()

    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", _payload_hash().alias("same"))
    rows = rows.join(revisits(pages, least_bytes), ["page_id", "same"], "left").drop("same")
    return materialize(rows.mapInArrow(write, INDEX), "archive-index")


def ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join neighbouring records of sorted ``(file, offset, length)`` rows: file, start, end, records."""
    held: list[tuple[int, int]] = []
    name, start, end = "", 0, 0
    for file, offset, length in rows:
        if held and (file != name or offset - end > GAP_BYTES or offset + length - start > READ_BYTES):
            yield name, start, end, held
            held = []
        if not held:
            name, start = file, offset
        held.append((offset, length))
        end = offset + length
    if held:
        yield name, start, end, held


def read_records(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that ``index`` rows name: page, URL, payload size and digest, type, original page, payload.

    Index rows are sorted by file and offset, so each task reads its part of an archive from
    front to back.  A response whose payload does not match its digest raises an error.
    """
    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
        + ", payload binary" * payload
    )
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, source = "", None
        for batch in batches:
            wanted = zip(*(batch[c].to_pylist() for c in ("file", "offset", "length")))
            for file, start, end, held in ranges(list(wanted)):
                if file != name:
                    if source is not None:
                        source.close()
                    name, source = file, store.open_input_file(f"{root}/{file}")
                data = source.read_at(end - start, start)
                found = [parse(data[o - start : o - start + n]) for o, n in held]
                for x in found:
                    if x["payload"] is not None and base32_sha1(x["payload"]) != x["payload_digest"]:
                        raise ValueError(f"{file}: the payload of page {x['page_id']} does not match its digest")
                yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in found], k) for c, k in zip(names, kinds)], names)
        if source is not None:
            source.close()

    # index rows are small, but what they point to is not: the bytes to read set the number of tasks
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    wanted = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return wanted.sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the cluster's shared checkpoint folder."""
    from tickbars.session import scratch_path

    return scratch_path(spark, "archives")

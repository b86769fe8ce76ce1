"""WARC archives: written by tasks in parallel, and read in parts of a file.

Each record is a gzip member of its own.  A reading task takes a byte range, looks for
the bytes that open a gzip member, and accepts a place only if a WARC header can be
decoded from there.  It reads the records that start in its range, the last one beyond
the end of the range if need be.  So a large archive keeps many tasks busy, and every
record is read once.
"""

from __future__ import annotations

import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recwright.session import fresh_folder, materialize, ship_library

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
RANGE_BYTES = 16 << 20
LEAST_REVISIT = 1000  # bytes; shorter payloads are stored every time
PAGE_URN = "urn:page:"


def mark_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id``, ``url``, ``payload``, ``digest`` and ``refers_to`` of each page.

    Of pages with equal payloads of at least 1000 bytes, the largest id is stored and the
    others refer to it.  A page without an id is always stored, as is every row that has
    that largest id.  A null payload is empty.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit("").cast("binary"))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    largest = (rows.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
               .agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "stored"))
    return rows.join(largest, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") != F.col("stored"), F.col("stored")).alias("refers_to"))


def record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{PAGE_URN}{'' if page is None else page}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{PAGE_URN}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Write a record per page below ``folder`` and return ``path`` and ``size`` of each archive.

    The default folder is a new one in the shared checkpoint folder.  Every attempt of a
    task writes a file of its own, and only files of finished tasks are listed.
    """
    spark = pages.sparkSession
    ship_library(spark)
    folder = folder or fresh_folder(spark, "warc")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, size, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                data = record(*(x.as_py() for x in row), date)
                size += len(data)
                out.write(data)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "size": [size]})

    marked = mark_revisits(pages, id_col, html_col)
    return materialize(marked.mapInArrow(write, "path string, size long"), "archives")


def members(file, start: int, stop: int) -> Iterator[bytes]:
    """The content of each WARC record whose gzip member starts at ``start`` or later, before ``stop``."""
    file.seek(start)
    held, base = file.read(BLOCK), start
    at = start
    while at < stop:
        found = held.find(MAGIC, at - base)
        if found < 0 or base + found >= stop:
            if found >= 0 or base + len(held) >= stop + len(MAGIC):
                return
            more = file.read(BLOCK)
            if not more:
                return
            keep = held[max(at - base, len(held) - len(MAGIC) + 1):]  # an opening may lie across blocks
            base, held = base + len(held) - len(keep), keep + more
            at = max(at, base)
            continue
        at = base + found
        held, base = held[found:], at
        unpacker, content, used = zlib.decompressobj(31), [], held
        try:
            content.append(unpacker.decompress(used, 5))
            while len(content[0]) < 5 and not unpacker.eof and (more := file.read(BLOCK)):
                held += more
                content[0] += unpacker.decompress(unpacker.unconsumed_tail + more, 5 - len(content[0]))
            if content[0][:5] != b"WARC/":
                raise zlib.error("not a WARC record")
            content.append(unpacker.decompress(unpacker.unconsumed_tail))
            while not unpacker.eof:
                more = file.read(BLOCK)
                if not more:
                    raise EOFError(f"the record at byte {at} is cut off")
                content.append(unpacker.decompress(more))
                held, base = more, base + len(held)
        except zlib.error:
            at += 1
            continue
        yield b"".join(content)
        at = base + len(held) - len(unpacker.unused_data)


def parse(content: bytes) -> dict:
    """Type, ids, digest and payload of a record.  A revisit has the full payload's length and digest."""
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(text) if (text := fields.get(name, "").strip("<>").removeprefix(PAGE_URN)) else None
    revisit = fields["WARC-Type"] == "revisit"
    size = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload": None if revisit else payload, "payload_bytes": size,
            "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest()}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives given by ``path`` and ``size``, read in ranges of ``range_bytes``.

    ``payload`` is null for revisits; ``payload_bytes`` and ``payload_digest`` (SHA-1) are
    those of the full payload.
    """
    ship_library(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_file(name) as file:
                    for content in members(file, start, start + range_bytes):
                        rows.append(parse(content))
                        size += len(content)
                        if size > 4 * BLOCK:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    starts = archives.filter("size > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    # a task for each range; without a number, Spark would merge the few small rows into one task
    return starts.repartition(max(1, starts.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")

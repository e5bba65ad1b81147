"""WARC archives: writing with revisit records, and a splittable reader.

Every record is a gzip member of its own. Writing goes through Spark's text
sink, which puts a separator behind every row: a member normally ends in a zero
byte (the high byte of its length), so the row holds all but that byte and the
separator supplies it. Files therefore appear only when their job commits, on
any store that Spark writes.

The reader deals out byte ranges of the files. A task looks for the gzip magic
in its range, accepts a place only if a WARC version line can be decoded there, and
owns the records that start inside its range, to their end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import slices, table
from carelake.session import new_run_dir

MAGIC = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
READ = 1 << 20  # bytes read at a time
RANGE = 32 << 20  # bytes of a file that one task owns
DATE = "1970-01-01T00:00:00Z"  # the tables carry no crawl date
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def member(data: bytes) -> bytes:
    """A gzip member that ends in a zero byte; if need be, an empty member follows it."""
    def pack(part: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(part) + packer.flush()

    packed = pack(data)
    return packed if packed[-1] == 0 else packed + pack(b"")


def record(name: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """A response record, or a revisit record that has the response's header without its payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:page:{name}>",
              "WARC-Date": DATE, "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
               least_bytes: int = 0) -> str:
    """Write one record per row; of equal payloads of at least ``least_bytes``, only the smallest key's is stored.

    A null payload is empty. The payload is the UTF-8 text. Rows that share the
    smallest key are all responses. A null key is written as ``null`` and never
    the smallest, unless all rows of the payload have none. Other columns are
    ignored.
    """
    rows = pages.select(F.col(key).cast("string").alias("name"), F.col(key).alias("key"), F.col(url).alias("url"),
                        F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("key").cast("string").alias("first"))
    refers_to = F.when((F.octet_length("payload") >= least_bytes) & ~F.col("first").eqNullSafe(F.col("name")), F.col("first"))
    placed = rows.join(first, "digest").select("name", "url", "payload", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "payload", 8_000_000):
                members = [member(record(name or "null", url_, payload, refers))[:-1]
                           for name, url_, payload, refers in zip(*(c.to_pylist() for c in batch.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    (placed.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\x00").text(path))
    return path


def _open(path: str) -> pa.NativeFile:
    if path.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def _header(data: bytes) -> dict[str, str]:
    """Fields of a WARC header without the empty line that ends it."""
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _inflate(data: bytes, most: int) -> bytes:
    try:
        return zlib.decompressobj(31).decompress(data, most)
    except zlib.error:
        return b""


def records_in(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of every record whose gzip member starts in [start, end)."""
    at, held, data = start, start, b""  # data begins at ``held``

    def more() -> bool:
        nonlocal data
        file.seek(held + len(data))
        got = file.read(READ)
        data += got
        return bool(got)

    while at < end:
        data, held = data[at - held:], at
        found = data.find(MAGIC)
        if found < 0:
            at = held + max(0, len(data) - len(MAGIC) + 1)
            if not more():
                return
            continue
        at = held + found
        if at >= end:
            return
        while len(data) - found < 65_536 and more():
            pass
        if not VERSION.match(_inflate(data[found:found + 65_536], 32)):
            at += 1
            continue
        data, held = data[found:], at
        unpacker, parts, fed = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            if fed == len(data) and not more():
                raise ValueError(f"the record at byte {at} is cut off")
            parts.append(unpacker.decompress(data[fed:]))
            fed = len(data)
        at = held + len(data) - len(unpacker.unused_data)
        whole = b"".join(parts)
        begin = whole.find(b"\r\n\r\n") + 4
        if begin < 4:
            raise ValueError(f"the header of the record at byte {at} has no end")
        head = _header(whole[:begin - 4])
        yield head, whole[begin:begin + int(head["content-length"])]


def read_warc(spark: SparkSession, path: str, range_bytes: int = RANGE) -> DataFrame:
    """Every record of the archives in a folder, read in byte ranges.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``url``,
    ``payload_digest`` (as declared), ``payload_bytes`` (of the full payload)
    and ``payload`` (null for revisits, which don't store it).
    """
    step = F.lit(range_bytes).cast("long")
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, step)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for name, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                rows, size = [], 0
                with _open(name) as file:
                    for head, block in records_in(file, start, start + range_bytes):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
                        revisit = head["warc-type"] == "revisit"
                        rows.append((head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"),
                                     head.get("warc-target-uri"), head["warc-payload-digest"], length,
                                     None if revisit else payload))
                        size += len(payload)
                        if size > 8_000_000:
                            yield packed(rows)
                            rows, size = [], 0
                if rows:
                    yield packed(rows)

    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        run, "record_id string, record_type string, refers_to string, url string, payload_digest string, "
             "payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list each page's payload and record type."""
    path = write_warc(table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    number = r"<urn:page:(-?\d+)>"
    return read_warc(spark, path).select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"))

"""Web archives (WARC): a writer with revisit records, and a reader that splits files by byte range.

Each record is a gzip member of its own.  A reading task takes a byte range,
looks for gzip magic, and accepts a member only if it decompresses to a WARC
version line and headers, since compressed data may hold the magic by chance.
It reads the records that start in its range, the last one beyond its end.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.llm.storage import stored, with_row_id
from callmart.llm.token_store import open_folder
from callmart.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SALTS = 16  # parts a digest shared by many pages is dealt to


def _record(page: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = "".join(url.split()) or "about:blank"
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return b"WARC/1.1\r\n" + "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _writer(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        first = next(iter(batches), None)
        if first is None:
            return
        task = TaskContext.get()
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"  # each attempt has its own file
        system, inner = open_folder(folder)
        written = 0
        with system.open_output_stream(f"{inner}/{name}", compression=None) as out:
            for batch in chain([first], batches):
                columns = (batch["_id"].to_pylist(), batch["_url"].to_pylist(), batch["_payload"], batch["_sha1"].to_pylist(),
                           batch["_refers"].to_pylist())
                for page, url, payload, sha1, refers in zip(*columns, strict=True):
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    member = packer.compress(_record(page, url or "", payload.as_py(), digest, refers)) + packer.flush()
                    out.write(member)
                    written += len(member)
        yield pa.record_batch([pa.array([name]), pa.array([written])], ["file", "bytes"])
    return run


def write_warc(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               revisit_from: int = 0) -> None:
    """Write a record per page to ``folder``, and the table ``files`` that lists the archives.

    Of equal payloads of at least ``revisit_from`` bytes, only the page with
    the largest id is written out; the others refer to it.  A NULL payload is
    empty.  Rows whose id is NULL or repeated are numbered by their contents.
    """
    rows = with_row_id(pages, id_col).select(
        "_id", F.col(url_col).alias("_url"), F.coalesce(F.encode(html_col, "UTF-8"), F.lit(b"")).alias("_payload"))
    digests = stored(rows.select("_id", F.sha1("_payload").alias("_sha1"), F.length("_payload").alias("size"))
                     .where(F.col("size") >= revisit_from), "payload-digests")
    shared = stored(digests.groupBy("_sha1").agg(F.max("_id").alias("_refers"), F.count(F.lit(1)).alias("pages"))
                    .where("pages > 1").select("_sha1", "_refers", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")),
                    "shared-payloads")
    revisits = (digests.withColumn("salt", F.pmod("_id", F.lit(SALTS)).cast("int")).join(shared, ["_sha1", "salt"])
                .where("_id <> _refers").select("_id", "_refers"))
    system, inner = open_folder(folder)
    system.create_dir(inner, recursive=True)
    (rows.join(revisits, "_id", "left").withColumn("_sha1", F.sha1("_payload"))
     .mapInArrow(_writer(folder), "file string, bytes long").write.parquet(f"{folder}/files"))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:]) if k}


class _Window:
    """Bytes of a file from a moving position on, read in blocks."""

    def __init__(self, source, start: int):
        self.source, self.size, self.at, self.held = source, source.size(), start, b""

    def more(self) -> bool:
        block = self.source.read_at(min(READ_BYTES, self.size - self.at - len(self.held)), self.at + len(self.held))
        self.held += block
        return bool(block)

    def drop(self, n: int) -> None:
        self.at, self.held = self.at + n, self.held[n:]


def _starts_record(window: _Window, at: int) -> bool:
    """Whether the gzip member at ``at`` of the held bytes begins with a WARC version line and whole headers."""
    unpacker, found, fed = zlib.decompressobj(31), b"", at
    while b"\r\n\r\n" not in found:
        if fed == len(window.held) and not window.more():
            return False
        step = window.held[fed:fed + 512]
        fed += len(step)
        try:
            found += unpacker.decompress(step)
        except zlib.error:
            return False
        if not found[:len(VERSION)] == VERSION[:len(found)] or unpacker.eof and b"\r\n\r\n" not in found:
            return False
    return b"warc-type" in found.lower()


def _member(window: _Window) -> bytes:
    """The member at the window's start, decompressed; the window moves behind it."""
    unpacker, parts = zlib.decompressobj(31), []
    while not unpacker.eof:
        if not window.held and not window.more():
            raise EOFError("the archive ends inside a record")
        size = len(window.held)
        parts.append(unpacker.decompress(window.held))
        window.drop(size - len(unpacker.unused_data))
    return b"".join(parts)


def records_in_range(source, start: int, end: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(offset, headers, block)`` of the records of an open archive that start in ``[start, end)``."""
    window = _Window(source, start)
    while window.at < end:
        while len(window.held) < len(MAGIC) and window.more():
            pass
        found = window.held.find(MAGIC)
        if found < 0:
            window.drop(max(0, len(window.held) - len(MAGIC) + 1))
            if not window.more():
                return
            continue
        if window.at + found >= end:
            return
        if not _starts_record(window, found):
            window.drop(found + 1)
            continue
        window.drop(found)
        offset, data = window.at, _member(window)
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = _headers(head)
        yield offset, fields, rest[:int(fields.get("content-length", len(rest)))]


def _reader(folder: str):
    names = ["file", "offset", "record_type", "record_id", "refers_to", "url", "payload_digest", "payload_bytes", "payload"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = open_folder(folder)
        kinds = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary()]
        out: list[tuple] = []
        for batch in batches:
            for name, start, end in zip(*(batch[c].to_pylist() for c in ("file", "start", "end")), strict=True):
                with system.open_input_file(f"{inner}/{name}") as source:
                    for offset, fields, block in records_in_range(source, start, end):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        kind = fields.get("warc-type")
                        size = _headers(http).get("content-length", "")
                        out.append((name, offset, kind, fields.get("warc-record-id"), fields.get("warc-refers-to"),
                                    fields.get("warc-target-uri"), fields.get("warc-payload-digest"),
                                    int(size) if size.isdigit() else len(payload), None if kind == "revisit" else payload))
                        if len(out) >= 500:
                            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)
                            out = []
        if out:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)
    return run


def read_warc(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """A row per record of the archives that ``folder/files`` lists: headers, digest, size and payload.

    ``payload_bytes`` is the size of the full payload, also for revisits,
    which carry none.
    """
    files = spark.read.parquet(f"{folder}/files")
    ranges = (files.where("bytes > 0").select("file", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))
              .withColumn("end", F.col("start") + split_bytes))
    return ranges.repartition(max(1, ranges.count()), "file", "start").mapInArrow(
        _reader(folder), "file string, offset long, record_type string, record_id string, refers_to string, url string, "
                         "payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark, folder: str) -> DataFrame:
    """Archive all pages, and list the records as the archives hold them."""
    to = scratch_path(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"), to)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    return read_warc(spark, to).select(
        page("record_id").alias("page_id"), "payload_bytes", F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))

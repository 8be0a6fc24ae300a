"""Web archives (WARC 1.1): writing page captures, and reading archives in parallel blocks.

Every record is a gzip member of its own, as archive readers expect. A page
whose payload was captured before becomes a revisit record that names the
first capture instead of repeating the payload.

An archive has no table of contents, so a reader that starts in the middle
cannot know which gzip headers begin records and which are bytes of a payload.
Tasks therefore report every candidate record of their block with the offset
where it ends. Following these links from the start of the file, in jumps that
double each round, leaves exactly the real records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.files import create_file, open_file
from claimlens.llm.workspace import Workspace, partitions

# Bytes of an archive that one task scans for record starts.
BLOCK_BYTES = 4 << 20
_READ = 1 << 20
_STEP = 1 << 14
_MAGIC = b"\x1f\x8b\x08"
_RECORD = b"WARC/"
_DATE = "1970-01-01T00:00:00Z"

_FILES = "file string, size long"
_RECORDS = (
    "file string, offset long, record_type string, uri string, record_id string, page_id long, "
    "payload_bytes long, payload_digest string, refers_to long, payload binary"
)
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    """The id of a response record, which its revisits can tell without having seen it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}')}>"


def record(
    url: str | None, page_id: int | None, payload: bytes, revisit: bool, refers_to: int | None, refers_to_url: str | None = None
) -> bytes:
    """One capture as a gzip member. A revisit keeps the HTTP headers and the digest but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    payload_digest = digest(payload)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {f'<urn:uuid:{uuid.uuid4()}>' if revisit else record_id(page_id, payload_digest)}",
        "WARC-Target-URI: " + " ".join((url or "").split()),
        f"WARC-Date: {_DATE}",
        f"WARC-Payload-Digest: sha1:{payload_digest}",
    ]
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_id(refers_to, payload_digest)}",
            "WARC-Refers-To-Target-URI: " + " ".join((refers_to_url or "").split()),
            f"WARC-Refers-To-Date: {_DATE}",
        ]
        if refers_to is not None:
            lines.append(f"Refers-To-Page-ID: {refers_to}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    content = "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(content: bytes) -> dict:
    """The fields of an unpacked record; a ValueError tells of damage."""
    head, gap, body = content.partition(b"\r\n\r\n")
    warc = _headers(head)
    size = int(warc["content-length"])
    if not gap or body[size:] != b"\r\n\r\n":
        raise ValueError("record length is damaged")
    http, _, payload = body[:size].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    payload_digest = warc["warc-payload-digest"].removeprefix("sha1:")
    length = int(_headers(http)["content-length"])
    if not revisit and (len(payload) != length or digest(payload) != payload_digest):
        raise ValueError("payload is damaged")
    number = lambda name: int(warc[name]) if name in warc else None
    return {
        "record_type": warc["warc-type"],
        "uri": warc["warc-target-uri"],
        "record_id": warc["warc-record-id"],
        "page_id": number("page-id"),
        "payload_bytes": length,
        "payload_digest": payload_digest,
        "refers_to": number("refers-to-page-id"),
        "payload": None if revisit else payload,
    }


def _writer(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out, size = None, None, 0
        for batch in batches:
            if out is None:
                uri, out = create_file(folder, f"pages-{TaskContext.get().partitionId():05d}", ".warc.gz")
            for url, page_id, html, revisit, *original in zip(*(c.to_pylist() for c in batch.columns)):
                size += len(member := record(url, page_id, (html or "").encode(), revisit, *original))
                out.write(member)
        if out is not None:
            out.close()
            yield pa.record_batch([[uri], pa.array([size], pa.int64())], names=["file", "size"])

    return run


def write_warc(pages: DataFrame, work: Workspace, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of pages; return the archives as (file, size).

    ``pages`` needs columns page_id, url and html; others are ignored, and a
    null html is an empty payload. Of the rows with equal payloads of at least
    least_bytes bytes, the one with the smallest page_id (nulls last) is a
    response, the others revisit it.
    """
    payload = F.coalesce("html", F.lit(""))
    sha1 = F.sha1(payload.cast("binary")).alias("sha1")
    capture = F.sha1(F.to_json(F.struct("sha1", "page_id", "url"))).alias("capture")
    # What a record becomes is decided without the html, which then travels once.
    captured = pages.select("page_id", "url", sha1, F.octet_length(payload).alias("size")).where(F.col("size") >= least_bytes)
    captured = captured.groupBy("sha1", "page_id", "url").agg(F.count("*").alias("copies"))
    place = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    repeated = captured.groupBy("sha1").agg(F.sum("copies").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    repeated = captured.drop("copies").join(repeated, "sha1")
    repeated = repeated.select(capture, "first", (place == F.col("first")).alias("is_first"))

    # Rows may even share page_id and url; one of them is the response.
    copy = F.row_number().over(Window.partitionBy("capture").orderBy("page_id"))
    rows = pages.select("url", "page_id", "html", sha1).select("url", "page_id", "html", capture).withColumn("copy", copy)
    rows = rows.join(repeated, "capture", "left")
    revisit = F.col("first").isNotNull() & ~(F.col("is_first") & (F.col("copy") == 1))
    original = [F.col(f"first.{c}").alias(f"first_{c}") for c in ("page_id", "url")]
    rows = rows.select("url", "page_id", "html", revisit.alias("revisit"), *original)
    return work.keep(rows.mapInArrow(_writer(f"{work.path}/warc"), _FILES), "archives")


class _Source:
    """Buffered reads at any offset of a file."""

    def __init__(self, uri: str, start: int = 0, size: int = _READ):
        self._file = open_file(uri)
        self.load(start, size)

    def load(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        self.data, self._start = self._file.read(size), start
        return self.data

    def at(self, offset: int) -> memoryview:
        """Some bytes from offset on; none at the end of the file."""
        if not self._start <= offset < self._start + len(self.data):
            self.load(offset, _READ)
        begin = offset - self._start
        return memoryview(self.data)[begin : begin + _STEP]


def unpack(source: _Source, offset: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at offset and where it ends, or None if no record is there."""
    packed, parts, position = zlib.decompressobj(31), [], offset
    try:
        while not packed.eof:
            data = source.at(position)
            if not data:
                return None
            parts.append(packed.decompress(data))
            position += len(data)
            if not _RECORD.startswith(b"".join(parts[:2])[: len(_RECORD)]):
                return None
    except zlib.error:
        return None
    return b"".join(parts), position - len(packed.unused_data)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every possible record start of a block, and where the chain that begins there leaves the block."""
    for batch in batches:
        for uri, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            source = _Source(uri, start, end - start + len(_MAGIC) - 1)
            block, starts = source.data, []
            hit = block.find(_MAGIC)
            while hit >= 0:
                starts.append(start + hit)
                hit = block.find(_MAGIC, hit + 1)
            exits: dict[int, int] = {}
            for offset in reversed(starts):
                if found := unpack(source, offset):
                    exits[offset] = exits.get(found[1], found[1])
            columns = [pa.array([uri] * len(exits), pa.string()), *(pa.array(list(x), pa.int64()) for x in (exits, exits.values()))]
            yield pa.record_batch(columns, names=["file", "offset", "next"])


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records from each entry up to the offset where its chain leaves the block."""
    schema = pa.schema([(n, _ARROW[t]) for n, t in (c.split() for c in _RECORDS.split(", "))])
    for batch in batches:
        for uri, offset, end in zip(*(c.to_pylist() for c in batch.select(["file", "offset", "next"]).columns)):
            source, rows, size = _Source(uri, offset), [], 0
            while offset < end:
                content, following = unpack(source, offset)
                rows.append({"file": uri, "offset": offset, **parse(content)})
                size, offset = size + len(content), following
                if size >= _READ:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(archives: DataFrame, work: Workspace, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every record of the archives, which are rows of (file, size).

    Columns are file, offset, record_type, uri, record_id, page_id,
    payload_bytes, payload_digest, refers_to and payload (null for revisits).
    A ValueError reports an archive in which the records do not lead from the
    start to the end, or one with a damaged record.
    """
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(block_bytes).cast("long")))
    blocks = archives.select("file", "size", begins.alias("begin"))
    blocks = blocks.select("file", "begin", F.least("size", F.col("begin") + block_bytes).alias("end"))
    blocks = blocks.repartition(partitions(archives.sparkSession), "file", "begin")
    links = work.keep(blocks.mapInArrow(_candidates, "file string, offset long, next long"), "links")

    # After round n, reached holds all entries up to 2^n blocks from the start, and jumps lead over 2^n blocks.
    jumps, turn = links, 0
    reached, known = archives.select("file", F.lit(0).cast("long").alias("offset")), 0
    while (count := reached.count()) > known:
        known, turn = count, turn + 1
        ahead = reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset"))
        reached = work.keep(reached.union(ahead).distinct(), f"reached-{turn}")
        onward = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("far"))
        jumps = work.keep(jumps.join(onward, ["file", "next"]).select("file", "offset", F.col("far").alias("next")), f"jumps-{turn}")
    ends = archives.select("file", F.col("size").alias("offset"))
    lost = reached.join(links, ["file", "offset"], "left_anti").join(ends, ["file", "offset"], "left_anti").first()
    if lost:
        raise ValueError(f"{lost.file} holds no record at offset {lost.offset}")
    return reached.join(links, ["file", "offset"]).mapInArrow(_records, _RECORDS)

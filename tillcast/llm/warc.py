"""Web archives (WARC 1.1) compressed with Zstandard: writing and reading.

An archive begins with a skippable frame that holds its dictionary, then has one frame per
record, so that any record can be decoded alone.  The reader checks every header, length and
payload digest and fails on the first damaged record, naming archive and place.

Pages with equal payloads are stored once: the page with the smallest id is the response,
the others are revisit records that refer to it and keep the payload's length and digest.

Archives are rows of (path, content), as Spark's binaryFile source gives them, so stored
files and tables of archives are read alike.  Writing closes an archive at ``ARCHIVE_BYTES``
of payload; a larger record stands alone.

Defined cases: a null payload is empty; a null URL gives no target address; a null page id is
written and read as none; line breaks in a URL are percent-encoded; rows that repeat the
smallest id are all responses; no pages give no archives.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.storage import stored
from tillcast.session import ship_with_functions

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 2 << 20
ARCHIVE_BYTES = 16 << 20
STEP = 64 << 10
EPOCH = "1970-01-01T00:00:00Z"
PAGE = "urn:page:"

RECORD = (
    "path string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str = EPOCH) -> bytes:
    """A response record, or a revisit of page ``first`` if that is another page."""
    revisit = first is not None and first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        head += [f"WARC-Refers-To: <{PAGE}{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_archive(records: list[bytes]) -> bytes:
    """One archive; its dictionary is trained on a sample of its own records."""
    sample, size = [], 0
    for record in records:
        if size >= SAMPLE_BYTES:
            break
        sample.append(record[: SAMPLE_BYTES // 8])
        size += len(sample[-1])
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample, k=200, d=8)
    except zstandard.ZstdError:
        trained = None  # too few or too similar records to learn from
    packer = zstandard.ZstdCompressor(level=3, dict_data=trained)
    out = []
    if trained:
        content = trained.as_bytes()
        out.append(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    return b"".join([*out, *map(packer.compress, records)])


def split_frames(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Place and decoded bytes of every record frame."""
    at, words = 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", content, 4)[0]
        raw = content[8 : 8 + size]
        if len(raw) < size:
            raise ValueError("the dictionary frame is cut off")
        if raw[:4] == b"\x28\xb5\x2f\xfd":
            raw = zstandard.ZstdDecompressor().decompress(raw)
        words, at = zstandard.ZstdCompressionDict(raw), 8 + size
    unpacker = zstandard.ZstdDecompressor(dict_data=words) if words else zstandard.ZstdDecompressor()
    while at < len(content):
        frame, begin, parts = unpacker.decompressobj(), at, []
        while not frame.eof:
            step = content[at : at + STEP]
            if not step:
                raise ValueError(f"the frame at byte {begin} is cut off")
            parts.append(frame.decompress(step))
            at += len(step)
        at -= len(frame.unused_data)
        yield begin, b"".join(parts)


def _headers(raw: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in raw.decode("utf-8").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def parse_record(record: bytes) -> tuple:
    """(page_id, url, type, refers_to, payload length, digest, payload) of a checked record."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.") or not gap:
        raise ValueError("not a WARC record")
    fields = _headers(head)
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, its header says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_headers(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("the payload does not match its length or digest")
    refers = _page(fields.get("warc-refers-to"))
    return _page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers, size, digest, payload


def write_archives(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Archives (path, content) of a table of page_id, url and html."""
    ship_with_functions()
    body = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    seen = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")
    )
    repeated = stored(seen.where("pages > 1").select(F.col("digest").alias("of"), "first"), "payloads")
    rows = rows.join(repeated, rows["digest"] == repeated["of"], "left").select("page_id", "url", "payload", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def close() -> pa.RecordBatch:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([build_archive(records)], pa.binary())], ["path", "content"])

        for batch in batches:
            for page, url, payload, first in zip(*(c for c in batch.columns), strict=True):
                records.append(build_record(page.as_py(), url.as_py(), payload.as_py(), first.as_py()))
                size += len(payload.as_py())
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()

    return rows.mapInArrow(write, "path string, content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of archives given as (path, content)."""
    ship_with_functions()
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                name, rows, size = path.as_py(), [], 0
                for at, record in split_frames(content.as_py()):
                    try:
                        rows.append((name, *parse_record(record)))
                    except (ValueError, KeyError) as error:
                        raise ValueError(f"{name}, record at byte {at}: {error}") from error
                    size += len(record)
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return archives.select("path", "content").mapInArrow(read, RECORD)


def archive_report(spark, tables_dir: str) -> DataFrame:
    """Write every page to archives, read them back and list the records."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    records = read_archives(stored(write_archives(pages), "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "path")

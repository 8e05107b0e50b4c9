"""Write and read WARC 1.1 archives (ISO 28500) with one gzip member per record.

I/O goes through Spark's own writer and reader, so a folder can be on any file system the cluster
supports. Paths without a scheme resolve to the cluster's default file system.
"""

import base64
import datetime as dt
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.llm.tasks import map_rows
from fundloom.llm.words import sanitize_text
from fundloom.operators.keys import first_per_key, lookup_join
from fundloom.sources.files import Folder, materialize, temporary_scratch

RECORD_SCHEMA = (
    "archive string, offset long, problem string, record_type string, record_id string, "
    "refers_to string, url string, date string, payload_digest string, payload_bytes long, "
    "payload binary"
)

# Spark loads each file fully into memory, so files above this size are streamed with Arrow instead.
MAX_LOADED_BYTES = 128 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b\x08", 31
_LINE_BYTES, _READ_BYTES, _FEED_BYTES = 1 << 20, 4 << 20, 16 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    compression_level: int = 3,
    archive_bytes: int = 64 << 20,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder and return the archive listing.

    The payload is the full html in UTF-8, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest id is a ``response`` and the
    others are ``revisit`` records. Duplicate rows produce duplicate records, a page with a null id
    is always a response, and a null url becomes ``about:blank``. Other columns are ignored, and
    empty input produces no records.

    Archives roll over at about ``archive_bytes`` and are renamed once all of them are committed.
    """
    spark = pages.sparkSession
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    date = (
        (captured_at or dt.datetime.now())
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    id_prefix = f"urn:page:{uuid.uuid4()}:"

    def compress_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        records = (_serialize_record(page, id_prefix, date) for page in rows)
        return _to_text_writer_rows(
            zlib.compress(record, compression_level, _GZIP_WINDOW) for record in records
        )

    with temporary_scratch():
        lines_df = map_rows(
            _with_revisit_targets(pages, min_revisit_bytes),
            compress_records,
            "line binary",
        )
        writer = lines_df.select(F.col("line").cast("string")).write.mode("append")
        writer = writer.option(
            "maxRecordsPerFile", max(1, archive_bytes // _LINE_BYTES)
        )
        writer.text(folder, compression="none", lineSep="\0")
    output_dir = Folder(spark, folder)
    for name in filter(lambda name: name.endswith(".txt"), output_dir.names()):
        output_dir.rename(name, f"{name.removesuffix('.txt')}.warc.gz")
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path, length and content of every ``.warc.gz`` file under a folder, recursively."""
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.format("binaryFile").load(folder).select("path", "length", "content")


def read_archives(
    archives: DataFrame, payloads: bool = True, strict: bool = False
) -> DataFrame:
    """Parse files from ``list_archives`` in a single pass into one ``RECORD_SCHEMA`` row per record.

    Block and payload digests are verified. ``payload_digest`` is the base32 SHA-1 of the payload,
    or the declared digest for a revisit. A corrupt record has only its location and ``problem`` set,
    and reading resumes at the next gzip member; with ``strict`` it fails the job instead. Files
    larger than ``MAX_LOADED_BYTES`` need a URI that Arrow can open, such as ``s3://``.
    """

    def read_records(files: Iterator[tuple]) -> Iterator[tuple]:
        for path, content in files:
            with (
                _open_input_file(path) if content is None else io.BytesIO(content)
            ) as file:
                for offset, member in _iter_gzip_members(file):
                    try:
                        *fields, payload = _parse_record(member)
                        yield path, offset, None, *fields, payload if payloads else None
                    except ValueError as error:
                        if strict:
                            raise ValueError(
                                f"{path} at byte {offset}: {error}"
                            ) from None
                        yield path, offset, str(error), *[None] * 8

    small_df = archives.filter(F.col("length") <= MAX_LOADED_BYTES).select(
        "path", "content"
    )
    large_df = archives.filter(F.col("length") > MAX_LOADED_BYTES).select("path")
    return map_rows(
        small_df.unionByName(large_df, allowMissingColumns=True),
        read_records,
        RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and size from the record it refers to, if the digests match."""
    records_df = materialize(records_df, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    join_keys = ["refers_to", "payload_digest"]
    payload_cols = ["payload_bytes", "payload"]
    non_revisits_df = records_df.filter(~is_revisit)
    targets_df = non_revisits_df.filter("record_id IS NOT NULL").withColumn(
        "refers_to", F.col("record_id")
    )
    originals_df = first_per_key(
        targets_df.select(*join_keys, *payload_cols), join_keys, ["payload_bytes"]
    )
    return non_revisits_df.unionByName(
        lookup_join(
            records_df.filter(is_revisit).drop(*payload_cols), originals_df, join_keys
        )
    )


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``."""
    return F.regexp_extract(record_id_col, r"^<urn:page:[^:]+:(-?\d+)>$", 1).try_cast(
        "long"
    )


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page id that each duplicate revisits, shuffling only digests to find it."""
    pages = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible_df = pages.filter(F.length("payload") >= min_bytes)
    digests_df = materialize(eligible_df.select("page_id", "content"), "digests")
    originals_df = digests_df.groupBy("content").agg(F.min("page_id").alias("original"))
    revisits_df = (
        lookup_join(digests_df, originals_df, ["content"])
        .filter("page_id > original")
        .distinct()
    )
    # Materialise the revisits so Spark knows their size and can broadcast them if small enough.
    return lookup_join(
        pages, materialize(revisits_df, "revisits"), ["page_id", "content"]
    ).drop("content")


def _serialize_record(page: tuple, id_prefix: str, date: str) -> bytes:
    is_response = page.original is None
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    block = f"{http_prefix}{len(page.payload)}\r\n\r\n".encode() + (
        page.payload if is_response else b""
    )
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": f"<{id_prefix}{page.page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page.url or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{_base32_sha1(page.payload)}",
        "WARC-Block-Digest": f"sha1:{_base32_sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if not is_response:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{id_prefix}{page.original}>"
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join((header_text.encode(), _BLANK_LINE, block, _BLANK_LINE))


def _to_text_writer_rows(members: Iterator[bytes]) -> Iterator[tuple[bytes]]:
    """Batch gzip members into rows, dropping the last byte, which the NUL line separator restores.

    That byte is the most significant byte of the member's uncompressed size, so it is zero for
    records under 16 MB. If a batch ends in a non-zero byte, an empty member is appended as padding.
    """

    def to_row(buffer: bytearray) -> tuple[bytes]:
        padding = zlib.compress(b"", wbits=_GZIP_WINDOW) if buffer[-1] else b""
        return (bytes(buffer + padding)[:-1],)

    buffer = bytearray()
    for member in members:
        buffer += member
        if len(buffer) >= _LINE_BYTES:
            yield to_row(buffer)
            buffer.clear()
    if buffer:
        yield to_row(buffer)


def _iter_gzip_members(file: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield (offset, content) for each non-empty gzip member. Content is None if it is corrupt."""
    buffer, buffer_start = b"", 0

    def read_at(position: int) -> bytes:
        nonlocal buffer, buffer_start
        if (
            not buffer_start
            <= position
            <= buffer_start + len(buffer) - len(_GZIP_MAGIC)
        ):
            file.seek(position)
            buffer, buffer_start = file.read(_READ_BYTES), position
        return buffer[position - buffer_start : position - buffer_start + _FEED_BYTES]

    def find_next_magic(position: int) -> int:
        while len(data := read_at(position)) >= len(_GZIP_MAGIC):
            if (index := data.find(_GZIP_MAGIC)) >= 0:
                return position + index
            position += len(data) - len(_GZIP_MAGIC) + 1
        return position + len(data)

    start = 0
    while read_at(start):
        decompressor, chunks, position = zlib.decompressobj(_GZIP_WINDOW), [], start
        try:
            while not decompressor.eof and (data := read_at(position)):
                chunks.append(decompressor.decompress(data))
                position += len(data) - len(decompressor.unused_data)
        except zlib.error:
            chunks.clear()
        if any(chunks) or not decompressor.eof:
            yield start, b"".join(chunks) if decompressor.eof else None
        start = position if decompressor.eof else find_next_magic(start + 1)


def _parse_record(member: bytes | None) -> tuple:
    if member is None:
        raise ValueError("broken gzip member")
    header_bytes, _, body = member.partition(_BLANK_LINE)
    version, *lines = re.split(r"\r\n(?![ \t])", header_bytes.decode(errors="replace"))
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = (line.partition(":") for line in lines)
    headers = {
        name.strip().lower(): " ".join(value.split()) for name, _, value in fields
    }
    length = headers.get("content-length", "")
    if not length.isdecimal() or body[int(length) :] != _BLANK_LINE:
        raise ValueError("wrong content length")
    block = payload = body[: int(length)]
    _verify_digest(block, headers.get("warc-block-digest"), "block")
    header_names = ("type", "record-id", "refers-to", "target-uri", "date")
    metadata = tuple(headers.get(f"warc-{name}") for name in header_names)
    declared_digest = headers.get("warc-payload-digest")
    if headers.get("warc-type") == "revisit":
        return (
            *metadata,
            declared_digest and declared_digest.removeprefix("sha1:"),
            None,
            None,
        )
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(_BLANK_LINE)[2]
    digest = _base32_sha1(payload)
    if declared_digest != f"sha1:{digest}" and "warc-truncated" not in headers:
        _verify_digest(payload, declared_digest, "payload")
    return *metadata, digest, len(payload), payload


def _verify_digest(data: bytes, declared_digest: str | None, digest_type: str) -> None:
    if declared_digest:
        algorithm, _, expected = declared_digest.lower().partition(":")
        digest = hashlib.new(algorithm.replace("-", ""), data).digest()
        base32_digest = base64.b32encode(digest).decode().lower()
        if expected.rstrip("=") not in (digest.hex(), base32_digest.rstrip("=")):
            raise ValueError(f"wrong {digest_type} digest")


def _base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open_input_file(uri: str) -> BinaryIO:
    if uri.startswith("file:"):
        return open(uri.removeprefix("file:"), "rb")
    filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(path)

"""Build WARC 1.1 records as DataFrame rows, and read and write WARC files.

Each record has a `head` (the raw bytes of its WARC and HTTP headers) and a `payload`. Revisit records have
`is_inline` set to false: they are serialised without the payload and reference the record that contains it.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from tripweave.operators.lookup import Lookup
from tripweave.workspace import spilled

RECORD_DDL = "head binary, payload binary, is_inline boolean"
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_RECORDS_PER_BATCH = 256


def content_hash(payload: Column) -> Column:
    """Return the payload's SHA-256 hash. The SHA-1 conventional in WARC headers is too weak for a unique key."""
    return unhex(sha2(payload, 256))


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC headers. Every 10 hex digits map to 8 Base32 characters."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, _BASE32_DIGITS, _BASE32_ALPHABET)


def header_field(name: str) -> Column:
    """Return the value of a WARC header in `head`, or null if the header is missing."""
    warc_headers = substring_index(col("head").cast("string"), _RECORD_END, 1)
    return get(
        regexp_extract_all(warc_headers, lit(rf"\r\n(?i:{name}):[ \t]*([^\r]*)")), 0
    )


def record_bytes() -> Column:
    """Serialise a record to the bytes stored in a WARC file."""
    return concat(_record_without_terminator(), lit(_RECORD_END.encode()))


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Build one record per row of `page_id`, `url` and `html`, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the
    response and the others become revisit records. Rows tied for the largest id, such as duplicates, are all
    responses, and null ids sort lowest. Null HTML becomes an empty payload, a null URL becomes `about:blank`, and
    whitespace in URLs is percent-encoded. Empty input gives no records, and other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        content_hash(payload).alias("address"),
    )
    hashed_pages = hashed_pages.withColumn("record_id", _record_id())
    latest = F.max(struct("page_id", "record_id")).alias("original")
    eligible = hashed_pages.where(length("payload") >= min_revisit_bytes)
    payload_groups = eligible.groupBy("address").agg(latest, count("*").alias("n"))
    joined = Lookup(spilled(payload_groups.where("n > 1").drop("n")), ["address"]).join(
        hashed_pages, "left"
    )
    is_revisit = isnotnull("original.page_id") & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    return joined.select(
        _build_header(is_revisit, captured_at).alias("head"),
        "payload",
        (~is_revisit).alias("is_inline"),
    )


def _record_id() -> Column:
    """Generate a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = md5(concat_ws("\n", "page_id", "url", F.hex("address")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_header(is_revisit: Column, captured_at: str) -> Column:
    def format_headers(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return concat(concat_ws("\r\n", lit(first_line), *lines), lit(_RECORD_END))

    uri = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    payload_size = length("payload")
    http_headers = format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": payload_size,
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        PAGE_ID: col("page_id"),
        REFERS_TO_PAGE_ID: when(is_revisit, col("original.page_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    return concat(format_headers("WARC/1.1", fields), http_headers).cast("binary")


def _record_without_terminator() -> Column:
    return when(col("is_inline"), concat("head", "payload")).otherwise(col("head"))


def write_warc_files(
    records: DataFrame, folder: str, records_per_file: int = 10_000
) -> None:
    """Write records in parallel to a new directory of gzipped WARC files."""
    options = {
        "lineSep": _RECORD_END,
        "compression": "gzip",
        "maxRecordsPerFile": records_per_file,
    }
    records.select(_record_without_terminator().cast("string")).write.options(
        **options
    ).text(folder)


def read_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, each under 2 GB. A malformed file fails the job.

    Revisit records are stored without a payload, so their `payload` is null. Use `WebArchive` to resolve it.
    """
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select("content")
        .mapInArrow(_split_files, RECORD_DDL)
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("head", pa.binary()), ("payload", pa.binary()), ("is_inline", pa.bool_())]
    )
    for content in (cell.as_py() for batch in batches for cell in batch["content"]):
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(b"\x1f\x8b")
            else io.BytesIO(content)
        )
        for records in batched(_split_records(stream), _RECORDS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*records, strict=True)], schema=schema
            )


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes | None, bool]]:
    blank_line = _RECORD_END.encode()
    while header := stream.readline():
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*([0-9]+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not (
            header.startswith(b"WARC/")
            and length_match
            and stream.read(len(blank_line)) == blank_line
        ):
            raise ValueError(f"malformed WARC record, which begins {header[:80]!r}")
        if re.search(rb"(?i)\r\nWARC-Type:[ \t]*revisit", header):
            yield header + block, None, False
        elif re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header):
            http_headers, separator, payload = block.partition(blank_line)
            yield header + http_headers + separator, payload, True
        else:
            yield header, block, True

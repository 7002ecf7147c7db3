"""A content-addressed web archive that stores deduplicated payloads separately from the raw record headers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    when,
)

from tripweave.llm import warc
from tripweave.llm.corpus import read_corpus
from tripweave.operators.lookup import Lookup
from tripweave.operators.skew import HotKeys
from tripweave.workspace import generate_scratch_path, spilled

_HEADS_SCHEMA = "head binary, is_inline boolean, address binary"
_PAYLOADS_SCHEMA = "address binary, payload binary"


@dataclass(frozen=True)
class WebArchive:
    """A directory with two tables: `heads` (all record headers) and `payloads` (deduplicated, keyed by SHA-256)."""

    spark: SparkSession
    folder: str

    def write(self, records: DataFrame) -> None:
        """Write rows with the `warc.RECORD_DDL` schema to a new archive.

        Duplicate records and null payloads are preserved, and empty input produces an empty archive. Only payloads
        whose hash occurs more than once are shuffled, and those are compared byte for byte.
        """
        address = warc.content_hash(col("payload")).alias("address")
        hashed_records = records.select("head", "payload", "is_inline", address)
        self._store(hashed_records.drop("payload"), "heads")
        duplicate_counts = (
            self.heads()
            .dropna(subset="address")
            .groupBy("address")
            .count()
            .where("count > 1")
        )
        duplicates = Lookup(spilled(duplicate_counts.select("address")), ["address"])
        payloads = hashed_records.where(isnotnull("payload")).select(
            "address", "payload"
        )
        if duplicates.size.rows:
            payloads = duplicates.join(payloads, "anti").union(
                duplicates.join(payloads, "semi").distinct()
            )
        self._store(payloads, "payloads")
        if (
            duplicates.size.rows
            and duplicates.join(self.payloads(), "semi").count() != duplicates.size.rows
        ):
            raise ValueError(f"different payloads share a digest in {self.folder}")

    def read(self) -> DataFrame:
        """Read the records with their full payloads. A missing or corrupt payload fails the job.

        A revisit record stored without a payload, as is the case for those from WARC files, gets the payload of the
        record it references. If that record is not in the archive, the payload stays null.
        """
        headers = _resolve_revisit_addresses(self.heads())
        address = col("address")
        verified_payload = when(
            warc.content_hash(col("payload")) == address, col("payload")
        )
        payloads = self.payloads().select("address", verified_payload.alias("payload"))
        joined = HotKeys(headers, ["address"]).join(headers, payloads, "left")
        payload = when(
            address.isNotNull(), coalesce("payload", _corrupt_payload_error(address))
        )
        return joined.select("head", payload.alias("payload"), "is_inline")

    def heads(self) -> DataFrame:
        """Read the header table: each record's `head`, `is_inline` flag and payload `address`."""
        return self.spark.read.schema(_HEADS_SCHEMA).parquet(f"{self.folder}/heads")

    def payloads(self) -> DataFrame:
        """Read the payload table: each distinct `payload` and its `address`."""
        return self.spark.read.schema(_PAYLOADS_SCHEMA).parquet(
            f"{self.folder}/payloads"
        )

    def _store(self, df: DataFrame, table: str) -> None:
        df.write.parquet(f"{self.folder}/{table}", compression="zstd")


def _resolve_revisit_addresses(headers: DataFrame) -> DataFrame:
    """Fill each revisit record's missing `address` from the record it references, unless that id is ambiguous."""
    unresolved = isnull("address") & col("is_inline").eqNullSafe(False)
    revisits = headers.where(unresolved).select(
        "head", "is_inline", warc.header_field("WARC-Refers-To").alias("record_id")
    )
    if revisits.isEmpty():
        return headers
    by_record_id = headers.dropna(subset="address").groupBy(
        warc.header_field("WARC-Record-ID").alias("record_id")
    )
    originals = by_record_id.agg(
        when(F.min("address") == F.max("address"), F.min("address")).alias("address")
    )
    resolved_revisits = (
        Lookup(spilled(originals), ["record_id"])
        .join(revisits, "left")
        .drop("record_id")
    )
    return headers.where(~unresolved).unionByName(resolved_revisits)


def _corrupt_payload_error(address: Column) -> Column:
    return raise_error(
        concat(
            lit("the archive has no intact payload with the SHA-256 "), F.hex(address)
        )
    )


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through an archive and report each page's payload size, digest and revisit target."""
    archive = WebArchive(spark, generate_scratch_path(spark, "web-archive"))
    archive.write(warc.build_page_records(read_corpus(spark, data_dir, "pages")))
    return archive.read().select(
        warc.header_field(warc.PAGE_ID).cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(col("payload")).alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field(warc.REFERS_TO_PAGE_ID).cast("long").alias("refers_to"),
    )

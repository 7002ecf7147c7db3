import base64
import gzip
import hashlib

import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    random_text,
    assert_same_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tripweave.llm import warc
from tripweave.llm.archive import WebArchive, archive_report

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic test data: a payload and a URL that mimic WARC record headers.
WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 3\r\n\r\n"
)
ROWS = [
    (1, "http://a/", WARC_LIKE_PAYLOAD),
    (9, "http://b/\r\nWARC-Page-ID: 4", WARC_LIKE_PAYLOAD),
    (None, None, WARC_LIKE_PAYLOAD),
    (2, "http://c/ü", None),
    (3, "", ""),
    (5, "http://d/", "twice"),
    (5, "http://d/", "twice"),
    (6, "http://e/", random_text(1, 200_000)),
    *((page_id, "http://hot/", "hot") for page_id in range(100, 3000)),
]


def brute_force(rows):
    latest_id_by_html = {}
    for page_id, _, html in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        latest_id_by_html[html or ""] = page_id
    for page_id, _, html in rows:
        payload = (html or "").encode()
        latest_id = latest_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if latest_id == page_id else ("revisit", latest_id)
        )


def serialize_records(records):
    return sorted(
        bytes(row[0]) for row in records.select(warc.record_bytes()).collect()
    )


def test_report_handles_edge_case_pages(spark, tmp_path, as_if_large):
    table(spark, ROWS, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(archive_report(spark, str(tmp_path)), brute_force(ROWS))


def test_records_round_trip_through_warc_files_and_archive(spark, tmp_path):
    records = warc.build_page_records(
        with_conflicting_columns(
            table(spark, ROWS, PAGES_SCHEMA), "payload", "address", "head"
        )
    )
    warc.write_warc_files(records, f"{tmp_path}/files", records_per_file=500)
    archive = WebArchive(spark, f"{tmp_path}/archive")
    archive.write(warc.read_warc_files(spark, f"{tmp_path}/files"))

    expected = serialize_records(records)
    assert serialize_records(archive.read()) == expected
    assert archive.payloads().count() == len({html or "" for _, _, html in ROWS})
    file_contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "files").glob("part-*")
    ]
    assert sum(map(len, file_contents)) == sum(map(len, expected))


def test_imported_revisit_records_resolve_to_referenced_payload(
    spark, tmp_path, as_if_large
):
    page_id = warc.header_field(warc.PAGE_ID).cast("long")
    records = warc.build_page_records(table(spark, ROWS, PAGES_SCHEMA))
    warc.write_warc_files(records.where(~page_id.eqNullSafe(3)), f"{tmp_path}/files")
    archive = WebArchive(spark, f"{tmp_path}/archive")
    archive.write(warc.read_warc_files(spark, f"{tmp_path}/files"))

    orphaned_revisit = (2, None)
    expected = [(row[0], row[2]) for row in ROWS if row[0] not in (2, 3)]
    assert_same_rows(
        archive.read().select(page_id, col("payload").cast("string")),
        [orphaned_revisit, *expected],
    )


def test_min_revisit_bytes_excludes_small_payloads(spark):
    records = warc.build_page_records(
        table(spark, ROWS[:5], PAGES_SCHEMA), min_revisit_bytes=1
    )
    assert records.where(warc.header_field("WARC-Type") == "revisit").count() == 2


@pytest.mark.parametrize(
    "damage", [lambda df: df.withColumn("payload", df.address), lambda df: df.limit(0)]
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, damage):
    archive = WebArchive(spark, f"{tmp_path}/intact")
    archive.write(warc.build_page_records(table(spark, ROWS[:2], PAGES_SCHEMA)))
    archive.heads().write.parquet(f"{tmp_path}/damaged/heads")
    damage(archive.payloads()).write.parquet(f"{tmp_path}/damaged/payloads")
    with pytest.raises(Exception, match="no intact payload"):
        WebArchive(spark, f"{tmp_path}/damaged").read().collect()


def test_truncated_warc_file_raises(spark, tmp_path):
    # The record is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(Exception, match="malformed WARC record"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(warc.build_page_records(table(spark, [], PAGES_SCHEMA)))
    assert archive.read().collect() == []


def test_report_matches_brute_force(spark, sample_dir):
    assert_same_rows(
        archive_report(spark, sample_dir),
        brute_force(read_sample_rows(sample_dir, "pages", "page_id", "url", "html")),
    )

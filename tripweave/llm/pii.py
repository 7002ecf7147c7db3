"""PII detection and masking by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords such as "IBAN". Small parsers then
expand each anchor to its full span and validate it. Texts are processed within their partition, with no shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from tripweave.llm.columns import text_or_empty, expand_struct
from tripweave.llm.corpus import read_corpus
from tripweave.llm.pii_parsers import PATTERN_ONLY_KINDS, PiiScanner, redact

_PII_RESULT_SCHEMA = (
    "pii_spans array<struct<kind: string, start: int, end: int>>, masked_text string"
)


def with_pii(documents: DataFrame) -> DataFrame:
    """Add the `pii_spans` detected in `text`, and `masked_text` with each span replaced by a placeholder.

    A span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are the leftmost non-overlapping
    matches of each kind, and a candidate that fails validation is not rescanned.

    Rows are processed independently regardless of text length, so duplicates are preserved and empty input gives
    empty output. Null or empty text has no spans and is returned unchanged as `masked_text`. The two result columns
    overwrite existing columns of the same name; all others pass through.
    """
    scanned = expand_struct(
        documents, arrow_udf(_scan_batches, _PII_RESULT_SCHEMA)(text_or_empty())
    )
    return scanned.withColumn("masked_text", coalesce("masked_text", "text"))


def mask_pii_text(documents: DataFrame) -> DataFrame:
    """Replace `text` with the `masked_text` that `with_pii` produces, preserving all rows and other columns."""
    masked_text = arrow_udf(_scan_batches, _PII_RESULT_SCHEMA)(text_or_empty())[
        "masked_text"
    ]
    return documents.withColumn("text", coalesce(masked_text, "text"))


def _scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield the PII spans and masked texts for each batch. The masked text is null where no PII is found."""
    scanner = PiiScanner()
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    for texts in batches:
        all_spans, masked_texts = [], []
        for scalar in texts:
            text = scalar.as_py()
            spans = scanner.spans(text)
            all_spans.append(spans)
            masked_texts.append(redact(text, spans) if spans else None)
        fields = [
            pa.array(all_spans, pa.list_(span_type)),
            pa.array(masked_texts, pa.string()),
        ]
        yield pa.StructArray.from_arrays(fields, ["pii_spans", "masked_text"])


def _listed(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone number counts, and the offsets of all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    return with_pii(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_ONLY_KINDS
        ),
        sha2(_listed(filter_spans(*PATTERN_ONLY_KINDS)), 256).alias("base_sha256"),
        _listed(col("pii_spans")).alias("spans"),
    )

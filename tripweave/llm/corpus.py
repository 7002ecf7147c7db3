"""Schemas and reader for corpus tables, each stored as `<name>.parquet` in the corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from tripweave.sources.dataset import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )

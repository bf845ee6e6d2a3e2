"""Schemas and readers for the tables in a corpus folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from streamtables.sources.readers import read_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training documents."""
    return read_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages."""
    return read_table(spark, data_dir, "pages", PAGES_SCHEMA)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items, which must not leak into the training data."""
    return read_table(spark, data_dir, "benchmark", BENCHMARK_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality and toxicity labels, which cover a subset of the documents."""
    return read_table(spark, data_dir, "labels", LABELS_SCHEMA)

"""Schemas and reader for training corpus tables, stored as `<table>.parquet` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from folioflow.sources.tables import read_table

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning `documents` if it has too few files to use all cores."""
    return read_table(
        spark, data_dir, name, spread=name == "documents", schema=SCHEMAS[name]
    )

"""Databases and tables in the session's catalog."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from folioflow.sources.filesystem import qualify_path
from folioflow.sources.versions import replace_output


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of an optionally qualified name for safe use in SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist, by default in the warehouse directory."""
    location_sql = _location_clause(qualify_path(spark, location)) if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_sql}"
    )


def overwrite_table(df: DataFrame, table: str) -> None:
    """Overwrite an external Parquet table with `df`, creating the table if it does not exist.

    The data is written to a new directory before the table location is updated. Spark's overwrite
    mode would truncate the table first, and leave it empty if the write failed.
    """
    spark = df.sparkSession
    catalog = df.sparkSession.catalog
    table_exists = catalog.tableExists(quote_identifier(table))
    if table_exists and spark.table(quote_identifier(table)).dtypes != df.dtypes:
        raise ValueError(f"The table {table} exists with other columns.")
    database, _, table_name = table.rpartition(".")
    database_uri = catalog.getDatabase(
        quote_identifier(database or catalog.currentDatabase())
    ).locationUri
    with replace_output(spark, unquote(database_uri), table_name) as path:
        df.write.parquet(path)
    if table_exists:
        spark.sql(f"ALTER TABLE {quote_identifier(table)} SET {_location_clause(path)}")
    else:
        catalog.createTable(quote_identifier(table), path, "parquet", df.schema)

"""File listing for the exam download directory."""

from pyspark.sql import DataFrame, SparkSession

from folioflow.sources.filesystem import qualify_path


def list_downloads(spark: SparkSession, download_dir: str) -> DataFrame:
    """List the directory's non-empty files in the `exam_files` schema, without opening them.

    `file_id` is a hash of the relative path, so it is stable across listings.
    """
    root_length = len(qualify_path(spark, download_dir).rstrip("/"))
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(download_dir)
    )
    return files.selectExpr(
        f"substring(path, {root_length + 2}) AS path", "length"
    ).selectExpr("xxhash64(path) AS file_id", "path", "length AS size_bytes")

"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

Every executor can reach that folder, so losing an executor loses nothing.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from folioflow.sources.filesystem import qualify_path, get_filesystem_and_path

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="folioflow-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name suitable for a directory or database."""
    return f"{prefix}_{uuid.uuid4().hex}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for one run's outputs."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{generate_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, so multiple steps can reuse it.

    The result is written as Parquet. Unlike a checkpoint, this allows column pruning downstream
    and gives Spark an accurate size for broadcast decisions. The staging directory is deleted
    when the enclosing `materialization_scope` exits, or on application exit if there is none.
    """
    spark = df.sparkSession
    with _staging_dir(spark) as path:
        df.write.parquet(path, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, join_key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` bucketed by `join_key`, to avoid shuffling large rows in a later join.

    Bucketing requires a catalog table, so one is registered just long enough to load it.
    """
    spark = df.sparkSession
    table_name = generate_unique_name("stage")
    with _staging_dir(spark) as path:
        df.write.bucketBy(num_buckets, join_key).saveAsTable(
            table_name,
            "parquet",
            "errorifexists",
            path=qualify_path(spark, path),
            compression="zstd",
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def _staging_dir(spark: SparkSession) -> Iterator[str]:
    """Yield a unique staging path and register it for cleanup once the block has written to it."""
    path = make_scratch_path(spark, "stage")
    yield path
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if stack := _cleanup_stack.get():
        stack.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)


@contextmanager
def materialization_scope() -> Iterator[None]:
    """Delete data materialized in the block on exit, so long-running jobs do not leak storage."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield

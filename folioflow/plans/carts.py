"""Queries on users' carts."""

from pyspark.sql import DataFrame, SparkSession

from folioflow.jobs.reports import write_cart_exports
from folioflow.operators.carts import replay, views
from folioflow.sources.tables import read_table, read_table_stream
from folioflow.sources.workspace import make_scratch_path
from folioflow.streaming.carts import get_cart_table, start_cart_stream


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "api_log"), read_table(
        spark, data_dir, "questions"
    )


def cart_operation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each cart operation and the resulting cart size."""
    requests, questions = _read_inputs(spark, data_dir)
    return replay.compute_operation_statuses(
        replay.extract_cart_operations(requests), questions
    )


def stream_cart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests into the cart state table and return its contents."""
    work_dir = make_scratch_path(spark, "carts")
    start_cart_stream(
        read_table_stream(spark, data_dir, "api_log"),
        lambda: read_table(spark, data_dir, "questions"),
        f"{work_dir}/carts",
        f"{work_dir}/progress",
    ).awaitTermination()
    carts = replay.with_cart_positions(
        get_cart_table(spark, f"{work_dir}/carts").read()
    )
    return carts.select("user_id", "question_id", "cart_pos", "added_at")


def cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current cart's questions in order, with answers hidden from students."""
    requests, questions = _read_inputs(spark, data_dir)
    carts = replay.get_current_carts(requests, questions)
    return views.get_cart_contents(carts, replay.get_cart_owners(requests), questions)


def mock_exam_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered mock exam with answers from each teacher's cart."""
    requests, questions = _read_inputs(spark, data_dir)
    carts = replay.get_current_carts(requests, questions)
    return views.build_mock_exam_sheets(
        carts, replay.get_cart_owners(requests), questions
    )


def export_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each teacher's cart as a JSON array of documents and return the exports."""
    return write_cart_exports(
        *_read_inputs(spark, data_dir), make_scratch_path(spark, "exports")
    )

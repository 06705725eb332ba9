"""Write extraction outputs (documents, rejects and a report) as JSON Lines.

Each job releases its materialized stages on exit, so it runs on a copy of the given pipeline.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from folioflow.concurrency import run_concurrently
from folioflow.operators.extraction.stages import ExtractionPipeline
from folioflow.sources.formats import write_json_lines
from folioflow.sources.rules import read_rules
from folioflow.sources.tables import read_table
from folioflow.sources.versions import replace_output
from folioflow.sources.workspace import materialization_scope

EXTRACTION = "extraction"
DOCUMENTS = "documents"
REJECTS = "rejects"
REPORT = "report"


class ExtractionOutputs(NamedTuple):
    """The stored outputs of an extraction run."""

    documents: DataFrame
    rejects: DataFrame
    report: DataFrame


def open_extraction(spark: SparkSession, data_dir: str) -> ExtractionPipeline:
    """Build an extraction pipeline from the exam tables in `data_dir`."""
    return ExtractionPipeline(
        files=read_table(spark, data_dir, "exam_files"),
        pages=read_table(spark, data_dir, "exam_pages", spread=True),
        lines=read_table(spark, data_dir, "exam_lines", spread=True),
        rules=read_rules(spark, data_dir),
    )


@materialization_scope()
def write_rejects(extraction: ExtractionPipeline, output_dir: str) -> DataFrame:
    """Overwrite the rejected questions in `output_dir` and return the stored rows."""
    with replace_output(extraction.files.sparkSession, output_dir, REJECTS) as path:
        return write_json_lines(replace(extraction).rejects(), path)


@materialization_scope()
def write_extraction(
    extraction: ExtractionPipeline, output_dir: str
) -> ExtractionOutputs:
    """Run the full extraction and atomically replace all three outputs in `output_dir`."""
    spark, extraction = extraction.files.sparkSession, replace(extraction)
    with replace_output(spark, output_dir, EXTRACTION) as version_dir:
        outputs = run_concurrently(
            spark,
            lambda: write_json_lines(extraction.corpus(), f"{version_dir}/{DOCUMENTS}"),
            lambda: write_json_lines(extraction.rejects(), f"{version_dir}/{REJECTS}"),
            lambda: write_json_lines(extraction.report, f"{version_dir}/{REPORT}"),
        )
    return ExtractionOutputs(*outputs)

"""Backfill competence labels in the document store and report the classifier's accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from folioflow.concurrency import run_concurrently
from folioflow.operators.classify.backfill import infer_missing_labels
from folioflow.operators.classify.naive_bayes import NaiveBayes
from folioflow.operators.classify.samples import (
    LABELLED_YEAR,
    needs_label,
    training_set,
)
from folioflow.sources.formats import write_json_lines
from folioflow.sources.rules import TextRules
from folioflow.sources.stores import document_store
from folioflow.sources.versions import replace_output
from folioflow.sources.workspace import materialization_scope

MIN_SAMPLES = 10
REPORT = "classification"


@materialization_scope()
def backfill_competences(
    spark: SparkSession,
    store_dir: str,
    report_dir: str,
    rules: TextRules,
    year: int = LABELLED_YEAR,
) -> DataFrame:
    """Label the store's unlabelled general questions and return the stored report.

    The store is not modified if there are fewer than `MIN_SAMPLES` training samples. Existing
    labels are never overwritten, so the backfill is idempotent.
    """
    store = document_store(spark, store_dir)
    questions = store.read()
    model = NaiveBayes.fit(training_set(questions, year), rules)
    to_label = questions.where(
        needs_label(year) & lit(model.sample_count >= MIN_SAMPLES)
    )

    def write_labels() -> None:
        if not to_label.isEmpty():
            store.upsert(infer_missing_labels(questions, model, rules, year))

    _, evaluation = run_concurrently(spark, write_labels, model.leave_one_out)
    with replace_output(spark, report_dir, REPORT) as path:
        return write_json_lines(_build_report(evaluation, to_label), path)


def _build_report(evaluation: DataFrame, backfilled: DataFrame) -> DataFrame:
    counts = backfilled.groupBy("ano").count()
    counts_by_year = counts.selectExpr(
        "map_from_entries(sort_array(collect_list(struct(string(ano), count))))"
    )
    return evaluation.selectExpr(
        "count(*) AS samples", "max(accuracy) AS accuracy", "max(baseline) AS baseline"
    ).withColumn("inferred_per_year", counts_by_year.scalar())

"""Backfill missing competence labels on general questions with model predictions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from folioflow.operators.classify.naive_bayes import NaiveBayes
from folioflow.operators.classify.samples import (
    LABELLED_YEAR,
    needs_label,
    tokenize_questions,
    statement_key,
)
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import first_per_key
from folioflow.sources.rules import TextRules
from folioflow.sources.workspace import materialize

INFERRED = "inferido"


def infer_missing_labels(
    questions: DataFrame, model: NaiveBayes, rules: TextRules, year: int = LABELLED_YEAR
) -> DataFrame:
    """Return full rows for questions that need a label, with the prediction marked as inferred.

    Each statement is classified once, so all duplicates of a question get the same competence.
    """
    unlabelled = questions.where(needs_label(year)).withColumn(
        "statement_key", statement_key()
    )
    texts = unlabelled.select(
        "statement_key", "id", "texto_base", "enunciado", "alternativas"
    )
    deduplicated = first_per_key(texts, ["statement_key"], ["id"])
    statements = tokenize_questions(
        deduplicated.withColumn("id", col("statement_key")), rules
    )
    labels = materialize(
        model.predict(statements).selectExpr("id AS statement_key", "label")
    )
    return (
        skew_aware_join(unlabelled, labels, ["statement_key"], "id", "inner")
        .withColumns({"competencias": array("label"), "fonte_metadados": lit(INFERRED)})
        .select(*questions.columns)
    )

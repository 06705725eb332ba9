"""Queries on the competence classifier."""

from pyspark.sql import DataFrame, SparkSession

from folioflow.jobs import labelling
from folioflow.jobs.store import load_documents
from folioflow.operators.classify import samples
from folioflow.operators.classify.naive_bayes import NaiveBayes
from folioflow.sources.rules import TextRules, read_rules
from folioflow.sources.stores import document_store
from folioflow.sources.tables import read_table
from folioflow.sources.workspace import make_scratch_path


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions", spread=True)


def _fit_model(questions: DataFrame, rules: TextRules) -> NaiveBayes:
    return NaiveBayes.fit(samples.training_set(questions), rules)


def _run_backfill(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    load_documents(_read_questions(spark, data_dir), f"{work}/store")
    return labelling.backfill_competences(
        spark, f"{work}/store", work, read_rules(spark, data_dir)
    )


def classifier_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each question into the word stems used as classifier input."""
    questions = _read_questions(spark, data_dir)
    rules = read_rules(spark, data_dir)
    return samples.tokenize_questions(questions, rules).selectExpr(
        "id", "array_join(tokens, ' ') AS tokens", "size(tokens) AS token_count"
    )


def training_set(
    spark: SparkSession, data_dir: str, year: int = samples.LABELLED_YEAR
) -> DataFrame:
    """Return the officially labelled general questions, deduplicated by statement."""
    return samples.training_set(_read_questions(spark, data_dir), year).drop("text")


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return its counts, priors and likelihoods."""
    return _fit_model(
        _read_questions(spark, data_dir), read_rules(spark, data_dir)
    ).parameters()


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a competence for each unlabelled general question outside the training year."""
    questions = _read_questions(spark, data_dir)
    rules = read_rules(spark, data_dir)
    unlabelled = samples.tokenize_questions(
        questions.where(samples.needs_label()), rules
    )
    return (
        _fit_model(questions, rules)
        .predict(unlabelled)
        .select("id", "class_code", "log_score")
    )


def leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return leave-one-out predictions, with the accuracy and the majority-class baseline."""
    return _fit_model(
        _read_questions(spark, data_dir), read_rules(spark, data_dir)
    ).leave_one_out()


def backfill_competences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus, backfill missing competences, and return each question's label."""
    questions = read_table(spark, data_dir, "questions")
    work_dir = make_scratch_path(spark, "labelling")
    _run_backfill(spark, data_dir, work_dir)
    before_backfill = questions.select(
        "id", samples.needs_label().alias("was_unlabelled")
    )
    labelled = (
        document_store(spark, f"{work_dir}/store").read().join(before_backfill, "id")
    )
    return labelled.selectExpr(
        "id",
        "ano",
        "get(competencias, 0) AS competencia",
        "fonte_metadados",
        "was_unlabelled AND competencia IS NOT NULL AS inferred",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backfill and return inferred label counts per year with evaluation metrics."""
    report = _run_backfill(spark, data_dir, make_scratch_path(spark, "labelling"))
    yearly_report = report.selectExpr(
        "*", "explode_outer(inferred_per_year) AS (ano, inferred)"
    )
    return yearly_report.selectExpr(
        "CAST(ano AS INT)",
        "coalesce(inferred, 0) AS inferred",
        "samples",
        "accuracy",
        "baseline",
    )

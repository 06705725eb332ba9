"""Multinomial naive Bayes implemented with count tables.

MLlib's model smooths the prior, ignores unseen words, and can only be cross-validated by refitting.
With raw counts, leave-one-out validation only needs to subtract the held-out sample's counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    collect_list,
    concat,
    count,
    count_distinct,
    explode_outer,
    expr,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from folioflow.concurrency import run_concurrently
from folioflow.functions.values import typed_literal
from folioflow.operators.classify.samples import extract_stems
from folioflow.operators.frames import evaluate_once
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import top_per_key
from folioflow.sources.rules import TextRules
from folioflow.sources.workspace import materialize

TIE_TOLERANCE = 1e-9

_CLASS_COLUMNS = ("class_code", "label", "class_docs", "class_tokens", "first_ids")
_WEIGHTED_CLASSES = """ARRAY<STRUCT<
    class_code: STRING, label: STRING, class_docs: BIGINT, class_tokens: BIGINT,
    first_ids: ARRAY<STRING>, weight: DOUBLE>>"""


def _compute_class_totals(samples: DataFrame) -> DataFrame:
    # Break ties by each class's smallest sample id, or the second smallest if that one is held out.
    first_ids = (
        top_per_key(samples.select("class_code", "id"), ["class_code"], ["id"], 2)
        .groupBy("class_code")
        .agg(collect_list("id").alias("first_ids"))
    )
    return (
        samples.groupBy("class_code")
        .agg(
            max_by("label", "id").alias("label"),
            count("*").alias("class_docs"),
            F.sum(size("tokens")).alias("class_tokens"),
        )
        .join(first_ids, "class_code")
    )


def _select_fallback_classes(classes: DataFrame) -> DataFrame:
    """Select the classes that can score highest for a document without sharing a token with it.

    Among classes with the same sample count, this is the one with the fewest tokens or, for an
    empty document, the one with the smallest sample id. The second-ranked classes are also kept for
    leave-one-out validation. With n samples there are fewer than sqrt(2n) distinct class sizes,
    regardless of the number of classes.
    """
    first_id = array_min("first_ids")
    by_token_count, by_first_id = (
        top_per_key(classes, ["class_docs"], sort_order, 2)
        for sort_order in (["class_tokens", first_id], [first_id])
    )
    return by_token_count.union(by_first_id).select(
        *_CLASS_COLUMNS, lit(0.0).alias("weight")
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model whose token and class counts are stored as distributed DataFrames."""

    samples: DataFrame
    token_counts: DataFrame
    classes: DataFrame
    vocabulary: int
    sample_count: int
    majority_share: float | None  # Accuracy of the majority-class baseline

    @classmethod
    def fit(cls, training_set: DataFrame, rules: TextRules) -> NaiveBayes:
        """Fit the model by counting samples and tokens per class."""
        samples = materialize(
            training_set.select(
                "id",
                "class_code",
                "label",
                extract_stems("text", rules).alias("tokens"),
            )
        )
        counts = (
            samples.select("class_code", explode_outer("tokens").alias("token"))
            .groupBy("class_code", "token")
            .agg(count("token").alias("token_count"))
        )
        token_counts, classes = run_concurrently(
            samples.sparkSession,
            lambda: materialize(counts),
            lambda: materialize(_compute_class_totals(samples)),
        )
        sizes = classes.selectExpr(
            "sum(class_docs) AS total", "max(class_docs) AS largest"
        )
        vocab_size = token_counts.agg(count_distinct("token")).scalar()
        totals = sizes.select(
            vocab_size, zeroifnull("total"), expr("largest / total")
        ).first()
        return cls(samples, token_counts, classes, *totals)

    def parameters(self) -> DataFrame:
        """Return the counts, log prior and smoothed log likelihood per class and token."""
        return (
            skew_aware_join(
                self.token_counts, self.classes, ["class_code"], "token", "inner"
            )
            .where("token IS NOT NULL OR class_tokens = 0")
            .selectExpr(
                "class_code",
                "token",
                "token_count",
                "class_tokens",
                "class_docs",
                f"{self.sample_count}L AS all_docs",
                f"{self.vocabulary}L AS vocabulary",
                "ln(class_docs / all_docs) AS log_prior",
                """IF(token IS NULL, NULL, ln((token_count + 1) / (class_tokens + vocabulary)))
                    AS log_likelihood""",
            )
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Predict class_code, label and log_score per (id, tokens) row; empty if untrained."""
        unlabelled = documents.withColumn("own_class", lit(None).cast("string"))
        return self._classify(unlabelled, self.sample_count).where(
            lit(self.sample_count > 0)
        )

    def leave_one_out(self) -> DataFrame:
        """Run leave-one-out cross-validation and return each sample's `predicted` class.

        Every row also includes the overall `accuracy` and the majority-class `baseline`.
        """
        labelled = self.samples.withColumnRenamed("class_code", "own_class")
        predictions = materialize(
            self._classify(labelled, self.sample_count - 1).selectExpr(
                "id", "own_class AS class_code", "class_code AS predicted"
            )
        )
        accuracy = predictions.selectExpr(
            "avg(IF(predicted = class_code, 1D, 0D))"
        ).scalar()
        baseline = lit(self.majority_share).cast("double")
        return predictions.withColumns({"accuracy": accuracy, "baseline": baseline})

    def _evidence(self, documents: DataFrame) -> DataFrame:
        """Return the `classes` that share a token with each document, each with its `weight`.

        The weight is the sum of ln(count + 1) over the document's tokens. A token absent from a
        class contributes ln 1 = 0, so the join stays sparse. A document with an `own_class` is held
        out: its tokens are subtracted from the counts, and those unique to it are excluded from
        the `vocabulary` size.
        """
        document_columns = ["id", "own_class", "length"]
        term_frequencies = (
            documents.withColumn("length", size("tokens"))
            .withColumn("token", explode_outer("tokens"))
            .groupBy(*document_columns, "token")
            .agg(count("*").alias("repeats"))
        )
        classes_with_token = count("*").over(Window.partitionBy("token"))
        counts = self.token_counts.withColumn("classes_with_token", classes_with_token)
        adjusted_count = "(token_count - IF(class_code = own_class, repeats, 0))"
        weights = (
            skew_aware_join(term_frequencies, counts, ["token"], "id")
            .groupBy(*document_columns, "class_code")
            .agg(
                expr(f"sum(repeats * ln({adjusted_count} + 1)) AS weight"),
                expr(
                    f"count_if({adjusted_count} = 0 AND classes_with_token = 1) AS exclusive"
                ),
            )
        )
        weighted_class = when(
            isnotnull("class_code"), struct(*_CLASS_COLUMNS, "weight")
        )
        return (
            skew_aware_join(weights, self.classes, ["class_code"], "id")
            .groupBy(*document_columns)
            .agg(
                collect_list(weighted_class).alias("classes"),
                expr(f"{self.vocabulary} - sum(exclusive) AS vocabulary"),
            )
        )

    def _classify(self, documents: DataFrame, sample_count: int) -> DataFrame:
        fallbacks = {
            row.class_code: row.asDict()
            for row in _select_fallback_classes(self.classes).collect()
        }
        fallback_array = typed_literal(list(fallbacks.values()), _WEIGHTED_CLASSES)
        doc_count = "(c.class_docs - IF(c.class_code = own_class, 1, 0))"
        token_count = "(c.class_tokens - IF(c.class_code = own_class, length, 0))"
        candidates = f"""transform(filter(classes, c -> {doc_count} > 0), c -> struct(
            array_min(IF(c.class_code = own_class, array_remove(c.first_ids, id), c.first_ids))
                AS first_id,
            c.class_code,
            c.label,
            ln({doc_count} / {sample_count}) + c.weight
                - IF(vocabulary = 0, 0, length * ln({token_count} + vocabulary)) AS log_score))"""
        best_class = f"array_min(filter(candidates, c -> c.log_score >= best - {TIE_TOLERANCE}D))"
        scored = (
            self._evidence(documents)
            .withColumn("classes", concat("classes", fallback_array))
            .selectExpr("id", "own_class", f"{candidates} AS candidates")
        )
        return (
            evaluate_once(scored, best=array_max("candidates.log_score"))
            .withColumn("winner", expr(best_class))
            .select(
                "id",
                "own_class",
                "winner.class_code",
                "winner.label",
                "winner.log_score",
            )
        )

"""The inverted index and statistics used for ranked search."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    expr,
    inline_outer,
    size,
    sort_array,
)

from folioflow.operators.frames import in_filter_pushdown
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.search.analysis import analyze_fields
from folioflow.sources.rules import TextRules
from folioflow.sources.workspace import materialize

# Maximum number of query terms inlined in the plan as an IN filter. Above this, all terms are kept
# and the join with the searches filters them instead.
MAX_LISTED_TERMS = 10_000

TermFilter = Callable[[Column], Column]


def _any_term(term: Column) -> Column:
    return term != ""


def build_term_filter(
    query_terms: DataFrame, max_terms: int = MAX_LISTED_TERMS
) -> TermFilter:
    """Build a cheap predicate that accepts at least the terms in the `term` column."""
    terms = [
        row.term for row in query_terms.select("term").distinct().take(max_terms + 1)
    ]
    return _any_term if len(terms) > max_terms else lambda term: term.isin(terms)


def _invert_fields(fields: DataFrame, term_filter: TermFilter) -> DataFrame:
    """Replace each field's `terms` with `postings`: its distinct terms and their positions.

    Terms are grouped by sorting within each row, so indexing needs no shuffle and a term that
    appears in every document does not cause skew.
    """
    positions = expr("sequence(0, size(terms) - 1)")
    occurrences = arrays_zip(col("terms").alias("term"), positions.alias("at"))
    term_boundaries = """filter(sequence(0, size(placed)),
        i -> i = 0 OR i = size(placed) OR placed[i].term != placed[i - 1].term)"""
    postings = """transform(slice(edges, 2, size(edges)), (stop, run) -> struct(
        placed[stop - 1].term AS term,
        transform(sequence(edges[run], stop - 1), i -> placed[i].at) AS positions))"""
    return (
        fields.withColumn(
            "placed",
            sort_array(F.filter(occurrences, lambda x: term_filter(x["term"]))),
        )
        .withColumn("edges", expr(term_boundaries))
        .selectExpr("field", "id", "field_length", f"{postings} AS postings")
    )


def _explode_postings(inverted: DataFrame) -> DataFrame:
    # With a non-outer explode, the optimizer would duplicate the inversion in a non-empty filter.
    postings = inverted.select("field", "id", "field_length", inline_outer("postings"))
    return postings.where("term IS NOT NULL")


def build_postings(fields: DataFrame) -> DataFrame:
    """Return one row per field, term and question, with `positions` in ascending order."""
    return _explode_postings(_invert_fields(fields, _any_term))


def compute_field_statistics(fields: DataFrame) -> DataFrame:
    """Count the questions with at least one term, and the total number of terms, per field."""
    return fields.groupBy("field").agg(
        expr("count_if(field_length > 0) AS field_docs"),
        expr("sum(field_length) AS total_length"),
    )


@dataclass(frozen=True)
class SearchIndex:
    """Postings and field statistics of a corpus, whether stored or computed on the fly."""

    postings: DataFrame
    field_stats: DataFrame

    @classmethod
    def of_corpus(
        cls, questions: DataFrame, rules: TextRules, term_filter: TermFilter
    ) -> SearchIndex:
        """Index the terms matching `term_filter` in one scan of a corpus with no stored index."""
        inverted = materialize(
            _invert_fields(analyze_fields(questions, rules), term_filter)
        )
        return cls(_explode_postings(inverted), compute_field_statistics(inverted))

    def of_terms(self, term_filter: TermFilter) -> SearchIndex:
        """Filter a stored index by term, pushing the predicate down to its data pages."""
        with in_filter_pushdown(self.postings.sparkSession):
            postings = materialize(self.postings.where(term_filter(col("term"))))
        return SearchIndex(postings, self.field_stats)

    def term_statistics(self) -> DataFrame:
        """Compute document frequency and total term frequency per field and term."""
        return self.postings.groupBy("field", "term").agg(
            count("*").alias("doc_freq"), F.sum(size("positions")).alias("total_freq")
        )

    def scoring_statistics(self) -> DataFrame:
        """Compute the scoring inputs per field and term: doc_freq, field_docs and avg_length."""
        lengths = self.field_stats.selectExpr(
            "field", "field_docs", "try_divide(total_length, field_docs) AS avg_length"
        )
        # Safe to broadcast: one row for each of the nine searchable fields.
        return (
            self.term_statistics().drop("total_freq").join(broadcast(lengths), "field")
        )

    def annotated_postings(self) -> DataFrame:
        """Join the postings to their `scoring_statistics` on field and term."""
        statistics = materialize(self.scoring_statistics())
        return skew_aware_join(
            self.postings, statistics, ["field", "term"], "id", "inner"
        )

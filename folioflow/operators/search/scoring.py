"""BM25 (Robertson and Zaragoza, 2009) for terms and phrases, with best-field scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, size

from folioflow.functions.values import typed_literal
from folioflow.operators.corpus.access import is_teacher
from folioflow.operators.frames import evaluate_once
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.search.analysis import RUBRIC_FIELD, SEARCHABLE_FIELDS
from folioflow.operators.search.clauses import explode_clause_terms
from folioflow.operators.search.index import SearchIndex
from folioflow.sources.workspace import materialize

K1 = 1.2
B = 0.75
FIELD_WEIGHTS = {"enunciado": 3.0, "texto_base": 1.5}


def may_search_field() -> Column:
    """Return whether the row's `user_role` is allowed to search its `field`.

    Rubrics are filtered out for students before scoring or highlighting; otherwise the hits
    alone would leak the content of a model answer.
    """
    return is_teacher() | (col("field") != RUBRIC_FIELD)


def find_clause_occurrences(clauses: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one row per matching clause, question and field.

    `starts` lists the start position of each match, and `offsets` the term positions relative to
    a start. Each clause is matched once, even if several searches use it. Single terms come
    directly from their postings. Phrase starts are the intersection of the terms' positions
    after subtracting each term's offset.
    """
    matches = skew_aware_join(
        postings, explode_clause_terms(clauses), ["term"], "id", "inner"
    )
    key_cols = ("clause", "id", "field", "field_length")
    single_terms = matches.where("terms = 1").selectExpr(
        *key_cols, "positions AS starts", "array(offset) AS offsets"
    )
    phrase_starts = expr(
        """reduce(parts, transform(parts[0].positions, at -> at - parts[0].offset),
            (starts, p) -> array_intersect(starts, transform(p.positions, at -> at - p.offset)))"""
    )
    phrase_candidates = (
        matches.where("terms > 1")
        .groupBy(*key_cols, "terms")
        .agg(expr("collect_list(struct(offset, positions)) AS parts"))
        .where("size(parts) = terms")
    )
    phrases = evaluate_once(
        phrase_candidates, starts=phrase_starts, offsets=col("parts.offset")
    )
    return single_terms.union(
        phrases.where("size(starts) > 0").select(*single_terms.columns)
    )


def _compute_clause_weights(clauses: DataFrame, index: SearchIndex) -> DataFrame:
    """Compute `weight` (IDF times field boost) per search, clause and permitted field."""
    idf = expr("sum(ln(1 + (field_docs - doc_freq + 0.5D) / (doc_freq + 0.5D)))")
    boost = coalesce(
        typed_literal(FIELD_WEIGHTS, "MAP<STRING, DOUBLE>")[col("field")], lit(1.0)
    )
    return (
        index.scoring_statistics()
        .join(explode_clause_terms(clauses), "term")
        .groupBy("clause", "field", "avg_length")
        .agg((idf * boost).alias("weight"))
        .join(clauses, "clause")
        .where(may_search_field())
        .select("clause", "field", "search_id", "weight", "avg_length")
    )


def compute_best_field_scores(clauses: DataFrame, index: SearchIndex) -> DataFrame:
    """Return the highest weighted field `score` for each search and matching question."""
    occurrences = find_clause_occurrences(clauses, index.postings).withColumn(
        "tf", size("starts")
    )
    weights = materialize(_compute_clause_weights(clauses, index))
    length_norm = f"{1 - B}D + {B}D * field_length / avg_length"
    score = f"weight * tf * {K1 + 1}D / (tf + {K1}D * ({length_norm})) AS score"
    field_scores = (
        expr(f"sum(IF(field = '{name}', score, 0))") for name in SEARCHABLE_FIELDS
    )
    return (
        skew_aware_join(occurrences, weights, ["clause", "field"], "id", "inner")
        .selectExpr("search_id", "id", "field", score)
        # Partition by question so this aggregation and the later corpus join share one shuffle.
        .repartition("id")
        .groupBy("search_id", "id")
        .agg(greatest(*field_scores).alias("score"))
    )

"""Filter, count, facet and paginate search hits."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from folioflow.functions.text import has_text
from folioflow.functions.values import typed_literal
from folioflow.operators.corpus.access import is_teacher
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import (
    MAX_WINDOW_GROUP_LIMIT,
    salted_top_per_key,
    top_per_key,
)
from folioflow.sources.workspace import materialize

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 50
MAX_PAGE_NO = 1_000
MAX_TEXT_LENGTH = 300
SCORE_DECIMALS = 6


class Facet(NamedTuple):
    """A facet's output name and the maximum number of values to return."""

    name: str
    limit: int


# Faceted columns, ordered from most to least selective.
FACETS = {
    "curso": Facet("curso", 50),
    "objetos_conhecimento": Facet("objeto", 30),
    "competencias": Facet("competencia", 30),
    "area": Facet("area", 50),
    "ano": Facet("ano", 30),
    "tipo_questao": Facet("tipo", 5),
    "componente": Facet("componente", 5),
}
FILTERS = (*FACETS, "anulada")
_LIST_COLUMNS = ("objetos_conhecimento", "competencias")


def _as_array_sql(column: str) -> str:
    return column if column in _LIST_COLUMNS else f"array({column})"


def _as_string_array_sql(values: str) -> str:
    return f"array_distinct(CAST({values} AS ARRAY<STRING>))"


def _explode_attribute_values(
    questions: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Unpivot `columns` to one row per question, `attribute` and `value` in its `own_values`."""
    stack_args = ", ".join(
        f"'{column}', {_as_string_array_sql(_as_array_sql(column))}"
        for column in columns
    )
    return (
        questions.selectExpr(
            "*", f"stack({len(columns)}, {stack_args}) AS (attribute, own_values)"
        )
        .withColumn("value", explode("own_values"))
        .where("value IS NOT NULL")
    )


def validate_searches(searches: DataFrame) -> DataFrame:
    """Apply pagination defaults and add `is_valid`, `has_text` and `wanted`.

    `wanted` is a struct with an array of values for each filtered column, and null for the others.
    """
    filters = [
        f"IF(size({column}) > 0, {column}, NULL) AS {column}" for column in FACETS
    ]
    filters.append(
        "IF(include_annulled = false, array(false), array(false, true)) AS anulada"
    )
    is_valid = f"""page_no BETWEEN 1 AND {MAX_PAGE_NO} AND page_size BETWEEN 1 AND {MAX_PAGE_SIZE}
        AND length(q) <= {MAX_TEXT_LENGTH}"""
    return searches.fillna(
        {"page_no": 1, "page_size": DEFAULT_PAGE_SIZE, "q": ""}
    ).select(
        "search_id",
        "user_role",
        "q",
        "page_no",
        "page_size",
        expr(is_valid).alias("is_valid"),
        has_text("q").alias("has_text"),
        expr(f"struct({', '.join(filters)})").alias("wanted"),
    )


def _most_selective_filter_sql() -> str:
    """Build SQL for a search's most selective filter, as a struct of `attribute` and `values`."""
    filters = (
        f"""IF(wanted.{column} IS NULL, NULL,
            struct('{column}' AS attribute, {_as_string_array_sql(f"wanted.{column}")} AS values))"""
        for column in FILTERS
    )
    return f"coalesce({', '.join(filters)})"


def _passes_filters_sql() -> str:
    return " AND ".join(
        f"(wanted.{column} IS NULL OR arrays_overlap(wanted.{column}, {_as_array_sql(column)}))"
        for column in FILTERS
    )


@dataclass(frozen=True)
class SearchPlan:
    """Validated searches, where those that differ only in pagination share a canonical `leader`.

    Only leaders are evaluated, each up to `depth`, the largest rank requested in its group.
    `anchors` are the columns used to join filter-only searches to questions.
    """

    searches: DataFrame
    anchors: list[str]
    max_depth: int

    @classmethod
    def of(cls, searches: DataFrame) -> Self:
        """Build the plan for a table of searches."""
        text_key = when(col("has_text"), struct("q", is_teacher()))
        request_key = when(col("is_valid"), struct(text_key, "wanted"))
        validated = validate_searches(searches).withColumn("request", request_key)
        leaders = (
            validated.where("is_valid")
            .groupBy("request")
            .agg(
                F.min("search_id").alias("leader"),
                expr("max(page_no * page_size) AS depth"),
            )
        )
        planned = materialize(
            skew_aware_join(validated, leaders, ["request"], "search_id")
            .drop("request")
            .withColumn(
                "anchor",
                expr(
                    f"IF(is_valid AND NOT has_text, {_most_selective_filter_sql()}, NULL)"
                ),
            )
        )
        summary = planned.selectExpr(
            "collect_set(anchor.attribute)", "coalesce(max(depth), 1)"
        )
        return cls(planned, *summary.first())

    @property
    def leaders(self) -> DataFrame:
        """The deduplicated searches to evaluate."""
        return self.searches.where("search_id = leader").select(
            "search_id", "depth", "wanted", "anchor"
        )

    def filtered(self, scores: DataFrame, questions: DataFrame) -> DataFrame:
        """Apply each search's filters to its scored questions and return a narrow projection."""
        enriched_scores = scores.join(questions.select("id", *FILTERS), "id")
        return (
            skew_aware_join(enriched_scores, self.leaders, ["search_id"], "id", "inner")
            .where(_passes_filters_sql())
            .select("search_id", "depth", "id", "score")
        )

    def browsed(self, questions: DataFrame) -> DataFrame:
        """Join each filter-only leader to the questions, or question groups, that pass its filters.

        An equi-join on the anchor's values avoids evaluating a selective filter on every row.
        """
        anchor_values = self.leaders.selectExpr(
            "*", "anchor.attribute", "explode(anchor.values) AS value"
        )
        question_values = _explode_attribute_values(
            questions, self.anchors or FILTERS[-1:]
        )
        salt_by = "id" if "id" in questions.columns else ", ".join(FILTERS)
        # Deduplicate: the join emits a question once for each filter value it matches.
        is_first_match = "value = array_min(array_intersect(anchor.values, own_values))"
        return (
            skew_aware_join(
                question_values, anchor_values, ["attribute", "value"], salt_by, "inner"
            )
            .where(lit(bool(self.anchors)))
            .where(
                f"(size(own_values) = 1 OR {is_first_match}) AND {_passes_filters_sql()}"
            )
            .select("search_id", "depth", *questions.columns)
        )

    def totals(self, hit_counts: DataFrame) -> DataFrame:
        """Return each search's exact hit and page counts, or null counts if it is invalid."""
        sums = hit_counts.groupBy(col("search_id").alias("leader")).agg(
            F.sum("count").alias("hits")
        )
        return self.searches.join(sums, "leader", "left").selectExpr(
            "search_id",
            "is_valid",
            "IF(is_valid, coalesce(hits, 0), NULL) AS total",
            "IF(is_valid, (total + page_size - 1) DIV page_size, NULL) AS pages",
        )

    def facets(self, hit_counts: DataFrame) -> DataFrame:
        """Return each facet's top values over all hits of each search; years sort newest first."""
        grouped = _explode_attribute_values(hit_counts, FACETS).groupBy(
            "search_id", "attribute", "value"
        )
        counts = grouped.agg(F.sum("count").alias("total"))
        sort_key = expr("IF(attribute = 'ano', try_cast(value AS BIGINT), total)")
        max_limit = max(facet.limit for facet in FACETS.values())
        facets = typed_literal(
            {column: facet._asdict() for column, facet in FACETS.items()},
            "MAP<STRING, STRUCT<name: STRING, limit: INT>>",
        )
        return (
            top_per_key(
                counts,
                ["search_id", "attribute"],
                [sort_key.desc(), "value"],
                max_limit,
            )
            .withColumn("facet", facets[col("attribute")])
            .where("rank <= facet.limit")
            .transform(self._for_every_search)
            .select("search_id", "facet.name", "value", "total", "rank")
            .toDF("search_id", "facet", "facet_value", "total", "facet_rank")
        )

    def requested_pages(self, hits: DataFrame) -> DataFrame:
        """Return the hits on each search's requested page, with their `hit_rank`.

        Hits are ordered by rounded score with ties broken by id, so nondeterministic
        floating-point summation order cannot make two pages overlap.
        """
        keys = ["search_id"]
        order_by = [F.round("score", SCORE_DECIMALS).desc(), "id"]
        group_limit = min(self.max_depth, MAX_WINDOW_GROUP_LIMIT)
        ranked = top_per_key(
            hits.where(f"depth <= {group_limit}"), keys, order_by, group_limit
        )
        if self.max_depth > group_limit:
            deep_hits = hits.where(f"depth > {group_limit}")
            ranked = ranked.union(
                salted_top_per_key(deep_hits, keys, order_by, col("depth"), "id")
            )
        return (
            self._for_every_search(ranked.drop("depth"))
            .where("(rank - 1) DIV greatest(page_size, 1) + 1 = page_no")
            .selectExpr("search_id", "user_role", "rank AS hit_rank", "id", "score")
        )

    def _for_every_search(self, leader_results: DataFrame) -> DataFrame:
        return leader_results.withColumnRenamed("search_id", "leader").join(
            self.searches, "leader"
        )

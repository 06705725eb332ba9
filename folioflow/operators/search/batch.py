"""Evaluate a table of searches in lazily computed stages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from folioflow.concurrency import stage
from folioflow.operators.corpus.access import PUBLIC_FIELDS, mask_by_role
from folioflow.operators.search import highlights, hits, scoring
from folioflow.operators.search.clauses import (
    explode_clause_terms,
    build_search_clauses,
)
from folioflow.operators.search.index import SearchIndex, build_term_filter
from folioflow.sources.document_schema import DOCUMENT_SCHEMA
from folioflow.sources.rules import TextRules
from folioflow.sources.workspace import materialize


@dataclass(frozen=True)
class SearchBatch:
    """The results of running `searches` against `questions`.

    Scoring uses the stored `index` if given, or else a single scan of the corpus text. Stages are
    shared between results, and each method returns a lazy DataFrame. An invalid search has no hits
    and does not affect the others.

    Identical searches are evaluated once. A filter-only search never materializes all its hits:
    they are counted on the corpus grouped by its filter columns, and paginated as they are found.
    """

    searches: DataFrame
    questions: DataFrame
    rules: TextRules
    index: SearchIndex | None = None

    @stage
    def _clauses(self) -> DataFrame:
        return materialize(build_search_clauses(self.searches, self.rules))

    @stage
    def _needed_index(self) -> SearchIndex:
        term_filter = build_term_filter(explode_clause_terms(self._clauses))
        if self.index:
            return self.index.of_terms(term_filter)
        return SearchIndex.of_corpus(self.questions, self.rules, term_filter)

    @stage
    def _plan(self) -> hits.SearchPlan:
        return hits.SearchPlan.of(self.searches)

    @stage
    def _text_hits(self) -> DataFrame:
        index = self._needed_index
        clauses = self._clauses.join(self._plan.leaders, "search_id", "left_semi")
        scores = scoring.compute_best_field_scores(clauses, index)
        return materialize(self._plan.filtered(scores, self.questions))

    @stage
    def _page(self) -> DataFrame:
        filter_only_hits = self._plan.browsed(self.questions).withColumn(
            "score", lit(1.0)
        )
        candidates = self._text_hits.union(
            filter_only_hits.select(self._text_hits.columns)
        )
        page = materialize(self._plan.requested_pages(candidates))
        return materialize(
            page.join(self.questions.select(*DOCUMENT_SCHEMA.members), "id")
        )

    def scores(self) -> DataFrame:
        """Score every question that matches a search's text, before applying filters."""
        return scoring.compute_best_field_scores(self._clauses, self._needed_index)

    def pages(self) -> DataFrame:
        """Return the full questions on each page, masking answers and rubrics for non-teachers."""
        return mask_by_role(self._page).select(
            "search_id", "hit_rank", "score", *PUBLIC_FIELDS
        )

    def totals(self) -> DataFrame:
        """Return each search's validity flag, hit count and page count."""
        return self._plan.totals(self._counted(self._text_hits))

    def facets(self) -> DataFrame:
        """Return the top values of the seven facets over all hits of each search."""
        enriched_hits = self._text_hits.join(
            self.questions.select("id", *hits.FACETS), "id"
        )
        return self._plan.facets(self._counted(enriched_hits))

    def fragments(self) -> DataFrame:
        """Return highlighted fragments for every matching field of each returned question."""
        return highlights.fragments(self._matched_fields())

    def full_texts(self) -> DataFrame:
        """Render the statement and passage of each returned question as highlighted HTML."""
        return highlights.highlight_full_texts(self._page, self._matched_fields())

    def _counted(self, text_hits: DataFrame) -> DataFrame:
        """Union text and filter-only hits, with each row representing `count` questions."""
        filter_only_counts = self._plan.browsed(
            self.questions.groupBy(*hits.FILTERS).count()
        )
        text_counts = text_hits.withColumn("count", lit(1))
        return text_counts.unionByName(filter_only_counts, allowMissingColumns=True)

    def _matched_fields(self) -> DataFrame:
        return highlights.find_matched_fields(
            self._page, self._clauses, self._needed_index.postings
        )

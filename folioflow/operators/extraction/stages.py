"""End-to-end extraction pipeline, built from lazily computed, cached stages."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from folioflow.concurrency import run_concurrently, stage
from folioflow.operators.catalog.courses import resolve_courses
from folioflow.operators.catalog.files import BOOKLET, MATRIX_YEAR, select_source_files
from folioflow.operators.catalog.pairing import pair_files
from folioflow.operators.corpus.upkeep import select_canonical_spellings
from folioflow.operators.extraction import documents, exams, quality
from folioflow.operators.extraction.answer_keys import read_answer_keys
from folioflow.operators.extraction.cleaning import (
    filter_booklet_lines,
    find_content_pages,
    drop_noise,
)
from folioflow.operators.extraction.rubrics import split_rubrics
from folioflow.operators.file_order import line_order
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.layout.lines import extract_layout_lines
from folioflow.operators.layout.matrices import assign_matrix_versions
from folioflow.sources.rules import TextRules
from folioflow.sources.workspace import materialize


@dataclass(frozen=True)
class ExtractionPipeline:
    """Extraction pipeline over a file listing and its decoded pages and lines.

    Stages are materialized once and reused downstream, while regular methods return lazy
    DataFrames. Requesting a result computes only its upstream stages, running independent ones
    concurrently.
    """

    files: DataFrame
    pages: DataFrame
    lines: DataFrame
    rules: TextRules
    matrix_year: int = MATRIX_YEAR

    @stage
    def courses(self) -> DataFrame:
        """Source files with their role and course."""
        source_files = select_source_files(self.files, self.matrix_year)
        return materialize(resolve_courses(source_files, self.pages, self.rules))

    def headers(self) -> DataFrame:
        """Return the running header (the course name) to remove from each booklet."""
        booklets = self.courses.where(col("file_role") == BOOKLET)
        return booklets.selectExpr("file_id", "curso AS header")

    def pairs(self) -> DataFrame:
        """Return the results of matching each booklet to an answer key, rubric and matrix."""
        return pair_files(self.courses, self.rules, self.matrix_year)

    def companions(self) -> DataFrame:
        """Return the companion files paired with each booklet."""
        return exams.pivot_companion_files(self.pairs(), self.files)

    @stage
    def booklets(self) -> DataFrame:
        """Booklets with their exam's course and companion files."""
        return materialize(exams.build_exam_booklets(self.courses, self.companions()))

    @stage
    def answers(self) -> DataFrame:
        """Entries parsed from all answer keys."""
        return materialize(read_answer_keys(self.lines))

    @stage
    def rubrics(self) -> DataFrame:
        """Model answers parsed from all rubric files."""
        return materialize(split_rubrics(self.lines))

    @stage
    def versions(self) -> DataFrame:
        """Matrix rows labeled with the booklet version they describe."""
        return materialize(assign_matrix_versions(self.pages))

    def best_versions(self) -> DataFrame:
        """Return each booklet's best-matching matrix version, based on its own companion files."""
        return self._best_versions(lambda: materialize(self.companions()))

    @stage
    def matrix_choices(self) -> DataFrame:
        """Each booklet's best-matching matrix version, based on its exam's companion files."""
        return materialize(self._best_versions(lambda: self.booklets))

    @stage
    def text_pages(self) -> DataFrame:
        """Non-draft pages of booklets decoded as plain text."""
        return materialize(find_content_pages(filter_booklet_lines(self.lines)))

    def plain_lines(self) -> DataFrame:
        """Return the cleaned lines of all files decoded as plain-text booklets."""
        pages, headers = self._together(lambda: self.text_pages, self.headers)
        return drop_noise(filter_booklet_lines(self.lines), pages, headers)

    @stage
    def clean_lines(self) -> DataFrame:
        """Each booklet's cleaned lines from its decoded layout, falling back to plain text."""
        pages, headers = self._together(lambda: self.text_pages, self.headers)
        fallback_headers = headers.join(
            self.pages.select("file_id").distinct(), "file_id", "left_anti"
        )
        layout_lines, fallback_lines = self._together(
            lambda: materialize(extract_layout_lines(self.pages, headers, "inner")),
            lambda: materialize(
                drop_noise(
                    filter_booklet_lines(self.lines), pages, fallback_headers, "inner"
                )
            ),
        )
        return layout_lines.unionByName(fallback_lines, allowMissingColumns=True)

    @stage
    def questions(self) -> DataFrame:
        """Question content extracted from all booklets."""
        return materialize(documents.extract_question_contents(self.clean_lines))

    def drafts(self) -> DataFrame:
        """Return all questions with their answers and rubrics, before quality filtering."""
        return documents.with_rubrics(
            *self._together(self._answered, lambda: self.rubrics)
        )

    @stage
    def verdicts(self) -> DataFrame:
        """Each question's answer, metadata, id and rejection reason, without content columns."""
        flagged_questions, matrix_choices = self._together(
            lambda: self._answered(quality.compute_quality_flags),
            lambda: self.matrix_choices,
        )
        annotated = documents.with_metadata(flagged_questions, matrix_choices)
        return materialize(
            quality.with_reject_reason(annotated, line_order(self.questions))
        )

    @stage
    def coverage(self) -> DataFrame:
        """Each booklet's answer key coverage and `held_back` flag."""
        return materialize(
            quality.compute_booklet_coverage(
                self.verdicts, self.booklets, self.clean_lines, self.answers
            )
        )

    @stage
    def report(self) -> DataFrame:
        """Valid and rejected counts per booklet, with each exam's chosen booklet flagged."""
        coverage, rubrics = self._together(lambda: self.coverage, lambda: self.rubrics)
        return materialize(
            quality.build_booklet_report(coverage, rubrics, self.matrix_choices)
        )

    def rejects(self) -> DataFrame:
        """Return the chosen booklets' rejected questions, with reason and provenance."""
        return quality.select_rejected_questions(self.report, self.verdicts)

    def corpus(self) -> DataFrame:
        """Return accepted documents, with course names normalized to their most common spelling."""
        spelling_counts = (
            self.report.where("chosen AND valid > 0")
            .groupBy("slug", "curso")
            .agg(F.sum("valid").alias("uses"), F.min("ano").alias("first_use"))
        )
        contents = self.questions.select("file_id", "seq", *quality.CONTENT_COLUMNS)
        return (
            quality.select_accepted_questions(self.report, self.verdicts)
            .drop("curso")
            .transform(
                skew_aware_join,
                select_canonical_spellings(spelling_counts),
                ["slug"],
                documents.QUESTION_KEY,
            )
            .transform(documents.with_rubrics, self.rubrics)
            .join(contents, ["file_id", "seq"])
            .transform(documents.build_documents)
        )

    def _best_versions(self, get_booklets: Callable[[], DataFrame]) -> DataFrame:
        inputs = self._together(
            get_booklets, lambda: self.versions, lambda: self.answers
        )
        return exams.choose_matrix_versions(*inputs)

    def _answered(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Join questions to their exam and answer key entry, after an optional `transform`."""
        questions, booklets, answers = self._together(
            lambda: self.questions, lambda: self.booklets, lambda: self.answers
        )
        exam_questions = skew_aware_join(
            transform(questions) if transform else questions,
            booklets,
            ["file_id"],
            "seq",
        )
        return documents.with_answers(exam_questions, answers)

    def _together(self, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(self.files.sparkSession, *steps)

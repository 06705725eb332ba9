"""The `text_rules` table: manually maintained config that operators compile into expressions."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from folioflow.sources.tables import read_table

# Rules are embedded in every query plan that uses them, so this session config caps their number.
MAX_RULES_SETTING = "spark.folioflow.maxRules"
DEFAULT_MAX_RULES = 1_000_000

# Required columns per rule kind, in addition to `term`. A rule with a null in any is ignored.
_REQUIRED_COLUMNS = {
    "course": ("target", "curso", "grau", "area"),
    "area": ("area",),
    "synonym": ("target",),
    "abbreviation": ("target",),
}


class CourseRule(NamedTuple):
    """A known course and the pattern that matches it in a normalized file name."""

    rule_id: int
    pattern: str
    slug: str
    curso: str
    grau: str
    area: str


class AreaRule(NamedTuple):
    """A subject area and the pattern that matches it in a normalized name."""

    rule_id: int
    pattern: str
    area: str


class Synonym(NamedTuple):
    """A word or phrase and its synonym group."""

    phrase: str
    group: str


@dataclass(frozen=True)
class TextRules:
    """All rules, grouped by kind and ordered by precedence within each kind."""

    courses: tuple[CourseRule, ...] = ()
    areas: tuple[AreaRule, ...] = ()
    header_noise: tuple[str, ...] = ()
    abbreviations: dict[str, str] = field(default_factory=dict)
    file_words: tuple[str, ...] = ()
    synonyms: tuple[Synonym, ...] = ()
    suffixes: tuple[str, ...] = ()
    search_stop_words: tuple[str, ...] = ()
    label_stop_words: tuple[str, ...] = ()

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> TextRules:
        """Load a rules table, raising ValueError if it exceeds the `MAX_RULES_SETTING` limit."""
        limit = int(
            rules_df.sparkSession.conf.get(MAX_RULES_SETTING, str(DEFAULT_MAX_RULES))
        )
        rows = rules_df.take(limit + 1)
        if len(rows) > limit:
            raise ValueError(
                f"There are more than {limit} rules; raise {MAX_RULES_SETTING}."
            )
        rows_by_kind: dict[str, list[Row]] = defaultdict(list)
        for row in sorted(rows, key=lambda row: row.rule_id):
            if all(
                row[name] is not None
                for name in ("term", *_REQUIRED_COLUMNS.get(row.kind, ()))
            ):
                rows_by_kind[row.kind].append(row)

        def get_terms(kind: str) -> tuple[str, ...]:
            return tuple(row.term for row in rows_by_kind[kind])

        return cls(
            courses=tuple(
                CourseRule(
                    row.rule_id, row.term, row.target, row.curso, row.grau, row.area
                )
                for row in rows_by_kind["course"]
            ),
            areas=tuple(
                AreaRule(row.rule_id, row.term, row.area)
                for row in rows_by_kind["area"]
            ),
            header_noise=get_terms("header_noise"),
            abbreviations={
                row.term: row.target for row in reversed(rows_by_kind["abbreviation"])
            },
            file_words=get_terms("file_word"),
            synonyms=tuple(
                Synonym(row.term, row.target) for row in rows_by_kind["synonym"]
            ),
            suffixes=get_terms("suffix"),
            search_stop_words=get_terms("search_stop"),
            label_stop_words=get_terms("label_stop"),
        )


def read_rules(spark: SparkSession, data_dir: str) -> TextRules:
    """Load the rules from the `text_rules` table in `data_dir`."""
    return TextRules.from_table(read_table(spark, data_dir, "text_rules"))

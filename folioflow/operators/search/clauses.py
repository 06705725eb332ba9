"""Parse search text into term and phrase clauses, with synonym expansion."""

import unicodedata
from collections import defaultdict
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    try_element_at,
)

from folioflow.functions.text import any_of
from folioflow.functions.values import typed_literal
from folioflow.operators.search.analysis import normalize_tokens, reduce_to_terms
from folioflow.sources.rules import TextRules

# Placeholder for a stop word inside a phrase; matches any single token.
GAP = "_"


def _is_token_character(character: str) -> bool:
    return unicodedata.category(character).startswith(("L", "M", "Nd"))


def _build_synonym_groups(rules: TextRules) -> dict[str, list[str]]:
    """Map each normalized entry to all entries of the first synonym group that contains it."""
    entries_by_group = defaultdict(list)
    group_by_entry = {}
    for phrase, group in rules.synonyms:
        runs = groupby(phrase, _is_token_character)
        if entry := " ".join("".join(run) for is_token, run in runs if is_token):
            entries_by_group[group].append(entry)
            group_by_entry.setdefault(entry, group)
    return {entry: entries_by_group[group] for entry, group in group_by_entry.items()}


def build_search_clauses(searches: DataFrame, rules: TextRules) -> DataFrame:
    """Return one row per search and distinct `clause`, with its term count in `terms`.

    Synonyms are matched longest first, before stop word removal and stemming. An entry must
    therefore appear in full, and inflected forms do not match.
    """
    groups = _build_synonym_groups(rules)
    synonyms = typed_literal(groups, "MAP<STRING, ARRAY<STRING>>")
    phrases = regexp_extract_all("folded", lit(f"{any_of(groups)}(?![^ ])|[^ ]+"), 0)
    expanded_phrases = flatten(
        transform(phrases, lambda x: coalesce(try_element_at(synonyms, x), array(x)))
    )
    clauses = transform(
        expanded_phrases,
        lambda phrase: regexp_replace(
            trim(reduce_to_terms(phrase, rules)), "(?<= )(?= )", GAP
        ),
    )
    distinct_clauses = array_distinct(array_remove(clauses, ""))
    return (
        searches.withColumn("folded", normalize_tokens("q"))
        .select("search_id", "user_role", explode(distinct_clauses).alias("clause"))
        .withColumn("terms", size(array_remove(split("clause", " "), GAP)))
    )


def explode_clause_terms(clauses: DataFrame) -> DataFrame:
    """Explode distinct clauses into one row per `term`, with its `offset` within the clause."""
    return (
        clauses.select("clause", "terms")
        .distinct()
        .selectExpr("*", "posexplode(split(clause, ' ')) AS (offset, term)")
        .where(col("term") != GAP)
    )

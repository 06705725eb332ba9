"""Highlight matches in search results. Only hits on the requested page are highlighted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    expr,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    zip_with,
)

from folioflow.functions.markup import escape_html
from folioflow.operators.frames import evaluate_once
from folioflow.operators.search.analysis import TABLES_FIELD, TOKEN, unpivot_text_fields
from folioflow.operators.search.scoring import find_clause_occurrences, may_search_field

FRAGMENT_LENGTH = 220
MIN_HIGHLIGHT_WORD_LENGTH = 3


def find_matched_fields(
    page: DataFrame, clauses: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return one row per hit on the page and matching field, with its text split into `pieces`.

    `page` must include the questions' text columns. `pieces` alternates separators and tokens;
    `matched` holds the 1-based indices of the matching pieces.
    """
    occurrences = find_clause_occurrences(
        clauses, postings.join(page, "id", "left_semi")
    )
    piece_indices = (
        "flatten(transform(starts, at -> transform(offsets, o -> 2 * (at + o) + 2)))"
    )
    matches = (
        page.select("search_id", "id")
        .join(clauses, "search_id")
        .join(occurrences, ["id", "clause"])
        .where(may_search_field() & (col("field") != TABLES_FIELD))
        .groupBy("search_id", "id", "field")
        .agg(expr(f"array_distinct(flatten(collect_list({piece_indices}))) AS matched"))
    )
    pieces = zip_with(
        split("text", TOKEN),
        regexp_extract_all("text", lit(TOKEN), 0),
        lambda separator, token: array(separator, token),
    )
    texts = matches.join(
        unpivot_text_fields(page, "search_id"), ["search_id", "id", "field"]
    )
    return evaluate_once(texts, pieces=array_compact(flatten(pieces))).drop("text")


def _count_fitting_pieces_sql(pieces: str, max_length: str) -> str:
    """Build SQL that counts how many leading pieces fit within `max_length` characters."""
    return f"""reduce({pieces}, struct({max_length} AS room, 0 AS taken), (s, piece) -> struct(
        s.room - length(piece) AS room,
        s.taken + IF(length(piece) <= s.room, 1, 0) AS taken)).taken"""


def _with_next_fragment(fields: DataFrame, name: str) -> DataFrame:
    """Add a fragment around the first match at or after index `unused`, then advance `unused`.

    A third of the context length precedes the match, or more if little text follows it.
    """
    context_length = f"({FRAGMENT_LENGTH} - length(element_at(pieces, anchor)))"
    trailing_length = "length(array_join(slice(pieces, anchor + 1, size(pieces)), ''))"
    leading_count = _count_fitting_pieces_sql(
        "reverse(slice(pieces, unused, anchor - unused))",
        f"greatest(CAST({context_length} / 3 AS INT), {context_length} - {trailing_length})",
    )
    piece_count = _count_fitting_pieces_sql(
        "slice(pieces, start, size(pieces))", str(FRAGMENT_LENGTH)
    )
    highlighted = """transform(slice(pieces, start, unused - start), (piece, i) ->
        IF(array_contains(matched, start + i), concat('<mark>', piece, '</mark>'), piece))"""
    return (
        fields.withColumn(
            "anchor", expr("array_min(filter(matched, at -> at >= unused))")
        )
        .withColumn("start", expr(f"anchor - {leading_count}"))
        .withColumn("unused", expr(f"greatest(start + {piece_count}, anchor + 1)"))
        .withColumn(name, array_join(expr(highlighted), ""))
    )


def fragments(fields: DataFrame) -> DataFrame:
    """Extract up to two highlighted fragments per row of `find_matched_fields`.

    Fragments start and end on token boundaries.
    """
    return (
        fields.selectExpr("*", "size(matched) AS matched_tokens", "1 AS unused")
        .transform(_with_next_fragment, "fragment_1")
        .transform(_with_next_fragment, "fragment_2")
        .select(
            "search_id", "id", "field", "matched_tokens", "fragment_1", "fragment_2"
        )
    )


def highlight_full_texts(page: DataFrame, fields: DataFrame) -> DataFrame:
    """Render each hit's statement and passage as escaped HTML, highlighting all matched words."""
    words = (
        fields.withColumn(
            "word", expr("explode(transform(matched, at -> pieces[at - 1]))")
        )
        .where(length("word") >= MIN_HIGHLIGHT_WORD_LENGTH)
        .groupBy("search_id", "id")
        .agg(
            expr(
                "sort_array(collect_set(struct(length(word), word)), false).word AS words"
            )
        )
    )
    # Tokens contain no regex metacharacters, so they need no escaping. Longer words match first.
    pattern = expr("coalesce(concat('(?iu)', array_join(words, '|')), '(?!)')")
    text_columns = ("enunciado", "texto_base")
    hits = page.select("search_id", "id", *text_columns).fillna("")
    return evaluate_once(
        hits.join(words, ["search_id", "id"], "left"), pattern=pattern
    ).select(
        "search_id",
        "id",
        *(
            regexp_replace(
                escape_html(column), col("pattern"), "<mark>$0</mark>"
            ).alias(f"{column}_html")
            for column in text_columns
        ),
    )

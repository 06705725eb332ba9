"""Parse matrices: the official tables of each question's answer, competence, skill and topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    expr,
    get,
    isnotnull,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    translate,
    trim,
    upper,
    when,
)

from folioflow.functions.text import collapse_space, regex, parse_int
from folioflow.functions.values import find_first
from folioflow.operators.file_order import page_order
from folioflow.operators.frames import evaluate_once
from folioflow.operators.sequences import Sequences, before, cumulative

# Item numbers have one or two digits, which limits the number of items per version.
MAX_ITEMS = 100

_ITEM = regex(r"^\d{1,2}\z")
_ANSWER = regex(r"^(?:[A-E]|ANULAD[AO])\z", ignore_case=True)


def _filter_matrix_pages(pages: DataFrame) -> DataFrame:
    return pages.where("kind = 'matriz'")


def _extract_codes(prefix: str) -> Column:
    """Extract cell text starting at a code such as 'C03.', skipping any page-break artifacts."""
    code_pattern = regex(rf"(?:FG\s*)?{prefix}\d\d\..*")
    matches = transform(
        "cells",
        lambda cell: regexp_replace(
            regexp_extract(cell, code_pattern, 0), "^FG *", "FG_"
        ),
    )
    return array_remove(matches, "")


def _parse_typed_rows(matrices: DataFrame, file_sequences: Sequences) -> DataFrame:
    rows = matrices.selectExpr(
        "file_id", "page", "posexplode(flatten(grids.cells)) AS (at, cells)"
    )
    cleaned_cells = transform(
        "cells",
        lambda cell: collapse_space(translate(coalesce(cell, lit("")), "_", " ")),
    )
    answer = upper(find_first("cells", lambda cell: cell.rlike(_ANSWER)))
    field_exprs = {
        "gabarito": regexp_replace(answer, "ANULADO", "ANULADA"),
        "competencia": trim(substring_index(get(_extract_codes("C"), 0), ":", 1)),
        "habilidade": get(_extract_codes("H"), 0),
        "objetos": array_join(_extract_codes("OC"), "\n"),
    }
    parsed_rows = evaluate_once(
        rows.withColumn("cells", cleaned_cells),
        item=parse_int(
            find_first(F.slice("cells", 1, 3), lambda cell: cell.rlike(_ITEM))
        ),
        **{name: coalesce(value, lit("")) for name, value in field_exprs.items()},
    )
    return (
        file_sequences.scan(parsed_rows.drop("cells"), row_no=cumulative.count())
        .withColumn("row_no", col("row_no").cast("int"))
        .where(isnotnull("item") & (concat(*field_exprs) != ""))
    )


def extract_matrix_rows(pages: DataFrame) -> DataFrame:
    """Extract matrix item rows. Columns shift between pages, so cells are classified by content."""
    matrices = _filter_matrix_pages(pages)
    return _parse_typed_rows(matrices, page_order(matrices).then_by("at")).select(
        "file_id", "row_no", "item", "gabarito", "competencia", "habilidade", "objetos"
    )


def assign_matrix_versions(pages: DataFrame) -> DataFrame:
    """Return the `extract_matrix_rows` output with the booklet `version` each row describes.

    A matrix lists its versions consecutively, without delimiters. A new version starts when an item
    repeats within the current one, i.e. when the distance to its previous occurrence is at most
    the current version's length.
    """
    matrices = _filter_matrix_pages(pages)
    file_sequences = page_order(matrices).then_by("at")
    rows = file_sequences.scan(
        _parse_typed_rows(matrices, file_sequences), position=cumulative.count()
    )
    rows = file_sequences.within("item").scan(rows, previous=before.max("position"))
    rows = rows.withColumn("distance", expr("position - previous"))

    def update_version_length(length: Column, row: Column) -> Column:
        return when(row["distance"] <= length, 1).otherwise(
            least(length + 1, lit(MAX_ITEMS))
        )

    rows_with_state = file_sequences.run_machine(
        rows, update_version_length, states=MAX_ITEMS + 1
    )
    return file_sequences.scan(
        rows_with_state, restarts=cumulative.count(expr("distance <= state"))
    ).selectExpr(
        "file_id",
        "row_no",
        "CAST(restarts + 1 AS INT) AS version",
        "item",
        "gabarito",
        "competencia",
        "habilidade",
        "objetos",
    )

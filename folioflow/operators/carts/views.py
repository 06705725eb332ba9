"""User-facing cart views. `carts` holds items with positions; `owners` holds each user's role."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnull,
    struct,
    to_json,
    transform,
    when,
)

from folioflow.functions.values import sorted_map_entries
from folioflow.operators.corpus.access import (
    RESTRICTED_FIELDS,
    is_teacher,
    mask_by_role,
)
from folioflow.operators.joins import skew_aware_join
from folioflow.sources.document_schema import DOCUMENT_SCHEMA
from folioflow.sources.workspace import materialize

SHEET_PASSAGE_LENGTH = 1_500


def _join_cart_questions(
    carts: DataFrame, owners: DataFrame, questions: DataFrame
) -> DataFrame:
    items = skew_aware_join(
        carts.withColumnRenamed("question_id", "id"), owners, ["user_id"], "id", "inner"
    )
    # Materialize so the size is known: a small `items` can be broadcast, avoiding a corpus shuffle.
    return skew_aware_join(materialize(items), questions, ["id"], "user_id", "inner")


def get_cart_contents(
    carts: DataFrame, owners: DataFrame, questions: DataFrame
) -> DataFrame:
    """Return each cart's questions, masking answers and rubrics for non-teachers."""
    return mask_by_role(_join_cart_questions(carts, owners, questions)).select(
        "user_id", "cart_pos", "id", "curso", "enunciado", *RESTRICTED_FIELDS, "total"
    )


def build_mock_exam_sheets(
    carts: DataFrame, owners: DataFrame, questions: DataFrame
) -> DataFrame:
    """Format each teacher's cart as numbered, printable mock exam entries with answers."""
    options = transform(
        sorted_map_entries("alternativas"),
        lambda option: concat_ws(") ", option.key, option.value),
    )
    return _join_cart_questions(carts, owners.where(is_teacher()), questions).select(
        "user_id",
        col("cart_pos").alias("sheet_no"),
        "curso",
        "ano",
        "componente",
        expr(f"left(coalesce(texto_base, ''), {SHEET_PASSAGE_LENGTH}) AS passage"),
        "enunciado",
        concat_ws("\n", options).alias("options"),
        expr(
            "IF(anulada, 'ANULADA', coalesce(nullif(gabarito, ''), 'discursiva')) AS answer"
        ),
    )


def cart_exports(
    carts: DataFrame, owners: DataFrame, questions: DataFrame
) -> DataFrame:
    """Export each teacher's cart as a JSON array of full documents.

    `status` is 403 for non-teachers, 404 for an empty cart and 200 for a successful export.
    """
    exports = (
        _join_cart_questions(carts, owners.where(is_teacher()), questions)
        .withColumn("json", to_json(struct(*DOCUMENT_SCHEMA.members)))
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(cart_pos, id, json))) AS items"))
    )
    status = when(~is_teacher(), 403).when(isnull("items"), 404).otherwise(200)
    return owners.join(exports, "user_id", "left").select(
        "user_id",
        status.alias("status"),
        expr("coalesce(array_size(items), 0L) AS documents"),
        expr("array_join(items.id, ',') AS question_ids"),
        expr("concat('[', array_join(items.json, ','), ']') AS export_json"),
    )

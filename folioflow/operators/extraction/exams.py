"""Group booklets into exams by year and course, and attach their shared companion files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, struct

from folioflow.operators.catalog.files import BOOKLET, KEY, MATRIX, RUBRIC
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import first_per_key

# Below this agreement with the answer key, a matrix version is assumed to be for another booklet.
MIN_AGREEMENT_PERCENT = 80


def pivot_companion_files(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per paired booklet, with the id and path of its key, rubric and matrix."""
    paths = files.selectExpr("file_id AS paired_id", "path")
    return (
        skew_aware_join(
            pairs.where("paired_id IS NOT NULL"), paths, ["paired_id"], "file_id"
        )
        .groupBy("file_id")
        .agg(
            *(
                expr(
                    f"max(IF(file_role = '{role}', {column}, NULL)) AS {role}_{suffix}"
                )
                for role in (KEY, RUBRIC, MATRIX)
                for column, suffix in (("paired_id", "id"), ("path", "path"))
            )
        )
    )


def build_exam_booklets(courses: DataFrame, companions: DataFrame) -> DataFrame:
    """Return one row per booklet, with its exam's course and companion files.

    An exam is sometimes republished under another file name. All of its booklets inherit the
    attributes of the one whose name sorts first.
    """
    booklets = courses.where(col("file_role") == BOOKLET)
    exams = (
        first_per_key(booklets, ["ano", "slug"], ["name"])
        .select("file_id", "ano", "slug", "curso", "grau", "area", "origin")
        .join(companions, "file_id", "left")
        .drop("file_id")
    )
    booklet_files = booklets.select("file_id", "name", "path", "ano", "slug")
    return skew_aware_join(booklet_files, exams, ["ano", "slug"], "file_id")


def choose_matrix_versions(
    booklets: DataFrame, versions: DataFrame, answers: DataFrame
) -> DataFrame:
    """For each booklet with a matrix, select the version that best matches its answer key.

    `booklets` must have file_id, matrix_id and key_id. The selected version's rows (at most 100)
    are collected into `items` and are reliable only if `accepted` is true. Each matrix and answer
    key pair is compared once, regardless of how many booklets share it.
    """
    key_answers = answers.selectExpr("file_id AS key_id", "numero AS item", "answer")
    # A struct join key keeps the join null-safe when key_id is missing.
    booklet_pairs = booklets.select(
        "file_id", struct("matrix_id", "key_id").alias("pair")
    )
    distinct_pairs = booklet_pairs.select("pair").distinct().select("pair", "pair.*")
    matrix_rows = versions.withColumnRenamed("file_id", "matrix_id")
    version_scores = (
        skew_aware_join(matrix_rows, distinct_pairs, ["matrix_id"], "row_no", "inner")
        .transform(
            skew_aware_join,
            key_answers,
            ["key_id", "item"],
            "struct(matrix_id, row_no)",
        )
        .groupBy("pair", "matrix_id", "version")
        .agg(
            expr("CAST(count(*) AS INT) AS item_count"),
            expr("CAST(count_if(gabarito = answer) AS INT) AS matches"),
            expr(
                "collect_list(struct(item, gabarito, competencia, habilidade, objetos)) AS items"
            ),
        )
    )
    rank_order = [desc("matches"), desc("item_count"), "version"]
    best_versions = first_per_key(version_scores, ["pair"], rank_order).selectExpr(
        "*",
        "matches / item_count AS agreement",
        f"100 * matches >= {MIN_AGREEMENT_PERCENT} * item_count AS accepted",
    )
    return skew_aware_join(
        booklet_pairs, best_versions, ["pair"], "file_id", "inner"
    ).drop("pair")

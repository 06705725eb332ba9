"""Maintenance transformations applied to the entire corpus."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    regexp_count,
)

from folioflow.functions.ids import extract_course_slug
from folioflow.functions.text import regex
from folioflow.functions.values import map_values_sorted_by_key
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import first_per_key
from folioflow.sources.document_schema import CATCH_ALL_FIELD
from folioflow.sources.workspace import materialize

# Id prefixes of the document copies created by load tests.
LOAD_TEST_PREFIXES = ("bvz", "bfc", "bfk", "bfe")


def select_canonical_spellings(spellings: DataFrame) -> DataFrame:
    """Select the canonical `curso` per `slug` based on each spelling's `uses` and `first_use`.

    Frequency ties go to the spelling with more capitalised words, which is more likely correct.
    """
    capitalized_count = regexp_count("curso", lit(regex(r"(?<!\S)\p{Upper}")))
    sort_order = [desc("uses"), capitalized_count.desc(), "first_use", "curso"]
    return first_per_key(spellings, ["slug"], sort_order).select("slug", "curso")


def canonicalize_course_names(questions: DataFrame) -> DataFrame:
    """Replace `curso` with the course's canonical spelling, and add `slug` and `changed`."""
    with_slug = questions.withColumn("slug", extract_course_slug("id"))
    spellings = with_slug.groupBy("slug", "curso").agg(
        count("*").alias("uses"), F.min("id").alias("first_use")
    )
    canonical = materialize(
        select_canonical_spellings(spellings).withColumnRenamed("curso", "leading")
    )
    return (
        skew_aware_join(with_slug, canonical, ["slug"], "id", "inner")
        .withColumns(
            {"changed": col("curso") != col("leading"), "curso": col("leading")}
        )
        .select(*with_slug.columns, "changed")
    )


def has_prefix(prefixes: Iterable[str] = LOAD_TEST_PREFIXES) -> Column:
    """Return whether `id` starts with any of the given literal prefixes."""
    return reduce(or_, map(col("id").startswith, prefixes), lit(False))


def with_catch_all_text(questions: DataFrame) -> DataFrame:
    """Add a catch-all field with a question's public text, excluding its answer and rubric."""
    parts = concat(
        array("texto_base", "enunciado"),
        coalesce(map_values_sorted_by_key("alternativas"), array()),
        array("tabelas_texto"),
    )
    return questions.withColumn(
        CATCH_ALL_FIELD, array_join(array_remove(parts, ""), " ")
    )

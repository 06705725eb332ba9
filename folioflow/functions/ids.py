"""Functions for question IDs of the form `year-slug-component-q01` (`d01` for essay questions)."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lower, regexp_replace, when

from folioflow.functions import ColumnOrName
from folioflow.functions.values import as_column


def question_id(
    year: ColumnOrName,
    slug: ColumnOrName,
    component: ColumnOrName,
    is_essay: ColumnOrName,
    number: ColumnOrName,
) -> Column:
    """Build a deterministic question ID that is stable across extraction runs."""
    type_prefix = when(as_column(is_essay), "d").otherwise("q")
    return format_string(
        "%d-%s-%s-%s%02d", year, slug, lower(component), type_prefix, number
    )


def exam_key(identifier: ColumnOrName) -> Column:
    """Strip the component and question number from an ID, always keeping the first segment."""
    return regexp_replace(identifier, r"(?:-[^-]*+){1,2}\z", "")


def extract_course_slug(identifier: ColumnOrName) -> Column:
    """Extract the course slug, or return the full ID if it has fewer than four segments."""
    return regexp_replace(identifier, r"(?s)^[^-]*-(.*)-[^-]*-[^-]*\z", "$1")

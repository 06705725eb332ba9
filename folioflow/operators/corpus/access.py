"""Role-based access control that restricts answers and rubrics to teachers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from folioflow.operators.frames import is_broadcastable
from folioflow.operators.joins import skew_aware_join
from folioflow.sources.document_schema import DOCUMENT_SCHEMA
from folioflow.sources.workspace import materialize

TEACHER_ROLE = "professor"
RESTRICTED_FIELDS = ("gabarito", "padrao_resposta")

# Internal fields are used only for indexing and extraction; all others are exposed to users.
INTERNAL_FIELDS = ("tabelas_texto", "extracao", "extrator_versao")
PUBLIC_FIELDS = tuple(
    name for name in DOCUMENT_SCHEMA.members if name not in INTERNAL_FIELDS
)

# Fields shown in question listings.
SUMMARY_FIELDS = ("id", "ano", "curso", "enunciado", *RESTRICTED_FIELDS)


def is_teacher() -> Column:
    """Return whether `user_role` is the teacher role; false for null or unknown roles."""
    return col("user_role").eqNullSafe(TEACHER_ROLE)


def mask_by_role(df: DataFrame) -> DataFrame:
    """Set restricted fields to null in rows whose `user_role` is not the teacher role."""
    has_access = is_teacher()
    return df.withColumns(
        {name: when(has_access, col(name)) for name in RESTRICTED_FIELDS}
    )


def resolve_get_requests(requests: DataFrame, questions: DataFrame) -> DataFrame:
    """Resolve each 'get' request to a `status` and the question's public fields, masked by role.

    The status is 401 if the user is not signed in, 404 for an unknown id, and otherwise 200.
    """
    get_requests = (
        requests.where("op = 'get'")
        .selectExpr(
            "request_id",
            "user_role",
            "user_id IS NOT NULL AS signed_in",
            "IF(signed_in, question_id, NULL) AS question_id",
        )
        .distinct()
    )
    documents = questions.selectExpr("id AS question_id", *PUBLIC_FIELDS)
    if not (is_broadcastable(documents) or is_broadcastable(get_requests)):
        # A non-broadcast join counts its keys first; materialize to scan the request log only once.
        get_requests = materialize(get_requests)
    return mask_by_role(
        skew_aware_join(get_requests, documents, ["question_id"], "request_id")
    ).selectExpr(
        "request_id",
        "CASE WHEN NOT signed_in THEN 401 WHEN id IS NULL THEN 404 ELSE 200 END AS status",
        *PUBLIC_FIELDS,
    )

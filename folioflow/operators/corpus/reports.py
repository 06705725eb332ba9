"""Reports on corpus contents and records rejected during extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, desc, expr, row_number

from folioflow.functions.ids import exam_key
from folioflow.operators.ingest.topics import REJECTS_TOPIC, filter_by_topic
from folioflow.operators.ranking import top_per_key

TOP_COURSES = 100
TOP_COMPETENCES = 30

EXAM_COLUMNS = ("ano", "area", "course", "exam_key")

_VOLUME_COUNTS = {
    "objective": "tipo_questao = 'objetiva'",
    "essays": "tipo_questao != 'objetiva'",
    "annulled": "anulada",
    "with_media": "tem_midia_nao_textual",
}


def _count_questions_per_exam(questions: DataFrame) -> DataFrame:
    """Count questions per exam, treating non-bachelor degrees as separate courses."""
    course_expr = "concat_ws('', curso, ' (' || nullif(grau, 'Bacharelado') || ')')"
    return (
        questions.withColumns({"course": expr(course_expr), "exam_key": exam_key("id")})
        .groupBy(*EXAM_COLUMNS)
        .agg(
            *(
                expr(f"count_if({cond}) AS {name}")
                for name, cond in _VOLUME_COUNTS.items()
            )
        )
    )


def _count_rejects_per_exam(feed: DataFrame) -> DataFrame:
    return (
        filter_by_topic(feed, REJECTS_TOPIC)
        .groupBy(exam_key("msg_key").alias("exam_key"))
        .agg(count_distinct("message_id").alias("rejects"))
    )


def build_volume_report(questions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return question and reject counts per exam, plus a grand total row with course 'Total'.

    The total includes rejects from exams that have no row in the report.
    """
    exams = _count_questions_per_exam(questions)
    rejects = _count_rejects_per_exam(feed).withColumnRenamed("rejects", "rejected")
    grand_total = exams.unionByName(rejects, allowMissingColumns=True).selectExpr(
        "'Total' AS course",
        *(f"sum({name}) AS {name}" for name in (*_VOLUME_COUNTS, "rejected")),
    )
    return (
        exams.join(rejects, "exam_key", "left")
        .unionByName(grand_total, allowMissingColumns=True)
        .fillna(0, [*_VOLUME_COUNTS, "rejected"])
        .select(*exams.columns, "rejected")
    )


def summarize_corpus(questions: DataFrame) -> DataFrame:
    """Return one row with the document, exam, course and area counts and the years covered."""
    return _count_questions_per_exam(questions).selectExpr(
        "coalesce(sum(objective + essays), 0) AS documents",
        "count(*) AS exams",
        "count(DISTINCT course) AS courses",
        "count(DISTINCT area) AS areas",
        "array_join(CAST(sort_array(collect_set(ano)) AS ARRAY<STRING>), ',') AS years",
    )


def find_fully_rejected_exams(questions: DataFrame, feed: DataFrame) -> DataFrame:
    """Find exams with rejects but no stored documents, which need manual review."""
    stored = questions.select(exam_key("id").alias("exam_key")).distinct()
    rejected = _count_rejects_per_exam(feed).where("exam_key IS NOT NULL")
    return rejected.join(stored, "exam_key", "left_anti")


def rank_competences_by_year(
    questions: DataFrame, courses: Sequence[str] = (), limit: int = TOP_COMPETENCES
) -> DataFrame:
    """Return each year's top competences by question count, optionally filtered by course.

    A year with no competences yields a single row with a null `competencia`.
    """
    if courses:
        questions = questions.where(col("curso").isin(*courses))
    yearly_totals = questions.groupBy("ano").agg(count("*").alias("year_total"))
    counts = (
        questions.selectExpr(
            "ano", "explode(array_distinct(array_compact(competencias))) AS competencia"
        )
        .groupBy("ano", "competencia")
        .agg(count("*").alias("total"))
    )
    sort_order = [desc("total"), "competencia"]
    top_competences = top_per_key(counts, ["ano"], sort_order, limit, "competence_rank")
    return yearly_totals.join(top_competences, "ano", "left").selectExpr(
        "ano",
        "competencia",
        "year_total",
        "coalesce(total, 0) AS total",
        "competence_rank",
    )


def compute_course_distribution(
    questions: DataFrame, limit: int = TOP_COURSES
) -> DataFrame:
    """Count questions in the largest courses by annulment status, question type and component."""
    sort_order = [desc("total"), "curso"]
    courses = questions.groupBy("curso").agg(
        expr("count(*) AS total"),
        expr("count_if(anulada) AS annulled"),
        expr("count_if(tipo_questao = 'objetiva') AS objective"),
        expr("count_if(tipo_questao = 'discursiva') AS essays"),
        expr("count_if(componente = 'FG') AS fg"),
        expr("count_if(componente = 'CE') AS ce"),
    )
    # The unpartitioned window is safe because it only processes the top `limit` rows.
    rank = row_number().over(Window.orderBy(*sort_order)).alias("course_rank")
    return (
        courses.orderBy(*sort_order)
        .limit(limit)
        .select("curso", rank, *courses.columns[1:])
    )


def compute_dashboard_totals(
    questions: DataFrame, limit: int = TOP_COURSES
) -> DataFrame:
    """Return each top course's size as a percentage of the largest, plus their combined totals."""
    return compute_course_distribution(questions, limit).selectExpr(
        "curso",
        "total",
        "100D * total / max(total) OVER () AS percent_of_largest",
        "sum(total) OVER () AS all_questions",
        "count(*) OVER () AS all_courses",
        "sum(annulled) OVER () AS all_annulled",
    )

"""Build documents from question content, enriched with answers, rubrics and official metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from folioflow import __version__
from folioflow.functions.ids import question_id
from folioflow.operators.extraction.anatomy import with_options, with_statement
from folioflow.operators.extraction.segments import body_lines, question_segments
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.layout.pages import DIAGRAM
from folioflow.sources.document_schema import DOCUMENT_SCHEMA, OPTION_LETTERS

# Number of general education questions at the start of a booklet, unless a matrix overrides it.
GENERAL_ESSAYS = 2
GENERAL_MULTIPLE_CHOICE = 8

# Tables come first. Other media are deduplicated per page and marked as pending conversion. A
# diagram on the same page as one of the question's tables is just its grid lines, so it is dropped.
_MEDIA_ITEMS = f"""
    transform(table_lines, l -> struct(
        l.page AS pagina, 'tabela' AS tipo, 'markdown' AS conversao,
        l.table.markdown AS conteudo, l.table.table_text AS table_text))
    || sort_array(array_distinct(transform(
        filter(lines, l -> l.media IS NOT NULL
            AND NOT (l.media = '{DIAGRAM}' AND array_contains(table_lines.page, l.page))),
        l -> struct(
            l.page AS pagina, l.media AS tipo, 'pendente' AS conversao,
            CAST(NULL AS STRING) AS conteudo, CAST(NULL AS STRING) AS table_text))))"""

QUESTION_KEY = "struct(file_id, seq)"

PROVENANCE = """struct(
    path AS pdf, first_page AS pagina_inicio, last_page AS pagina_fim,
    key_path AS pdf_gabarito, rubric_path AS pdf_padrao_resposta)"""


def extract_question_contents(lines: DataFrame) -> DataFrame:
    """Return one row per question with its text, options and media.

    Expects cleaned lines (see `extract_layout_lines`).
    """
    text_lines = F.filter(body_lines(), lambda line: line["table"].isNull())
    return (
        question_segments(lines)
        .withColumns(
            {
                "body": text_lines["line"],
                "table_lines": expr("filter(lines, l -> l.table IS NOT NULL)"),
            }
        )
        .withColumn("media", expr(_MEDIA_ITEMS))
        .drop("lines", "table_lines")
        .transform(with_options)
        .transform(with_statement)
        .drop("body", "option_style", "start_pos", "paragraphs")
        .selectExpr(
            "*",
            "IF(is_essay, 'discursiva', 'objetiva') AS tipo_questao",
            "IF(touches_ocr, 'ocr', 'texto') AS extracao",
        )
    )


def with_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Join `key_entry` to multiple-choice questions and derive `gabarito` and `anulada` from it."""
    key_entries = answers.selectExpr(
        "file_id AS key_id", "false AS is_essay", "numero", "answer AS key_entry"
    )
    key_entry = col("key_entry")
    return skew_aware_join(
        questions, key_entries, ["key_id", "is_essay", "numero"], QUESTION_KEY
    ).withColumns(
        {
            "gabarito": when(key_entry.isin(*OPTION_LETTERS), key_entry),
            "anulada": key_entry.eqNullSafe("ANULADA"),
        }
    )


def with_rubrics(questions: DataFrame, rubrics: DataFrame) -> DataFrame:
    """Join rubrics to essays as `padrao_resposta`, by position since they lack usable numbers."""
    rubrics_by_position = rubrics.selectExpr(
        "file_id AS rubric_id", "ordinal AS essay_no", "rubric AS padrao_resposta"
    )
    return skew_aware_join(
        questions, rubrics_by_position, ["rubric_id", "essay_no"], QUESTION_KEY
    )


def with_metadata(questions: DataFrame, matrix_choices: DataFrame) -> DataFrame:
    """Join metadata from accepted matrices, then derive each question's `componente` and `id`."""
    official_metadata = (
        matrix_choices.where("accepted")
        .selectExpr("file_id", "false AS is_essay", "inline(items)")
        .withColumnsRenamed({"item": "numero", "gabarito": "matrix_answer"})
    )
    is_general = f"""coalesce(
        startswith(IF(competencia = '', habilidade, competencia), 'FG_'),
        numero <= IF(is_essay, {GENERAL_ESSAYS}, {GENERAL_MULTIPLE_CHOICE}))"""
    return (
        skew_aware_join(
            questions, official_metadata, ["file_id", "is_essay", "numero"], "seq"
        )
        .selectExpr(
            "*",
            f"IF({is_general}, 'FG', 'CE') AS componente",
            "IF(matrix_answer IS NULL, 'ausente', 'oficial') AS fonte_metadados",
        )
        .withColumn(
            "id", question_id("ano", "slug", "componente", "is_essay", "numero")
        )
    )


def build_documents(questions: DataFrame) -> DataFrame:
    """Project fully annotated questions onto the document schema."""
    letters = F.slice(lit(list(OPTION_LETTERS)), 1, size("options"))
    derived_columns = {
        "alternativas": map_from_arrays(letters, "options"),
        "tem_midia_nao_textual": expr("size(media) > 0"),
        "midia": transform("media", lambda item: item.dropFields("table_text")),
        "tabelas_texto": array_join("media.table_text", " "),
        "objetos_conhecimento": expr(
            r"array_remove(split(coalesce(objetos, ''), '\n'), '')"
        ),
        "competencias": expr("array_compact(array(competencia))"),
        "habilidades": expr("array_compact(array(habilidade))"),
        "origem": expr(PROVENANCE),
        "extrator_versao": lit(__version__),
    }
    return questions.withColumns(derived_columns).selectExpr(*DOCUMENT_SCHEMA.members)

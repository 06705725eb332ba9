"""Queries for each extraction stage, from decoded text to validated documents, and end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, get

from folioflow.functions.values import map_values_sorted_by_key
from folioflow.jobs.extraction import open_extraction, write_extraction, write_rejects
from folioflow.jobs.publishing import publish_extraction
from folioflow.operators.extraction import (
    anatomy,
    answer_keys,
    cleaning,
    rubrics,
    segments,
)
from folioflow.sources.messages import read_message_stream
from folioflow.sources.stores import document_store
from folioflow.sources.tables import read_table
from folioflow.sources.workspace import make_scratch_path
from folioflow.streaming.documents import start_ingest


def _read_exam_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_lines")


def _extract_raw_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract questions from the stored booklet lines without cleaning them."""
    lines = cleaning.filter_booklet_lines(_read_exam_lines(spark, data_dir))
    return segments.with_body(segments.question_segments(lines)).drop("lines")


def repair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip watermarks and control characters from each line and rejoin split words."""
    return cleaning.repair_lines(read_table(spark, data_dir, "exam_lines", spread=True))


def drop_noise_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop draft pages, blank lines, boilerplate and running headers from the booklet lines."""
    return open_extraction(spark, data_dir).plain_lines()


def accept_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find question headings, accepting misread ones only if they continue the numbering."""
    return segments.find_question_headings(
        cleaning.filter_booklet_lines(_read_exam_lines(spark, data_dir))
    )


def segment_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split booklets into questions, each with its page range and body."""
    return (
        _extract_raw_questions(spark, data_dir)
        .withColumn("body", array_join("body", "\n"))
        .drop("essay_no", "line_no")
    )


def lettered_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the options (A-D or A-E) of each multiple-choice question."""
    return anatomy.explode_options(
        _extract_raw_questions(spark, data_dir), anatomy.LETTERS
    )


def bulleted_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five options of scanned questions where OCR misread the letters as bullets."""
    ocr_questions = _extract_raw_questions(spark, data_dir).where("touches_ocr")
    return anatomy.explode_options(ocr_questions, anatomy.BULLETS)


def split_passage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each question into its supporting passage and statement."""
    questions = anatomy.with_statement(
        anatomy.with_options(_extract_raw_questions(spark, data_dir))
    )
    return questions.select("file_id", "seq", "texto_base", "enunciado", "paragraphs")


def read_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the answers in each answer key file and detect its layout."""
    return answer_keys.read_answer_keys(_read_exam_lines(spark, data_dir))


def split_rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each rubric file into its model answers, in order."""
    return rubrics.split_rubrics(_read_exam_lines(spark, data_dir))


def choose_matrix_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the matrix version best matching each booklet's answer key and flag if accepted."""
    return open_extraction(spark, data_dir).best_versions().drop("items")


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a draft document for each booklet question, with its answer and rubric."""
    drafts = open_extraction(spark, data_dir).drafts()
    return drafts.selectExpr(
        "file_id",
        "seq",
        "ano",
        "slug",
        "tipo_questao",
        "numero",
        "texto_base",
        "enunciado",
        r"array_join(options, '\n') AS alternativas",
        "key_entry",
        "gabarito",
        "anulada",
        "padrao_resposta",
        "first_page AS pagina_inicio",
        "last_page AS pagina_fim",
        "extracao",
    )


def join_official_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft's id and component, with metadata from the accepted matrix."""
    return open_extraction(spark, data_dir).verdicts.select(
        "file_id",
        "seq",
        "id",
        "componente",
        "competencia",
        "habilidade",
        "objetos",
        "fonte_metadados",
    )


def question_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table, image or diagram in each draft."""
    questions = open_extraction(spark, data_dir).questions
    media_items = questions.selectExpr(
        "file_id", "seq", "posexplode(media) AS (at, item)"
    )
    return media_items.selectExpr("file_id", "seq", "at + 1 AS media_no", "item.*")


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first content validation rule that each draft fails, if any."""
    return open_extraction(spark, data_dir).verdicts.select(
        "file_id", "seq", "id", "motivo"
    )


def coverage_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booklet's answer key coverage and whether it is excluded as a poor scan."""
    coverage = open_extraction(spark, data_dir).coverage
    return coverage.select(
        "file_id", "ocr_pages", "expected", "recovered", "coverage", "held_back"
    )


def extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report extraction counts per booklet and the booklet selected for each year and course."""
    return open_extraction(spark, data_dir).report.select(
        "file_id",
        "ano",
        "slug",
        "valid",
        "rejected",
        "key_entries",
        "rubrics",
        "agree",
        "differ",
        "chosen",
    )


def union_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write question-level and booklet-level rejects to one quarantine output and return it."""
    rejects = write_rejects(
        open_extraction(spark, data_dir), make_scratch_path(spark, "rejects")
    )
    return rejects.select(
        "file_id", "seq", "id", "level", "motivo", "origem.pdf", "pagina"
    )


def extract_exam_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full extraction and return the output documents as flattened rows."""
    outputs = write_extraction(
        open_extraction(spark, data_dir), make_scratch_path(spark, "corpus")
    )
    return _flatten_documents(outputs.documents)


def ingest_extracted_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and publish the corpus, ingest the messages, and return the stored documents."""
    work_dir = make_scratch_path(spark, "archive")
    write_extraction(open_extraction(spark, data_dir), work_dir)
    publish_extraction(
        spark, work_dir, f"{work_dir}/messages", f"{work_dir}/dead_letters"
    )
    messages = read_message_stream(spark, f"{work_dir}/messages")
    start_ingest(
        messages, f"{work_dir}/store", f"{work_dir}/dead", f"{work_dir}/progress"
    ).awaitTermination()
    return _flatten_documents(document_store(spark, f"{work_dir}/store").read())


def _flatten_documents(documents: DataFrame) -> DataFrame:
    return documents.select(
        "id",
        "ano",
        "area",
        "curso",
        "grau",
        "componente",
        "tipo_questao",
        "numero",
        "anulada",
        "texto_base",
        "enunciado",
        array_join(map_values_sorted_by_key("alternativas"), "\n").alias(
            "alternativas"
        ),
        "gabarito",
        "padrao_resposta",
        "tem_midia_nao_textual",
        get("competencias", 0).alias("competencia"),
        "fonte_metadados",
        "origem.pdf",
        "origem.pagina_inicio",
        "origem.pagina_fim",
        "extracao",
    )

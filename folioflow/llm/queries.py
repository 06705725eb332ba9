"""Named queries that run each operator on its full input table with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, when

from folioflow.llm import bpe
from folioflow.llm.boilerplate import remove_boilerplate
from folioflow.llm.chat import format_conversations
from folioflow.llm.decontamination import flag_contaminated
from folioflow.llm.language import identify_languages
from folioflow.llm.licenses import scan_licenses
from folioflow.llm.page_archive import archive_pages, summarize_archived_pages
from folioflow.llm.quality import evaluate_quality
from folioflow.llm.simhash import find_near_duplicate_groups
from folioflow.llm.tables import read_corpus_table
from folioflow.llm.toxicity import (
    CATEGORY_SEEDS,
    ToxicityModel,
    sample_labelled_documents,
    with_seeded_categories,
)
from folioflow.llm.vocabulary import Vocabulary
from folioflow.llm.warc import read_archives
from folioflow.sources.workspace import make_scratch_path


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    vocabulary = Vocabulary.load()
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return bpe.with_digests(bpe.decode(encoded, vocabulary)).drop("ids")


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML and report the edits made to fix its role order."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probabilities of insult, degradation, threat and overall toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sample = sample_labelled_documents(
        docs, read_corpus_table(spark, data_dir, "labels"), ["toxic"]
    )
    return ToxicityModel.fit(
        with_seeded_categories(sample), [*CATEGORY_SEEDS, "toxic"]
    ).score(docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return evaluate_quality(docs, read_corpus_table(spark, data_dir, "labels")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly_score",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the labels to measure accuracy."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(
        docs.withColumn("lang", when(fold != 2, col("lang")))
    ).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that repeat across many pages of the same source."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages to a new scratch directory, then read back and summarize the records."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return summarize_archived_pages(
        read_archives(archive_pages(pages, make_scratch_path(spark, "warc")))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with substituted values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))

"""Queries for indexing the corpus and running the saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    lit,
    struct,
    to_json,
    when,
)

from folioflow.functions.values import map_values_sorted_by_key
from folioflow.jobs.search import run_searches
from folioflow.jobs.store import (
    IndexConfig,
    load_documents,
    merge_messages,
    delete_by_id_prefix,
)
from folioflow.operators.corpus.access import (
    PUBLIC_FIELDS,
    SUMMARY_FIELDS,
    resolve_get_requests,
)
from folioflow.operators.search import analysis, clauses
from folioflow.operators.search.batch import SearchBatch
from folioflow.sources.index_store import IndexStore
from folioflow.sources.rules import read_rules
from folioflow.sources.stores import document_store
from folioflow.sources.tables import read_table, read_table_stream
from folioflow.sources.workspace import make_scratch_path
from folioflow.streaming.documents import start_index_updates


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions", spread=True)


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "searches")


def _build_search_batch(spark: SparkSession, data_dir: str) -> SearchBatch:
    rules = read_rules(spark, data_dir)
    return SearchBatch(
        _read_searches(spark, data_dir), _read_questions(spark, data_dir), rules
    )


def _select_hit_summaries(hits: DataFrame) -> DataFrame:
    return hits.select("search_id", "hit_rank", "id", "score", *SUMMARY_FIELDS[1:])


def analyze_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus's searchable text into terms with their positions."""
    fields = analysis.analyze_fields(
        _read_questions(spark, data_dir), read_rules(spark, data_dir)
    )
    return analysis.explode_terms(fields)


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the search index, and return its postings with their statistics."""
    index_store = IndexStore(spark, make_scratch_path(spark, "index"))
    index_store.rebuild(_read_questions(spark, data_dir), read_rules(spark, data_dir))
    postings = index_store.read().annotated_postings()
    return postings.selectExpr(
        "field",
        "term",
        "id",
        "CAST(size(positions) AS BIGINT) AS tf",
        "array_join(CAST(positions AS ARRAY<STRING>), ',') AS positions",
        "field_length",
        "doc_freq",
        "field_docs",
        "avg_length",
    )


def stream_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus, stream the messages into the index, and return its term frequencies."""
    work_dir = make_scratch_path(spark, "index")
    rules = read_rules(spark, data_dir)
    index_store = IndexStore(spark, f"{work_dir}/index")
    index_store.rebuild(_read_questions(spark, data_dir), rules)
    messages = read_table_stream(spark, data_dir, "question_feed", spread=True)
    start_index_updates(
        messages, f"{work_dir}/index", rules, f"{work_dir}/progress"
    ).awaitTermination()
    return index_store.read().term_statistics()


def expand_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the terms and phrases of each search with synonyms."""
    search_clauses = clauses.build_search_clauses(
        _read_searches(spark, data_dir), read_rules(spark, data_dir)
    )
    return search_clauses.drop("user_role")


def rank_best_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BM25 score of each question matching a search's text, before filtering."""
    return _build_search_batch(spark, data_dir).scores()


def search_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each search's full response and return its page of ranked, filtered, masked hits."""
    inputs = (
        _read_searches(spark, data_dir),
        _read_questions(spark, data_dir),
        read_rules(spark, data_dir),
    )
    return _select_hit_summaries(
        run_searches(*inputs, make_scratch_path(spark, "answers")).hits
    )


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, score using only its stored files, and return each search's result page."""
    questions = _read_questions(spark, data_dir)
    rules = read_rules(spark, data_dir)
    index_store = IndexStore(spark, make_scratch_path(spark, "index"))
    index_store.rebuild(questions, rules)
    batch = SearchBatch(
        _read_searches(spark, data_dir), questions, rules, index_store.read()
    )
    return _select_hit_summaries(batch.pages())


def serve_current_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into and purge the store and index, then return full search and lookup responses."""
    work_dir = make_scratch_path(spark, "archive")
    rules = read_rules(spark, data_dir)
    store_dir = f"{work_dir}/store"
    index_store = IndexStore(spark, f"{work_dir}/index")
    feed = read_table(spark, data_dir, "question_feed", spread=True)
    load_documents(
        _read_questions(spark, data_dir), store_dir, IndexConfig(index_store, rules)
    )
    merge_messages(feed, store_dir, IndexConfig(index_store, rules))
    delete_by_id_prefix(spark, store_dir, index=index_store)

    questions = document_store(spark, store_dir).read()
    batch = SearchBatch(
        _read_searches(spark, data_dir), questions, rules, index_store.read()
    )
    hits = (
        batch.pages()
        .join(batch.totals(), "search_id")
        .selectExpr(
            "*", "'search' AS route", "search_id AS request_id", "200 AS status"
        )
    )
    lookups = resolve_get_requests(read_table(spark, data_dir, "api_log"), questions)
    responses = hits.unionByName(
        lookups.withColumn("route", lit("get")), allowMissingColumns=True
    )
    return responses.select(
        "route",
        "request_id",
        "hit_rank",
        "status",
        "score",
        "total",
        "id",
        "ano",
        "curso",
        "anulada",
        "texto_base",
        "enunciado",
        array_join(map_values_sorted_by_key("alternativas"), "\n").alias(
            "alternativas"
        ),
        "gabarito",
        "padrao_resposta",
        "fonte_metadados",
        array_size("midia").alias("media_items"),
        "origem.pdf",
        when(col("status") == 200, to_json(struct(*PUBLIC_FIELDS))).alias(
            "question_json"
        ),
    )


def search_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each search is valid, with its exact hit and page counts."""
    return _build_search_batch(spark, data_dir).totals()


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top values of seven facets across all hits of each search."""
    return _build_search_batch(spark, data_dir).facets()


def highlight_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highlighted snippets that show why each hit matched."""
    return _build_search_batch(spark, data_dir).fragments()


def highlight_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each hit's statement and passage as escaped HTML with the matches highlighted."""
    return _build_search_batch(spark, data_dir).full_texts()

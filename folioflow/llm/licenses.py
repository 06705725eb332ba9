"""Detect exact and reworded license notices using diagonal voting. Runs entirely in the JVM.

Each word n-gram in a document is hashed and joined to its occurrences in the templates. Each hit
votes for its diagonal: the document position minus the template position. An exact copy of a
template puts all votes on one diagonal, while insertions and deletions shift some to nearby ones.
Nearby diagonals are merged, and the resulting span is verified by edit distance to the template.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    desc,
    expr,
    flatten,
    get,
    isnotnull,
    least,
    levenshtein,
    lit,
    lpad,
    regexp_extract_all,
    rpad,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from folioflow.llm.documents import document_key, text_or_empty
from folioflow.llm.license_templates import default_templates
from folioflow.llm.windows import SlidingWindows
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import first_per_key
from folioflow.sources.workspace import materialize

# Words consist of ASCII alphanumerics and any non-ASCII characters. Only A-Z are lowercased.
# The equivalent class written as three delimiter ranges is over 10x slower on Java 17.
WORD = r"[a-z0-9\P{ASCII}]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class LicenseRule:
    """Matching settings: the n-gram size (`gram_words`) and match threshold (`min_similarity`).

    Similarity is 1 - (word-level edit distance / template length). A word in the span matches only
    if it belongs to an n-gram that occurs in the template. Base phrases must match exactly.
    """

    gram_words: int = 3
    min_similarity: float = 0.8


def find_license_spans(
    docs: DataFrame,
    templates: DataFrame | None = None,
    rule: LicenseRule = LicenseRule(),
) -> DataFrame:
    """Return one row per license match.

    The output columns are `doc_id`, `label`, `is_base`, `first_word`, `last_word` (both zero-based)
    and `similarity`. `templates` must have the columns `label`, `text` and `is_base`.

    Every occurrence of a base phrase is returned. Among other overlapping matches, only the most
    similar is kept, with ties going to the longest span.
    """
    _, spans = _scan(docs, templates, rule)
    return spans.select(
        "doc_key.doc_id", "label", "is_base", "first_word", "last_word", "similarity"
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    rule: LicenseRule = LicenseRule(),
) -> DataFrame:
    """Aggregate the matches from `find_license_spans` into one row per document.

    `n_base` counts base phrase occurrences, `first_word` and `last_word` are the start positions of
    the first and last occurrence, and `base_labels` lists their labels. `labels` lists the labels
    of all matches, and `score` is the highest similarity. Without matches, the count and score are
    zero, the positions are null and the label lists are empty.

    Null text has no words. Rows with the same ID (including null) and text count as one document.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    lengths, spans = _scan(docs, templates, rule)
    base_start = when(col("is_base"), col("first_word"))
    return (
        lengths.unionByName(spans, allowMissingColumns=True)
        .groupBy("doc_key")
        .agg(
            col("doc_key.doc_id"),
            F.max("n_words").cast("long").alias("n_words"),
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _join_distinct_labels(when(col("is_base"), col("label"))).alias(
                "base_labels"
            ),
            _join_distinct_labels(col("label")).alias("labels"),
            coalesce(F.max("similarity"), lit(0.0)).alias("score"),
        )
        .drop("doc_key")
    )


def _join_distinct_labels(label: Column) -> Column:
    return array_join(sort_array(collect_set(label)), ",")


def _extract_words() -> Column:
    lowercased = translate(text_or_empty(), _CAPITALS, _CAPITALS.lower())
    return regexp_extract_all(lowercased, lit(WORD), 0).alias("words")


def _scan(
    docs: DataFrame, templates: DataFrame | None, rule: LicenseRule
) -> tuple[DataFrame, DataFrame]:
    """Compute document word counts and verified spans in a single pass over the texts."""
    raw_templates = (
        default_templates(docs.sparkSession) if templates is None else templates
    )
    encoded_templates = materialize(_encode_templates(raw_templates, rule))
    windows = SlidingWindows.covering(encoded_templates, rule.gram_words)
    template_ngrams = materialize(_build_template_ngrams(encoded_templates, windows))

    tokenized = docs.select(document_key(), _extract_words()).withColumn(
        "n_words", size("words")
    )
    doc_ngrams = windows.over(tokenized, "words").select(
        "doc_key",
        "n_words",
        "start",
        windows.hash("words").alias("gram_hash"),
        windows.content("words").alias("gram"),
    )
    joined = skew_aware_join(
        doc_ngrams, template_ngrams, ["gram_hash"], spread_by="doc_key"
    )
    # Keep each document's first window even if unmatched, to preserve its word count.
    hits = materialize(joined.where("template IS NOT NULL OR coalesce(start, 0) = 0"))

    diagonals = skew_aware_join(
        _aggregate_diagonal_hits(hits),
        encoded_templates.drop("words"),
        ["template"],
        "doc_key",
        "inner",
    )
    return hits.select("doc_key", "n_words"), _resolve_overlapping_spans(
        _filter_by_similarity(_merge_nearby_diagonals(diagonals))
    )


def _encode_templates(templates: DataFrame, rule: LicenseRule) -> DataFrame:
    """Encode each word as one character in `spelling`, so edit distance is measured in words."""

    def encode_word(word: Column) -> Column:
        code_point = 0x10000 + array_position("words", word)
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    length = size("words")
    min_matching_words = ceil(F.round(length * rule.min_similarity, 6))
    return (
        templates.select(
            "label", coalesce("is_base", lit(False)).alias("is_base"), _extract_words()
        )
        .where(isnotnull("label") & (length > 0))
        .distinct()
        .select(
            "*",
            xxhash64("label", "is_base", "words").alias("template"),
            array_join(transform("words", encode_word), "").alias("spelling"),
            least(length, lit(rule.gram_words)).alias("gram_words"),
            when(col("is_base"), 0)
            .otherwise(length - min_matching_words)
            .alias("max_edits"),
        )
    )


def _build_template_ngrams(templates: DataFrame, windows: SlidingWindows) -> DataFrame:
    return (
        windows.over(templates, "words")
        .where("size = gram_words AND start IS NOT NULL")
        .select(
            windows.hash("words").alias("gram_hash"),
            windows.content("words").alias("template_gram"),
            "template",
            col("start").alias("template_start"),
            expr("substring(spelling, start + 1, size)").alias("spelled"),
        )
    )


def _aggregate_diagonal_hits(hits: DataFrame) -> DataFrame:
    """Group hits by diagonal, comparing n-gram contents to rule out hash collisions."""
    return (
        hits.where("gram = template_gram")
        .groupBy(
            "doc_key", "template", expr("start - template_start").alias("diagonal")
        )
        .agg(collect_list(struct("start", "spelled")).alias("hits"))
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Keep each diagonal with the most votes within `max_edits` and merge in its neighbours' hits.

    One edit invalidates at most `gram_words` n-grams, which gives a lower bound on the votes for a
    valid match. Candidates below that bound are pruned.
    """
    # Normalize so that one range frame of +/-1 works for every template's `max_edits`.
    scaled_diagonal = col("diagonal") / (col("max_edits") + lit(0.5))
    window = (
        Window.partitionBy("doc_key", "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    rank_key = struct(
        size("hits").alias("votes"), (-col("diagonal")).alias("earliness")
    )
    merged_columns = {
        "is_peak": rank_key == F.max(rank_key).over(window),
        "hits": flatten(collect_list("hits").over(window)),
    }
    return (
        diagonals.withColumns(merged_columns)
        .where(
            "is_peak AND size(hits) > length(spelling) - gram_words * (max_edits + 1)"
        )
        .withColumn("hits", sort_array("hits"))
    )


def _filter_by_similarity(candidates: DataFrame) -> DataFrame:
    """Encode each span, with "?" for unmatched words, and keep those within `max_edits`."""

    def encode_segment(hit: Column, index: Column) -> Column:
        width = coalesce(get("hits", index + 1)["start"] - hit["start"], "gram_words")
        return rpad(hit["spelled"], width, "?")

    edits = levenshtein(array_join(transform("hits", encode_segment), ""), "spelling")
    return (
        candidates.withColumn("edits", edits)
        .where("edits <= max_edits")
        .selectExpr(
            "doc_key",
            "label",
            "is_base",
            "bigint(hits[0].start) AS first_word",
            "bigint(element_at(hits, -1).start + gram_words - 1) AS last_word",
            "1 - edits / length(spelling) AS similarity",
        )
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all base phrase spans and the best match in each group of other overlapping spans.

    Related licenses differ by only a word or two, so one notice can match several templates.
    """
    window = Window.partitionBy("doc_key", "is_base").orderBy(
        "first_word", "last_word", "label"
    )
    prev_max_end = F.max("last_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_group = col("is_base") | (
        col("first_word") > coalesce(prev_max_end, lit(-1))
    )
    group_id = count_if("apart").over(window)
    grouped = spans.withColumn("apart", starts_group).withColumn("place", group_id)
    order_by = [
        desc("similarity"),
        expr("first_word - last_word"),
        "label",
        "first_word",
    ]
    return first_per_key(grouped, ["doc_key", "is_base", "place"], order_by).select(
        spans.columns
    )

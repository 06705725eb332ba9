"""Detect benchmark contamination, even when numbers, names or units were changed. JVM only.

Documents and benchmark items are normalized to templates, whose sliding windows are joined by hash.
Where a document aligns with an item, the placeholder slots must be filled consistently: a value
repeated in the item must be repeated in the document, and distinct names must stay distinct. This
distinguishes a re-parameterised question from a different question with the same wording.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    max_by,
    pmod,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from folioflow.llm.documents import document_key, drop_documents
from folioflow.llm.placeholders import NAME, canonicalize, is_placeholder
from folioflow.llm.windows import SlidingWindows
from folioflow.operators.joins import skew_aware_join
from folioflow.sources.workspace import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Matching windows of `window_words` words must cover at least `min_words` words or a
    `min_coverage` fraction of the item. An item shorter than a window forms a single window, and
    items under `min_item_words` words are ignored as inconclusive. A window with fewer than
    `min_fixed_words` non-placeholder words must match verbatim, since all numeric tables share a
    template. Unless at least `min_consistency` of the slots are conflict-free, only verbatim
    windows count.

    `broadcast_windows` only affects the query plan: the corpus is scanned once per batch of that
    many 8-byte benchmark window hashes, and is never shuffled.
    """

    window_words: int = 8
    min_words: int = 13
    min_coverage: float = 0.7
    min_item_words: int = 5
    min_fixed_words: int = 3
    min_consistency: float = 0.85
    broadcast_windows: int = 5_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document and matching item of `benchmark` (`item_id`, `text`).

    The columns are `doc_id`, `doc_key`, `item_id`, the item's `matched_words`, their `coverage` of
    the item, and `changed_slots`, which is zero for a verbatim copy. Matching ignores case,
    whitespace and punctuation. Texts that are null or have no words never match. Duplicate rows
    count once, and items are deduplicated by text, keeping the smallest id. Long texts are not
    truncated, other columns are ignored, and the result is empty if either input is empty.
    """
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item_key")
    items = canonicalize(
        benchmark.groupBy("text").agg(F.min("item_id").alias("item_id")), item_key
    )
    items = materialize(items.where(size("words") >= rule.min_item_words))
    windows = SlidingWindows.covering(items, rule.window_words)
    index = materialize(_build_window_index(items, windows, rule))
    matched_windows = _find_window_matches(docs, index, windows, rule)
    matches = skew_aware_join(
        matched_windows, index, ["window_hash"], "doc_key", "inner"
    )

    matched_words = size(array_distinct(flatten(collect_list("matched"))))
    changed_slots = max_by(
        "changed_slots", struct(size("matched"), -col("changed_slots"))
    )
    return (
        _check_slots(_align_matches(matches), rule)
        .groupBy("doc_key", "item_key", "item_length")
        .agg(matched_words.alias("matched_words"), changed_slots.alias("changed_slots"))
        .selectExpr(
            "doc_key.doc_id",
            "doc_key",
            "item_key.item_id",
            "bigint(matched_words)",
            "matched_words / item_length AS coverage",
            "bigint(changed_slots)",
        )
        .where(f"matched_words >= {rule.min_words} OR coverage >= {rule.min_coverage}")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and the matching item count `n_items`.

    `item_id`, `matched_words`, `coverage` and `changed_slots` describe the item with the highest
    coverage, with ties broken by smallest id. Clean documents get a null id and zero metrics.
    """
    metric_cols = ["matched_words", "coverage", "changed_slots"]
    best_match = F.min(
        struct((-col("coverage")).alias("rank"), "item_id", *metric_cols)
    )
    leaks_by_doc = find_leaks(docs, benchmark, rule).groupBy("doc_key")
    leak_stats = materialize(
        leaks_by_doc.agg(count("*").alias("n_items"), best_match.alias("best"))
    )
    return (
        docs.select(document_key())
        .join(leak_stats, "doc_key", "left")
        .select(
            "doc_key.doc_id",
            isnotnull("n_items").alias("contaminated"),
            "n_items",
            *(f"best.{name}" for name in ("item_id", *metric_cols)),
        )
        .fillna(0, ["n_items", *metric_cols])
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark item, preserving all columns."""
    return drop_documents(docs, find_leaks(docs, benchmark, rule))


def _build_window_index(
    items: DataFrame, windows: SlidingWindows, rule: ContaminationRule
) -> DataFrame:
    """Index each window by its word hash and, if it has enough fixed words, its template hash."""
    slot_count = size(F.filter(windows.content("template"), is_placeholder))
    has_enough_fixed_words = col("size") - slot_count >= rule.min_fixed_words
    hashes = array(
        windows.hash("words"), when(has_enough_fixed_words, windows.hash("template"))
    )
    return (
        windows.over(
            items.withColumn("item_length", size("words")), "words", "template"
        )
        .where("start IS NOT NULL")
        .select(
            explode(array_distinct(array_compact(hashes))).alias("window_hash"),
            "item_key",
            "item_length",
            col("start").alias("item_start"),
            windows.content("words").alias("original"),
            windows.content("template").alias("kind"),
        )
    )


def _find_window_matches(
    docs: DataFrame, index: DataFrame, windows: SlidingWindows, rule: ContaminationRule
) -> DataFrame:
    """Return the document windows whose word hash or template hash is in the benchmark index.

    The word hash catches copies where a change of case prevents names from being detected.
    """
    hashes = array(windows.hash("words"), windows.hash("template"))
    doc_windows = (
        windows.over(canonicalize(docs, document_key()), "words", "template")
        .withColumn("window_hash", explode(hashes))
        .select(
            "window_hash", "doc_key", "start", windows.content("words").alias("found")
        )
    )
    num_batches = max(1, math.ceil(index.count() / rule.broadcast_windows))

    def match_batch(batch_id: int) -> DataFrame:
        batch_hashes = index.select("window_hash").where(
            pmod("window_hash", lit(num_batches)) == batch_id
        )
        return materialize(
            doc_windows.join(broadcast(batch_hashes), "window_hash", "left_semi")
        )

    return reduce(DataFrame.union, map(match_batch, range(num_batches)))


def _align_matches(matches: DataFrame) -> DataFrame:
    """Collect the aligned word `pairs` for each offset at which a document matches an item.

    `verbatim` lists the item positions covered by exactly matching windows. Both arrays are
    bounded by the item's length.
    """
    positions = expr("sequence(item_start, item_start + size(original) - 1)").alias(
        "position"
    )
    return (
        matches.select(
            "doc_key",
            "item_key",
            "item_length",
            expr("start - item_start").alias("offset"),
            expr("original = found").alias("is_verbatim"),
            explode(arrays_zip(positions, "kind", "original", "found")).alias("pair"),
        )
        .where(is_placeholder(col("pair.kind")) | expr("pair.original = pair.found"))
        .groupBy("doc_key", "item_key", "item_length", "offset")
        .agg(
            collect_set("pair").alias("pairs"),
            collect_set(when(col("is_verbatim"), col("pair.position"))).alias(
                "verbatim"
            ),
        )
    )


def _check_slots(alignments: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Check slot consistency, adding the `matched` item positions and `changed_slots` count."""
    slots = col("slots")
    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    conflicts = _count_mapping_conflicts(slots, "original") + _count_mapping_conflicts(
        name_slots, "found"
    )
    is_consistent = size(slots) - conflicts >= rule.min_consistency * size(slots)
    changed_slots = size(
        F.filter(slots, lambda slot: slot["original"] != slot["found"])
    )
    return (
        alignments.withColumn(
            "slots", F.filter("pairs", lambda pair: is_placeholder(pair["kind"]))
        )
        .withColumn("consistent", is_consistent)
        .withColumn("matched", expr("if(consistent, pairs.position, verbatim)"))
        .withColumn(
            "changed_slots", when(col("consistent"), changed_slots).otherwise(0)
        )
    )


def _count_mapping_conflicts(slots: Column, key_field: str) -> Column:
    """Count the distinct mappings beyond the first for each value of `key_field`, in total."""
    pairs = transform(
        slots, lambda slot: concat_ws(" ", slot["original"], slot["found"])
    )
    return size(array_distinct(pairs)) - size(array_distinct(slots[key_field]))

"""Filter low-quality documents with two fixed rules and an isolation forest on text statistics.

Hand-tuned thresholds for symbols, uppercase letters and similar features do not generalize across
corpora. Instead, an isolation forest is trained on the statistics of good documents, and the
anomaly score threshold for rejection is calibrated on all labelled documents.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, ceil, col, expr, xxhash64

from folioflow.llm.batches import make_row_udf
from folioflow.llm.documents import document_key, drop_documents, text_bytes
from folioflow.llm.isolation_forest import IsolationForest
from folioflow.llm.pieces import iter_text_chunks, iter_words
from folioflow.sources.workspace import materialize

# UTF-8 byte values counted by each statistic. 0x80 to 0xBF are continuation bytes.
_CHARACTER_CLASSES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        np.isin(range(256), list(byte_values))
        for byte_values in _CHARACTER_CLASSES.values()
    ]
)

STATISTICS = (
    "n_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Isolation forest features as (numerator, denominator) pairs. Each ratio is capped at 1.
RATIO_FEATURES = (
    ("n_symbols", "n_words"),
    ("n_punctuation", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_punctuation + n_digits", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_words", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)

_SCORE_BINS = 1_000
_MIN_GOOD_EXAMPLES = 32
_INLIER_FRACTION = 0.8


@dataclass(frozen=True)
class QualityRule:
    """Settings for the base rules, the isolation forest and threshold calibration.

    A document fails the base rules if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated trigrams. The forest is trained on at most
    `sample_rows` passing documents and ignores feature differences smaller than `margin`. Unless
    both good and bad labels are available, scores above `default_threshold` are rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    sample_rows: int = 20_000
    trees: int = 100
    tree_examples: int = 256
    margin: float = 0.01
    default_threshold: float = 0.75


def compute_text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute the `STATISTICS` of a text, splitting on ASCII whitespace and skipping blank lines."""
    word_ids = _factorize_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    chunks = (np.frombuffer(chunk, np.uint8) for chunk in iter_text_chunks(text))
    char_counts = _CHARACTER_CLASS_MASKS @ sum(
        np.bincount(chunk, minlength=256) for chunk in chunks
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(word_ids),
        _count_repeated_words(word_ids),
        len(lines),
        n_dup_lines,
        *char_counts.tolist(),
    )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `STATISTICS`, `base_failed`, `anomaly_score` and `kept` per row.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Null labels are ignored, and the
    lowest is used if a document has several. If there are too few good examples, the forest also
    trains on unlabelled documents. Null and empty texts fail the base rules. Duplicate rows get
    identical results, and a score equal to the threshold passes. Long texts are not truncated,
    other columns are ignored, and empty input gives empty output.
    """
    statistics_udf = make_row_udf(
        compute_text_statistics, ", ".join(f"{name} BIGINT" for name in STATISTICS)
    )
    too_repetitive = f"100 * n_repeat_words > {rule.max_repeat_percent} * n_words"
    statistics = materialize(
        docs.select(document_key(), statistics_udf(text_bytes()).alias("counts"))
        .select("doc_key.doc_id", "doc_key", "counts.*")
        .withColumn(
            "base_failed", expr(f"n_words < {rule.min_words} OR {too_repetitive}")
        )
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(col("quality").cast("boolean")).alias("good")
    )
    passed = statistics.where("NOT base_failed").select(
        "doc_id", _shares().alias("shares")
    )
    candidates = materialize(passed.join(materialize(doc_labels), "doc_id", "left"))

    forest = _fit_forest(candidates, rule)

    @arrow_udf("DOUBLE")
    def anomaly_score(ratios: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(ratios.flatten().to_numpy().reshape(-1, len(RATIO_FEATURES)))
        )

    labelled = candidates.dropna(subset="good").withColumn(
        "score", anomaly_score("shares")
    )
    threshold = calibrate_threshold(labelled, rule.default_threshold)
    scored = statistics.withColumn("anomaly_score", anomaly_score(_shares()))
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") <= threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, preserving all columns."""
    return drop_documents(docs, evaluate_quality(docs, labels, rule).where("NOT kept"))


def calibrate_threshold(labelled: DataFrame, default: float) -> float:
    """Return the `score` threshold that minimizes misclassifications against the `good` label.

    All rows are aggregated into a histogram with a bin width of 0.001. If several thresholds tie,
    the middle one is chosen. Returns `default` unless both good and bad rows are present.
    """
    good_counts, bad_counts = np.zeros((2, _SCORE_BINS + 1))
    histogram = labelled.groupBy(ceil(col("score") * _SCORE_BINS), "good").count()
    for bin_index, is_good, count in histogram.collect():
        (good_counts if is_good else bad_counts)[bin_index] = count
    if not (good_counts.any() and bad_counts.any()):
        return default
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def _factorize_words(text: bytes) -> np.ndarray:
    """Encode each word as the index of its first occurrence."""
    first_seen: dict[bytes, int] = {}
    return np.fromiter(
        map(first_seen.setdefault, iter_words(text), range(len(text))), np.int64
    )


def _count_repeated_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a trigram that occurs more than once in the text."""
    prefixes = word_ids[:-2] << 32 | word_ids[1:-1]
    suffixes = word_ids[2:]
    starts = np.lexsort((suffixes, prefixes))
    prefixes = prefixes[starts]
    suffixes = suffixes[starts]
    equals_next = (prefixes[:-1] == prefixes[1:]) & (suffixes[:-1] == suffixes[1:])
    repeated_starts = np.concatenate(
        [starts[:-1][equals_next], starts[1:][equals_next]]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return int(np.count_nonzero(is_repeated))


def _shares() -> Column:
    ratios = (
        f"least(({numerator}) / greatest({denominator}, 1), 1)"
        for numerator, denominator in RATIO_FEATURES
    )
    return array(*map(expr, ratios))


def _fit_forest(candidates: DataFrame, rule: QualityRule) -> IsolationForest:
    """Fit a forest on at most `sample_rows` documents, sampled by hash for reproducibility."""

    def sample_features(condition: str) -> np.ndarray:
        hash_ordered = candidates.where(condition).orderBy(xxhash64("doc_id", "shares"))
        rows = hash_ordered.select("shares").take(rule.sample_rows)
        return np.array([row.shares for row in rows]).reshape(-1, len(RATIO_FEATURES))

    def fit(examples: np.ndarray) -> IsolationForest:
        return IsolationForest.grow(
            examples, rule.trees, rule.tree_examples, rule.margin
        )

    if len(good_examples := sample_features("good")) >= _MIN_GOOD_EXAMPLES:
        return fit(good_examples)
    # Low-quality examples would mask similar anomalies, so drop outliers using an initial forest.
    noisy_examples = sample_features("good IS NOT FALSE")
    score_order = np.argsort(fit(noisy_examples).score(noisy_examples), kind="stable")
    return fit(
        noisy_examples[score_order[: round(_INLIER_FRACTION * len(noisy_examples))]]
    )

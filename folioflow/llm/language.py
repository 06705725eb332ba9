"""Language identification with a nearest-centroid classifier.

Each text is encoded as an L2-normalized TF-IDF vector of character n-grams. Each language's
examples are clustered into several centroids to cover different scripts or styles. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if it is
unusually far from that centroid.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    stddev_pop,
    when,
    xxhash64,
)

from folioflow.llm.batches import make_row_udf
from folioflow.llm.documents import text_bytes
from folioflow.llm.pieces import iter_text_chunks
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import top_per_key
from folioflow.sources.workspace import materialize

UNDETERMINED = "und"

_HASH_BITS = 16
_BUCKETS = 2**_HASH_BITS
_BUCKET_TYPE = np.min_scalar_type(_BUCKETS - 1)
_BYTE_MAX = np.iinfo(np.uint8).max
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_SPACE = ord(" ")

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageRule:
    """Model hyperparameters and rejection thresholds.

    N-grams have up to `gram_chars` characters. Each language's `centroids` are fitted on at most
    `sample_rows` of its examples. A centroid takes 256 KB on every executor, so more than
    `max_languages` labels raise an error.

    A text is rejected if its cosine distance exceeds the language's radius: the mean distance of
    the language's examples plus `max_deviations` standard deviations. The radius is floored at
    `min_radius`, because small samples underestimate the spread, and capped at `max_radius`.
    """

    gram_chars: int = 3
    centroids: int = 4
    sample_rows: int = 1_000
    iterations: int = 8
    max_languages: int = 500
    max_deviations: float = 5.0
    min_radius: float = 0.5
    max_radius: float = 0.9


@dataclass(frozen=True)
class Vectorizer:
    """Converts text to hashed lowercase character n-grams; non-letters are word boundaries."""

    gram_chars: int
    is_letter: np.ndarray
    idf: np.ndarray | None = None

    def counts(self, text: bytes) -> SparseVector:
        """Return the text's n-gram counts per hash bucket; empty if it has no letters."""
        return reduce(_add_sparse_vectors, map(_count_buckets, self._buckets(text)))

    def vector(self, text: bytes) -> SparseVector:
        """Return the text's L2-normalized TF-IDF vector as buckets and weights."""
        buckets, counts = self.counts(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(buckets)
        return buckets, weights / np.linalg.norm(weights)

    def fitted_to(self, examples: DataFrame) -> Self:
        """Return a copy with inverse document frequencies fitted on the `text` of all examples."""

        def count_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            doc_counts = np.zeros(
                _BUCKETS + 1, np.int64
            )  # the last entry is the document total
            for batch in batches:
                # uint8 addition is fastest, so sum in groups small enough not to overflow.
                for start in range(0, len(batch), _BYTE_MAX):
                    texts = batch["text"].slice(start, _BYTE_MAX)
                    doc_counts[:-1] += sum(
                        self._presence(text.as_py()) for text in texts
                    )
                doc_counts[-1] += len(batch)
            nonzero = np.flatnonzero(doc_counts)
            yield pa.record_batch({"bucket": nonzero, "documents": doc_counts[nonzero]})

        partial_counts = examples.select("text").mapInArrow(
            count_documents, "bucket LONG, documents LONG"
        )
        buckets, totals = (
            partial_counts.groupBy("bucket").sum("documents").toArrow().columns
        )
        doc_counts = np.ones(_BUCKETS + 1, np.float32)
        doc_counts[buckets.to_numpy()] += totals.to_numpy()
        return replace(self, idf=1 + np.log(doc_counts[-1] / doc_counts[:-1]))

    def _presence(self, text: bytes) -> np.ndarray:
        """Return a 0/1 indicator vector of the buckets that the text's n-grams hash to."""
        present = np.zeros(_BUCKETS, np.uint8)
        for buckets in self._buckets(text):
            present[buckets.astype(np.intp)] = 1
        return present

    @cached_property
    def _folded(self) -> np.ndarray:
        """Code point lookup table that maps letters to lowercase and everything else to a space."""
        letters = np.flatnonzero(self.is_letter).astype("<u4")
        alphabet = str(letters, "utf-32-le").replace("İ", "I")
        lookup = np.full(len(self.is_letter), _SPACE, np.uint32)
        lookup[letters] = _code_points(alphabet.lower())
        return lookup

    def _characters(self, chunk: bytes) -> np.ndarray:
        """Normalize to lowercase words separated and padded by one space; empty if no letters."""
        padded = f" {chunk.decode(errors='replace')} "
        # A lookup table cannot lowercase these: sigma depends on context, and İ expands to two.
        if "Σ" in padded or "İ" in padded:
            padded = padded.lower()
        characters = self._folded.take(_code_points(padded))
        keep_mask = characters != _SPACE
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
        keep_mask[0] = keep_mask.any()
        return characters[keep_mask]

    def _buckets(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the hash buckets of the n-grams that end in each chunk of the text."""
        overlap = np.empty(0, np.uint32)
        for chunk in iter_text_chunks(text):
            chunk_chars = self._characters(chunk)
            characters = (
                np.concatenate([overlap, chunk_chars[1:]])
                if len(overlap)
                else chunk_chars
            )
            ngram_hashes = [characters * _GOLDEN_RATIO]
            for offset in range(1, self.gram_chars):
                ngram_hashes.append(
                    (ngram_hashes[-1][:-1] + characters[offset:]) * _GOLDEN_RATIO
                )
            new_hashes = [
                hashes[max(len(overlap) - offset, 0) :]
                for offset, hashes in enumerate(ngram_hashes)
            ]
            yield (np.concatenate(new_hashes) >> (32 - _HASH_BITS)).astype(_BUCKET_TYPE)
            overlap = characters[-self.gram_chars :]


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid classifier with one matrix column and language label per centroid."""

    vectorizer: Vectorizer
    centroids: np.ndarray
    languages: list[str]

    def nearest(self, text: bytes) -> tuple[str, float]:
        """Return the nearest centroid's language and cosine similarity, breaking ties by name."""
        buckets, weights = self.vectorizer.vector(text)
        if not (len(buckets) and self.languages):
            return UNDETERMINED, 0.0
        similarities = weights @ self.centroids.take(buckets, axis=0)
        best_index = similarities.argmax()
        return self.languages[best_index], min(float(similarities[best_index]), 1.0)

    def predict(self, text: Column) -> Column:
        """Apply `nearest` to a UTF-8 binary column, returning a `lang_pred` and `score` struct."""
        return make_row_udf(self.nearest, "lang_pred STRING, score DOUBLE")(text)


def fit_languages(
    docs: DataFrame, rule: LanguageRule = LanguageRule()
) -> LanguageModel:
    """Fit a model on the `text` of rows with a non-null `lang`, using one task per language."""
    labelled = docs.where(isnotnull("lang"))
    examples = labelled.select(col("lang").cast("string"), text_bytes().alias("text"))
    sample = _sample_per_language(examples, rule)
    vectorizer = Vectorizer(rule.gram_chars, _build_letter_mask()).fitted_to(examples)
    centroids_df = sample.groupBy("lang").applyInArrow(
        lambda table: _cluster_language(table, vectorizer, rule),
        "lang STRING, number INT, centroid BINARY",
    )
    rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, _BUCKETS)
    return LanguageModel(vectorizer, centroids.T.copy(), [row.lang for row in rows])


def identify_languages(
    docs: DataFrame, rule: LanguageRule = LanguageRule()
) -> DataFrame:
    """Train on the rows that have a `lang`, and predict the language of every row from its text.

    Returns `doc_id`, the nearest language `lang_pred`, its cosine similarity `score`, a `rejected`
    flag for texts too far from it, and the final `language`, which is 'und' if rejected. Texts
    that are null or have no letters get 'und' with a score of zero, as do all texts if there is no
    training data. Duplicate rows get identical results. Document frequencies and rejection
    thresholds are computed without sampling. Long texts are not truncated, other columns are
    ignored, and empty input returns an empty result.
    """
    prediction = fit_languages(docs, rule).predict(text_bytes())
    scored = materialize(
        docs.select(
            "doc_id", col("lang").cast("string"), prediction.alias("guess")
        ).selectExpr("doc_id", "lang", "guess.*", "1 - guess.score AS distance")
    )
    raw_radius = avg("distance") + rule.max_deviations * stddev_pop("distance")
    radius = greatest(raw_radius, lit(rule.min_radius))
    radii = (
        scored.where("lang = lang_pred")
        .groupBy("lang_pred")
        .agg(radius.alias("radius"))
    )
    is_rejected = col("distance") > least("radius", lit(rule.max_radius))
    return skew_aware_join(scored, materialize(radii), ["lang_pred"], "doc_id").select(
        "doc_id",
        "lang_pred",
        "score",
        is_rejected.alias("rejected"),
        when(is_rejected, UNDETERMINED).otherwise(col("lang_pred")).alias("language"),
    )


@cache
def _build_letter_mask() -> np.ndarray:
    """Return a boolean mask of letters, indexed by Unicode code point."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _count_buckets(buckets: np.ndarray) -> SparseVector:
    """Count each bucket. Faster than `np.unique`, as a stable 16-bit sort uses radix sort."""
    sorted_buckets = np.sort(buckets, kind="stable")
    is_boundary = np.ones(len(sorted_buckets) + 1, bool)
    is_boundary[1:-1] = sorted_buckets[1:] != sorted_buckets[:-1]
    (boundaries,) = is_boundary.nonzero()
    return sorted_buckets.take(boundaries[:-1]), boundaries[1:] - boundaries[:-1]


def _add_sparse_vectors(first: SparseVector, second: SparseVector) -> SparseVector:
    totals = np.bincount(*map(np.concatenate, zip(first, second)))
    return np.flatnonzero(totals), totals[totals > 0]


def _sample_per_language(examples: DataFrame, rule: LanguageRule) -> DataFrame:
    """Sample up to `sample_rows` distinct texts per language, filtering before they are shuffled."""
    distinct_count = approx_count_distinct("text").alias("count")
    lang_counts = materialize(examples.groupBy("lang").agg(distinct_count))
    if lang_counts.count() > rule.max_languages:
        raise ValueError(
            f"The column lang has over max_languages={rule.max_languages} values."
        )
    hash_fraction = xxhash64("text") / 2.0**64 + 0.5
    candidates = examples.join(broadcast(lang_counts), "lang").where(
        hash_fraction * col("count") <= 2 * rule.sample_rows
    )
    deduplicated = candidates.select("lang", "text").distinct()
    return top_per_key(deduplicated, ["lang"], [hash_fraction], rule.sample_rows)


def _cluster_language(
    sample: pa.Table, vectorizer: Vectorizer, rule: LanguageRule
) -> pa.Table:
    vectors = (
        vectorizer.vector(text.as_py()) for text in sample.sort_by("rank")["text"]
    )
    centroids = _spherical_k_means(
        [vector for vector in vectors if len(vector[0])], rule
    )
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroids)),
            "number": pa.array(range(len(centroids)), pa.int32()),
            "centroid": pa.array(
                [centroid.tobytes() for centroid in centroids], pa.binary()
            ),
        }
    )


def _spherical_k_means(vectors: list[SparseVector], rule: LanguageRule) -> np.ndarray:
    """Return unit-norm centroids as rows. Seeds from the first vectors, assuming random order."""
    centroids = _compute_centroids(
        vectors[: rule.centroids], range(rule.centroids), rule.centroids
    )
    for _ in range(rule.iterations):
        assignments = [
            (centroids[:, buckets] @ weights).argmax() for buckets, weights in vectors
        ]
        centroids = _compute_centroids(vectors, assignments, rule.centroids)
    return centroids


def _compute_centroids(
    vectors: list[SparseVector], assignments: Sequence[int], num_clusters: int
) -> np.ndarray:
    sums = np.zeros((num_clusters, _BUCKETS), np.float32)
    for (buckets, weights), cluster in zip(vectors, assignments):
        sums[cluster, buckets] += weights
    sums = sums[sums.any(axis=1)]
    return sums / np.linalg.norm(sums, axis=1, keepdims=True)

"""Predict toxicity categories with a classifier chain over bag-of-words features.

Each binary feature indicates the presence of a word or stem. Features are not normalized by text
length, so one abusive sentence carries the same weight in a book as in a comment.
"""

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    lit,
    when,
    xxhash64,
)

from folioflow.functions.text import any_of, regex
from folioflow.llm.batches import make_row_udf
from folioflow.llm.classifier_chain import (
    ClassifierChain,
    SparseFeatureMatrix,
    TrainingConfig,
)
from folioflow.llm.documents import text_bytes, text_or_empty
from folioflow.llm.pieces import iter_text_chunks
from folioflow.sources.workspace import materialize

# Common English seed words used to infer the category of a toxic text.
CATEGORY_SEEDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron pathetic stupid".split(),
    "degradation": "disgusting filth garbage parasite scum subhuman trash vermin worthless".split(),
    "threat": "destroy hurt kill murder shoot slaughter strangle torture".split(),
}

SAMPLE_ROWS = 20_000

_WORD = re.compile(r"\w+")
_STEM_LENGTH = 5
_NUM_FEATURES = 2**22
_BATCH_SIZE = 1_000


def extract_word_features(text: bytes) -> np.ndarray:
    """Return distinct feature hashes of the lowercase words and their five-character prefixes."""
    words = set()
    for chunk in iter_text_chunks(text):
        words.update(_WORD.findall(chunk.decode(errors="replace").lower()))
    words.update([word[:_STEM_LENGTH] for word in words])
    hashes = np.fromiter(map(zlib.crc32, map(str.encode, words)), np.uint32, len(words))
    features = np.sort(hashes % _NUM_FEATURES).astype(np.int32)
    return features[np.diff(features, prepend=-1) > 0]


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Sample at most `sample_rows` examples with `text`, a 0/1 column per category and a `weight`.

    Sampling is stratified to retain rare toxic examples: up to half the rows have a positive label
    and up to half have none. The weights correct for this sampling bias. Null labels are treated as
    unknown, and the highest is used if a document has several. A document ID with multiple texts
    yields one example.
    """
    doc_labels = materialize(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            *(
                F.max(col(name).cast("boolean").cast("int")).alias(name)
                for name in categories
            )
        )
        .withColumn("_any", array_max(array(*categories)))
    )
    rows_per_class = sample_rows // 2

    def sample_class(label: int) -> DataFrame:
        rows = doc_labels.where(col("_any") == label)
        weight = max(1.0, rows.count() / rows_per_class)
        return (
            rows.orderBy(xxhash64("doc_id"))
            .limit(rows_per_class)
            .withColumn("weight", lit(weight))
        )

    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
        .groupBy("doc_id", *categories, "weight")
        .agg(F.max("text").alias("text"))
    )


def with_seeded_categories(
    sample: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Derive category labels from `toxic`, for corpora without fine-grained labels.

    An example is positive for a category if it is toxic and contains one of its seed words.
    """
    toxic, categories = col("toxic"), {}
    for name, words in seeds.items():
        has_seed_word = col("text").rlike(
            regex(rf"\b{any_of(words)}", ignore_case=True)
        )
        categories[name] = when(toxic == 1, has_seed_word.cast("int")).otherwise(toxic)
    return sample.withColumns(categories)


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain with one binary classifier per toxicity category."""

    categories: Sequence[str]
    chain: ClassifierChain

    @classmethod
    def fit(
        cls,
        sample: DataFrame,
        categories: Sequence[str],
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Fit on the deduplicated output of `sample_labelled_documents`, in `categories` order."""
        features = make_row_udf(extract_word_features, "ARRAY<INT>")(text_bytes())
        targets = array(*(col(name).cast("double") for name in categories))
        examples = (
            sample.select(
                features.alias("features"), targets.alias("targets"), "weight"
            )
            .distinct()
            .withColumn("draw", xxhash64("features", "targets"))
            .toArrow()
            .sort_by("draw")
        )
        feature_matrix = SparseFeatureMatrix.of(examples["features"].to_numpy())
        labels = np.array(examples["targets"].to_pylist(), float).reshape(
            -1, len(categories)
        )
        weights = examples["weight"].to_numpy()
        weights = weights * len(weights) / max(weights.sum(), 1)
        return cls(
            categories, ClassifierChain.fit(feature_matrix, labels, weights, config)
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, `is_toxic`, `score`, `categories` and each `p_<category>` per row.

        `score` is the highest probability, and `categories` is a comma-separated list of those
        above `threshold`. Text that is null or has no words scores zero. Duplicate rows get
        identical scores. Long texts are not truncated, other columns are ignored, and empty input
        gives empty output.
        """

        @arrow_udf("ARRAY<DOUBLE>")
        def predict_proba(texts: pa.Array) -> pa.Array:
            batches = (
                texts.slice(i, _BATCH_SIZE) for i in range(0, len(texts), _BATCH_SIZE)
            )
            return pa.array(
                [row for batch in batches for row in self._probabilities(batch)]
            )

        category_probs = {name: col("p")[i] for i, name in enumerate(self.categories)}
        predicted_labels = (
            when(prob > threshold, name) for name, prob in category_probs.items()
        )
        return docs.select("doc_id", predict_proba(text_bytes()).alias("p")).select(
            "doc_id",
            (array_max("p") > threshold).alias("is_toxic"),
            array_max("p").alias("score"),
            concat_ws(",", *predicted_labels).alias("categories"),
            *(prob.alias(f"p_{name}") for name, prob in category_probs.items()),
        )

    def _probabilities(self, texts: pa.Array) -> np.ndarray:
        features = [extract_word_features(text.as_py()) for text in texts]
        has_words = np.array([[len(doc_features) > 0] for doc_features in features])
        return self.chain.predict(SparseFeatureMatrix.of(features)) * has_words

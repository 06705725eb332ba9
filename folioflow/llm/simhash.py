"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat, tee

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, min_by, struct
from xxhash import xxh64_intdigest

from folioflow.llm.batches import make_row_udf
from folioflow.llm.components import find_connected_components
from folioflow.llm.documents import (
    document_key,
    drop_documents,
    deduplicate_documents,
    text_bytes,
)
from folioflow.llm.pieces import iter_words
from folioflow.llm.trie_join import BITS, TrieJoinConfig
from folioflow.operators.joins import skew_aware_join
from folioflow.sources.workspace import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute SimHash as a signed integer, setting bits present in over half the shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every shingle is hashed with XXH64,
    including repeats. Text with too few words forms one shingle; text with none hashes to zero.
    """
    shingles = _iter_shingles(iter_words(text.lower()), shingle_words)
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: TrieJoinConfig = TrieJoinConfig(),
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits), `component_id` and `group_size` per row.

    A group is a connected component whose edges have a Hamming distance of at most
    `config.max_distance`. Its ID is its smallest non-null `doc_id`, or null if there is none.
    Null and blank texts have a zero fingerprint and are matched normally. Duplicate rows are kept.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    members = materialize(_assign_groups(docs, shingle_words, config))
    groups = members.groupBy("group").agg(
        F.min("doc_key.doc_id").alias("first_id"), count("*").alias("size")
    )
    return skew_aware_join(
        members, materialize(groups.where("size > 1")), ["group"], "doc_key"
    ).selectExpr(
        "doc_key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "coalesce(first_id, doc_key.doc_id) AS component_id",
        "coalesce(size, 1) AS group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: TrieJoinConfig = TrieJoinConfig(),
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest `doc_id`, preserving all columns.

    Null IDs sort last, and ties are broken by text hash.
    """
    sort_key = struct(isnull("doc_key.doc_id"), "doc_key")
    key_counts = materialize(
        _assign_groups(docs, shingle_words, config).groupBy("group", "doc_key").count()
    )
    canonical_keys = key_counts.groupBy("group").agg(
        min_by("doc_key", sort_key).alias("doc_key")
    )
    canonical_docs = drop_documents(
        docs, key_counts.join(canonical_keys, "doc_key", "left_anti")
    )
    return (
        canonical_docs
        if key_counts.where("count > 1").isEmpty()
        else deduplicate_documents(canonical_docs)
    )


def _iter_shingles(words: Iterator[bytes], size: int) -> Iterator[bytes]:
    first_words = list(islice(words, size))
    iterators = tee(chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(*(islice(it, offset, None) for offset, it in enumerate(iterators))),
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, config: TrieJoinConfig
) -> DataFrame:
    """Assign each row a fingerprint and `group`. Identical fingerprints share one trie leaf."""
    simhash_udf = make_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "BIGINT"
    )
    hashed = materialize(
        docs.select(document_key(), simhash_udf(text_bytes()).alias("fingerprint"))
    )
    fingerprints = materialize(hashed.select("fingerprint").distinct())
    roots = find_connected_components(config.spanning_links(fingerprints)).toDF(
        "fingerprint", "root"
    )
    return skew_aware_join(hashed, roots, ["fingerprint"], "doc_key").select(
        "doc_key", "fingerprint", coalesce("root", "fingerprint").alias("group")
    )

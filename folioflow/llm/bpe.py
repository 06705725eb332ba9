"""Distributed byte-level BPE tokenization that encodes each distinct word in a corpus only once.

Texts are split into words, which are exploded with their positions and shuffled. Each distinct
word is encoded, and its token ids are joined back and reassembled by position.

A naive implementation shuffles several times the corpus size and is heavily skewed, since every
"the" goes to the same task. Two optimizations avoid this:

- The most frequent words are the hot join keys. They are encoded first and broadcast joined.
- Documents are stored in dictionary-encoded blocks that are never shuffled. Only each block's
  distinct rare words are shuffled, and their token ids are joined back to the block.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    unhex,
)

from folioflow.llm.batches import use_small_batches
from folioflow.llm.documents import text_or_empty
from folioflow.llm.vocabulary import Vocabulary, encode_word
from folioflow.operators.frames import get_shuffle_partitions
from folioflow.sources.workspace import materialize_bucketed

_BLOCK_SCHEMA = "doc_ids ARRAY<BIGINT>, n_words ARRAY<INT>, numbers BINARY, rare_words ARRAY<STRING>"
_MAX_FREQUENT_WORD_BYTES = 32
_POSITION_BYTES = 4
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class WordShuffleConfig:
    """Tuning parameters for the word shuffle. They never affect the resulting token ids.

    Up to `frequent_words` words of at most 32 bytes are broadcast, selected from a sample of about
    `probe_documents` documents. Each block holds about `block_words` words and never splits a
    document. With thousands of shuffle partitions, nearly every block becomes its own file, so use
    larger blocks on large clusters.
    """

    frequent_words: int = 2**18
    probe_documents: int = 25_000
    block_words: int = 2**18


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: WordShuffleConfig = WordShuffleConfig(),
) -> DataFrame:
    """Tokenize each row's text and return `doc_id` and token `ids`, without special tokens.

    Null and empty texts produce no tokens. Rows with a null or duplicate `doc_id` are encoded
    normally. Long texts and words are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    use_small_batches(docs.sparkSession)
    sc = docs.sparkSession.sparkContext
    id_type = np.min_scalar_type(max(vocabulary.ranks.values()))
    encode_words = partial(
        _encode_distinct_words, sc.broadcast(vocabulary.ranks), id_type
    )
    words = regexp_extract_all(
        text_or_empty(), lit(vocabulary.java_pattern(docs.sparkSession)), 0
    )
    pretokenized = docs.select(col("doc_id").cast("long"), words.alias("words"))

    frequent_columns = _encode_frequent_words(docs, words, encode_words, config)
    frequent_words, frequent_ids = (
        sc.broadcast(column.combine_chunks()) for column in frequent_columns
    )
    packed = pretokenized.mapInArrow(
        partial(_pack_blocks, frequent_words, config.block_words), _BLOCK_SCHEMA
    )
    # Materialize the blocks so their ids stay stable across task retries.
    with_block_ids = packed.withColumn("block", monotonically_increasing_id())
    blocks = materialize_bucketed(with_block_ids, "block", get_shuffle_partitions(docs))

    rare_ids = _encode_rare_words(blocks, encode_words).hint("merge")
    encoded_blocks = blocks.drop("rare_words").join(rare_ids, "block", "left")
    reassemble = partial(_reassemble_documents, frequent_ids, id_type)
    return encoded_blocks.mapInArrow(reassemble, "doc_id BIGINT, ids ARRAY<INT>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the token `ids` to bytes, adding or replacing the `decoded` column.

    The id-to-bytes lookup table is only as large as the vocabulary, so it is broadcast, which
    preserves token order. The result is null if `ids` is null or contains an unknown id.
    """
    use_small_batches(encoded.sparkSession)
    ids = list(vocabulary.ranks.values())
    tokens = list(vocabulary.ranks)
    token_table = pa.record_batch({"id": pa.array(ids, pa.int32()), "bytes": tokens})
    broadcast_table = encoded.sparkSession.sparkContext.broadcast(token_table)

    @arrow_udf("BINARY")
    def decode_ids(rows: pa.Array) -> pa.Array:
        chunks = (
            rows.slice(offset, _DECODE_BATCH_SIZE)
            for offset in range(0, len(rows), _DECODE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [_join_token_bytes(chunk, broadcast_table.value) for chunk in chunks]
        )

    return encoded.withColumn("decoded", decode_ids(col("ids").cast("ARRAY<INT>")))


def with_digests(decoded: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `ids` for decoded documents.

    Token ids are hashed as little-endian 32-bit integers, matching the training shard format.
    """

    @arrow_udf("STRING")
    def ids_sha256(rows: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in rows)
        return pa.array([hashlib.sha256(ids).hexdigest() for ids in packed])

    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _encode_frequent_words(
    docs: DataFrame, words: Column, encode_words: Callable, config: WordShuffleConfig
) -> list[pa.ChunkedArray]:
    """Return frequent words and their token ids. Words the sample misses are treated as rare."""
    sampled_docs = docs.sample(
        min(1.0, config.probe_documents / max(docs.count(), 1)), seed=0
    )
    return (
        sampled_docs.select(explode(words).alias("word"))
        .where(octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
        .groupBy("word")
        .count()
        .where("count > 1")
        .orderBy(desc("count"))
        .limit(config.frequent_words)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(encode_words, "word STRING, count BIGINT, ids BINARY")
        .toArrow()
        .sort_by([("count", "descending")])
        .select(["word", "ids"])
        .columns
    )


def _encode_rare_words(blocks: DataFrame, encode_words: Callable) -> DataFrame:
    """Return `rare_ids` per block: each rare word's token ids, prefixed and sorted by position."""
    position_prefix = unhex(lpad(F.hex("position"), 2 * _POSITION_BYTES, "0"))
    return (
        blocks.select("block", posexplode("rare_words").alias("position", "word"))
        # An explicit partition count stops AQE from coalescing small but expensive partitions.
        .repartition(get_shuffle_partitions(blocks), "word")
        .sortWithinPartitions("word")
        .mapInArrow(encode_words, "block BIGINT, position INT, word STRING, ids BINARY")
        .groupBy("block")
        .agg(sort_array(collect_list(concat(position_prefix, "ids"))).alias("rare_ids"))
    )


def _encode_distinct_words(
    ranks: Broadcast, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append packed token `ids`, encoding each distinct `word` once if its rows are adjacent."""

    @lru_cache(maxsize=1)  # Avoid re-encoding a word whose rows span a batch boundary.
    def encode_and_pack(word: str) -> bytes:
        return np.array(encode_word(ranks.value, word.encode()), id_type).tobytes()

    for batch in batches:
        words = batch["word"].dictionary_encode()
        ids = pa.array(map(encode_and_pack, words.dictionary.to_pylist()), pa.binary())
        yield batch.append_column("ids", ids.take(words.indices))


def _pack_blocks(
    frequent_words: Broadcast, block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack documents into dictionary-encoded blocks, indexing frequent words before rare ones."""
    for batch in batches:
        n_words = batch["words"].value_lengths()
        words = batch["words"].flatten()
        frequent_indices = pc.index_in(words, frequent_words.value)
        offsets = _lengths_to_offsets(n_words)
        boundaries = np.flatnonzero(np.diff(offsets[:-1] // block_words)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            span = slice(offsets[start], offsets[end])
            is_rare = frequent_indices[span].is_null()
            rare_words = words[span].filter(is_rare).dictionary_encode()
            rare_indices = pc.add(
                rare_words.indices, pa.scalar(len(frequent_words.value), pa.int32())
            )
            word_indices = pc.replace_with_mask(
                frequent_indices[span], is_rare, rare_indices
            ).to_numpy()
            yield pa.record_batch(
                {
                    "doc_ids": _to_single_list_array(batch["doc_id"][start:end]),
                    "n_words": _to_single_list_array(n_words[start:end]),
                    "numbers": [_to_byte_planes(word_indices)],
                    "rare_words": _to_single_list_array(rare_words.dictionary),
                }
            )


def _reassemble_documents(
    frequent_ids: Broadcast, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each block's word indices to token ids and split the result into documents."""
    for batch in batches:
        columns = batch.select(["doc_ids", "n_words", "numbers", "rare_ids"]).columns
        for doc_ids, n_words, word_indices, rare_ids in zip(*columns):
            ids_by_index = frequent_ids.value
            if rare_ids.is_valid:
                rare_token_ids = pc.binary_replace_slice(
                    rare_ids.values, 0, _POSITION_BYTES, b""
                )
                ids_by_index = pa.concat_arrays([ids_by_index, rare_token_ids])
            ids_by_position = ids_by_index.take(
                _from_byte_planes(word_indices.as_buffer())
            )
            ids_by_document = pa.ListArray.from_arrays(
                _lengths_to_offsets(n_words.values), ids_by_position
            )
            packed = pc.binary_join(ids_by_document, b"").to_pylist()
            ids = [np.frombuffer(buffer, id_type).astype(np.int32) for buffer in packed]
            yield pa.record_batch({"doc_id": doc_ids.values, "ids": ids})


def _join_token_bytes(rows: pa.ListArray, token_table: pa.RecordBatch) -> pa.Array:
    tokens = token_table["bytes"].take(pc.index_in(rows.flatten(), token_table["id"]))
    offsets = _lengths_to_offsets(rows.value_lengths().fill_null(0))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=rows.is_null()), b""
    )


def _lengths_to_offsets(lengths: pa.Array) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths.to_numpy())])


def _to_single_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split int32 values into byte planes, least significant first, to improve compression."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: pa.Buffer) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes(), "<i4"
    )

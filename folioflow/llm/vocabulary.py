"""A byte-level BPE vocabulary and word encoder."""

import base64
import heapq
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from pyspark.sql import SparkSession

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_JAVA_17_UNICODE = "13.0"


@dataclass(frozen=True)
class Vocabulary:
    """Maps token bytes to token ids. An id is also the merge rank: lower ranks are merged first."""

    ranks: dict[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def load(
        cls, path: str | Path | None = None, split_pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a `.tiktoken` rank file, defaulting to the 50k vocabulary in `$TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    def java_pattern(self, spark: SparkSession) -> str:
        """Return the split pattern for Spark, adding newer letters and digits its JVM may lack."""
        pattern = f"(?U){self.split_pattern}"
        for category in (r"\p{L}", r"\p{N}"):
            added_ranges = _get_ranges_added_since_java_17(spark, category)
            pattern = pattern.replace(
                category, rf"[{category}[\p{{Cn}}&&[{added_ranges}]]]"
            )
        return pattern


def _get_ranges_added_since_java_17(spark: SparkSession, category: str) -> str:
    """Return the ranges added to a Unicode category since Java 17, using Spark's bundled ICU."""
    added = spark._jvm.com.ibm.icu.text.UnicodeSet(
        rf"[{category}-\p{{Age={_JAVA_17_UNICODE}}}]"
    )
    indices = range(added.getRangeCount())
    return "".join(
        f"{chr(added.getRangeStart(i))}-{chr(added.getRangeEnd(i))}" for i in indices
    )


def encode_word(ranks: dict[bytes, int], word: bytes) -> list[int]:
    """Encode a word as token ids by applying BPE merges, lowest rank first and leftmost on ties.

    Candidate merges are kept in a heap, so encoding is O(n log n) even for megabyte-sized words.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    token_end = list(
        range(1, size + 1)
    )  # Indexed by start offset; 0 once merged leftwards
    prev_start = list(range(-1, size))
    merges = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, middle, end = heapq.heappop(merges)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_start[start], start, end))
        if end < size and (rank := get_rank(word[start : token_end[end]])) is not None:
            heapq.heappush(merges, (rank, start, end, token_end[end]))
    return [ranks[word[start:end]] for start, end in enumerate(token_end) if end]

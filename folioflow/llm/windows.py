"""Sliding windows (n-grams) over arrays of words, using built-in Spark SQL functions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    explode_outer,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

_SEGMENT_WORDS = 256


@dataclass(frozen=True)
class SlidingWindows:
    """Generates all windows of consecutive words for each length in `sizes`."""

    sizes: Sequence[int]

    @classmethod
    def covering(cls, patterns: DataFrame, size: int) -> Self:
        """Create windows of length `size`, and of each shorter `words` length in `patterns`."""
        lengths = patterns.select(F.size("words").alias("size"))
        shorter_lengths = lengths.where(col("size").between(1, size - 1)).distinct()
        return cls([*sorted(row.size for row in shorter_lengths.collect()), size])

    def over(self, df: DataFrame, *array_cols: str) -> DataFrame:
        """Explode equal-length arrays into one row per window, with its 0-based `start` and `size`.

        Access a window with `hash` and `content`. Every input row is preserved: `start` is null if
        the window does not fit. Arrays are first split into overlapping segments, so output rows
        stay small regardless of text length.
        """
        other_cols = [name for name in df.columns if name not in array_cols]
        segment_length = _SEGMENT_WORDS + max(self.sizes) - 1
        length = F.size(array_cols[0])
        segment_starts = sequence(
            lit(0), greatest(length - 1, lit(0)), lit(_SEGMENT_WORDS)
        )

        def build_segment(start: Column) -> Column:
            slices = (
                F.slice(name, start + 1, segment_length).alias(name)
                for name in array_cols
            )
            return struct(start.alias("_first"), *slices)

        max_offset = least(length - col("size"), lit(_SEGMENT_WORDS - 1))
        return (
            df.select(*other_cols, inline(transform(segment_starts, build_segment)))
            .withColumn("size", explode(lit(list(self.sizes))))
            .withColumn(
                "_offset",
                explode_outer(when(max_offset >= 0, sequence(lit(0), max_offset))),
            )
            .withColumn("start", col("_first") + col("_offset"))
        )

    def hash(self, array_col: str) -> Column:
        """Return the 64-bit hash of the current window in `array_col`, without copying it."""
        words = [get(array_col, col("_offset") + i) for i in range(max(self.sizes))]
        min_size = min(self.sizes)
        # xxhash64 skips nulls, so positions beyond the window do not affect the hash.
        optional_words = (
            when(col("size") > i, words[i]) for i in range(min_size, len(words))
        )
        return xxhash64(*words[:min_size], *optional_words)

    def content(self, array_col: str) -> Column:
        """Return the slice of `array_col` for the current window."""
        return F.slice(array_col, col("_offset") + 1, col("size"))

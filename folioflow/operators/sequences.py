"""Skew-tolerant scans and state machines over ordered groups of rows.

A window processes each group in one task, which is the cheapest plan until one file or account
holds a large share of the data. `Sequences` gives the same results with or without skew: small
groups use a plain window, and large ones are split into blocks that are scanned in parallel and
then merged with one-row summaries of the other blocks.

    files = Sequences.numbered(lines, "file_id", "line_no", block_size=10_000)
    files.scan(lines, position=cumulative.count(), next_line=after.nearest("line"))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    flatten,
    floor,
    greatest,
    inline,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    zip_with,
)

from folioflow.functions import ColumnOrName
from folioflow.functions.values import as_column, bind
from folioflow.sources.workspace import materialize

_BLOCK = "_block"
_RANGE = "_range"
_MAX_LISTED_KEYS = 1_000
_SCAN_CHUNK_SIZE = 128

Step = Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


@dataclass(frozen=True)
class Scan:
    """A window aggregate and the function that merges its partial results for adjacent spans."""

    span: WindowFrame
    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def summary(self, order_cols: Sequence[str]) -> Column:
        """Aggregate a whole block without relying on input row order."""
        if self.aggregate is not _last_non_null:
            return self.aggregate(self.value)
        agg_func = min_by if self.span.backwards else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_cols)))


@dataclass(frozen=True)
class WindowFrame:
    """A window frame from one end of a sequence to `reach` rows past the current row.

    All aggregates ignore nulls and return null for an empty frame.
    """

    reach: int
    backwards: bool = False

    def sum(self, value: ColumnOrName) -> Scan:
        """Sum the values in the frame."""
        return Scan(self, as_column(value), F.sum, _null_safe_add)

    def count(self, condition: ColumnOrName | None = None) -> Scan:
        """Count the rows in the frame, or only those matching `condition` if given."""
        if condition is None:
            return self.sum(lit(1))
        return self.sum(when(as_column(condition), 1).otherwise(0))

    def max(self, value: ColumnOrName) -> Scan:
        """Find the maximum value in the frame."""
        return Scan(self, as_column(value), F.max, greatest)

    def nearest(self, value: ColumnOrName) -> Scan:
        """Find the non-null value nearest the current row, or the last for an unbounded frame."""
        return Scan(self, as_column(value), _last_non_null, coalesce)

    def window(self, keys: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
        """Build the window spec. It always starts at the first row, so it runs in linear time."""
        sort_cols = (
            [desc(name) for name in order_cols] if self.backwards else order_cols
        )
        window_spec = Window.partitionBy(*keys).orderBy(*sort_cols)
        return window_spec.rowsBetween(Window.unboundedPreceding, self.reach)


cumulative = WindowFrame(Window.currentRow)
before = WindowFrame(-1)
after = WindowFrame(-1, backwards=True)
overall = WindowFrame(Window.unboundedFollowing)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by the non-null columns `keys` and ordered by the columns `order`.

    `block` assigns rows to blocks small enough for one task, and must be non-decreasing in sort
    order. If omitted, sequences are not split. `long` is a predicate on the keys that restricts
    which sequences are split.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: Column | None = None
    long: Column | None = None

    @classmethod
    def numbered(
        cls, df: DataFrame, key: str, order_col: str, block_size: int
    ) -> Sequences:
        """Create sequences ordered by an integer that is unique per key, such as a line number.

        Only sequences with a value outside the first block can be oversized, so only those are
        split. Parquet statistics usually identify them without reading any rows.
        """
        overflow_df = df.where(~col(order_col).between(0, block_size - 1))
        return cls([key], [order_col])._cutting(
            overflow_df, floor(col(order_col) / block_size)
        )

    def fitted_to(self, df: DataFrame, max_rows: int) -> tuple[Sequences, DataFrame]:
        """Range-partition sequences longer than `max_rows` and return the updated spec and rows.

        If any are split, the rows gain a range column that must be preserved for every scan.
        """
        oversized = df.groupBy(*self.keys).count().where(col("count") > max_rows)
        fitted = self._cutting(oversized, col(_RANGE))
        return fitted, fitted._by_length(df, Sequences._with_stored_ranges)

    def within(self, *keys: str) -> Sequences:
        """Return a copy with additional grouping keys."""
        return replace(self, keys=[*self.keys, *keys])

    def then_by(self, *order_cols: str) -> Sequences:
        """Return a copy with additional sort columns to break ties."""
        return replace(self, order=[*self.order, *order_cols])

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one new column for each scan."""
        return self._by_length(df, partial(Sequences._scan, scans=scans))

    def scan_ranges(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Run `scan` over similarly sized range partitions when there is no natural block key."""
        ranged = replace(self, block=col(_RANGE), long=None)
        return ranged.scan(self._in_ranges(df), **scans).drop(_RANGE)

    def run_machine(self, df: DataFrame, step: Step, states: int) -> DataFrame:
        """Run a finite state machine and add `state`, its state before processing each row.

        The initial state is 0, and `step(state, row)` returns the next, which must be less than
        `states`. This supports rules that depend on the *results* for earlier rows, which window
        functions cannot express.
        """
        return self._by_length(
            df, partial(Sequences._run_machine, step=step, states=states)
        )

    def _cutting(self, oversized: DataFrame, block: Column) -> Sequences:
        """Mark sequences for splitting if their first key is in `oversized`.

        Marks all sequences if there are more than `_MAX_LISTED_KEYS` such keys.
        """
        if oversized.isEmpty():
            return self
        key = col(self.keys[0])
        hot_keys = [
            row[0]
            for row in oversized.select(key).distinct().take(_MAX_LISTED_KEYS + 1)
        ]
        is_long = key.isin(hot_keys) if len(hot_keys) <= _MAX_LISTED_KEYS else None
        return replace(self, block=block, long=is_long)

    def _by_length(
        self, df: DataFrame, func: Callable[[Sequences, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `func` in blocks to long sequences, and without splitting to the rest."""
        if self.long is None:
            return func(self, df)
        short_df = func(replace(self, block=None), df.where(~self.long))
        return short_df.unionByName(
            func(self, df.where(self.long)), allowMissingColumns=True
        )

    def _with_stored_ranges(self, df: DataFrame) -> DataFrame:
        return df if self.block is None else materialize(self._in_ranges(df))

    def _scan(self, df: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        if self.block is None:
            return df.withColumns(
                {name: self._local(scan, self.keys) for name, scan in scans.items()}
            )
        block_keys = [*self.keys, _BLOCK]
        rows = materialize(df.withColumn(_BLOCK, self.block))
        summaries = rows.groupBy(*block_keys).agg(
            *(scan.summary(self.order).alias(name) for name, scan in scans.items())
        )
        carry_in = summaries.withColumns(
            {name: self._from_other_blocks(scan, name) for name, scan in scans.items()}
        )
        merged_cols = {
            name: scan.merge(self._local(scan, block_keys), col(name))
            for name, scan in scans.items()
            if scan.span != overall
        }
        return (
            rows.join(carry_in, block_keys)
            .withColumns(merged_cols)
            .select(*df.columns, *scans)
        )

    def _run_machine(self, df: DataFrame, step: Step, states: int) -> DataFrame:
        value_cols = [
            name for name in df.columns if name not in (*self.keys, *self.order)
        ]
        rows = sort_array(collect_list(struct(*self.order, *value_cols))).alias("rows")
        if self.block is None:
            blocks = df.groupBy(*self.keys).agg(rows, lit(0).alias("entry"))
        else:
            blocks = materialize(
                df.groupBy(*self.keys, self.block.alias(_BLOCK)).agg(rows)
            )
            entry_states = self._entry_states(blocks, step, states)
            blocks = blocks.join(entry_states, [*self.keys, _BLOCK], "left").fillna(
                {"entry": 0}
            )
        steps = blocks.select(
            *self.keys, inline(_scan_array(col("rows"), col("entry"), step))
        )
        return steps.select(*self.keys, "item.*", "state")

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return partitioned.withColumn(_RANGE, spark_partition_id())

    def _local(self, scan: Scan, keys: Sequence[str]) -> Column:
        return scan.aggregate(scan.value).over(scan.span.window(keys, self.order))

    def _from_other_blocks(self, scan: Scan, summary_col: str) -> Column:
        frame = scan.span if scan.span == overall else replace(scan.span, reach=-1)
        return scan.aggregate(col(summary_col)).over(frame.window(self.keys, [_BLOCK]))

    def _entry_states(self, blocks: DataFrame, step: Step, states: int) -> DataFrame:
        """Compute the entry state of every block except the first in each sequence.

        Each block with a successor is evaluated from every possible state, and the resulting
        transitions are composed in order.
        """
        block_keys = [*self.keys, _BLOCK]
        successor = lead(_BLOCK).over(Window.partitionBy(*self.keys).orderBy(_BLOCK))
        successors = blocks.select(*block_keys, successor.alias("successor")).dropna()
        exit_states = transform(
            sequence(lit(0), lit(states - 1)),
            lambda entry: F.aggregate("rows", entry, step),
        )
        transitions = (
            blocks.join(successors, block_keys)
            .select(
                *self.keys,
                struct("successor", exit_states.alias("exits")).alias("link"),
            )
            .groupBy(*self.keys)
            .agg(sort_array(collect_list("link")).alias("links"))
        )
        block_states = _scan_array(
            col("links"), lit(0), lambda state, x: x["exits"][state]
        )
        return transitions.select(*self.keys, inline(block_states)).selectExpr(
            *self.keys, f"item.successor AS {_BLOCK}", "item.exits[state] AS entry"
        )


def _scan_array(items: Column, initial: Column, step: Step) -> Column:
    """Pair each array element with the fold state just before it (an exclusive scan).

    Appending to an array in a fold copies it. To avoid copying a long array for every element,
    states are computed first at the boundaries of small chunks and then within each chunk.
    """

    def advance(state: Column, item: Column) -> Column:
        return step(state, item).cast("int")

    def scan_chunks(chunks: Column) -> Column:
        seeds = _prefix_states(
            chunks, initial, lambda acc, chunk: F.aggregate(chunk, acc, advance)
        )
        return zip_with(
            chunks, seeds, lambda chunk, seed: _prefix_states(chunk, seed, advance)
        )

    chunk_starts = sequence(lit(1), size(items), lit(_SCAN_CHUNK_SIZE))
    chunks = transform(
        chunk_starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
    )
    return arrays_zip(
        items.alias("item"), flatten(bind(chunks, scan_chunks)).alias("state")
    )


def _prefix_states(items: Column, initial: Column, step: Step) -> Column:
    states = F.aggregate(
        items,
        array(initial),
        lambda acc, item: concat(acc, array(step(element_at(acc, -1), item))),
    )
    return F.slice(states, 1, size(items))

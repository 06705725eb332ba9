"""Hamming distance self-join of 64-bit fingerprints, by traversing pairs of binary trie nodes.

The traversal descends two nodes together, accumulating the Hamming distance between their prefixes,
and prunes the pair as soon as that distance exceeds the error budget.

The budget grows with depth. Split a fingerprint into a ring of `max_distance + 1` blocks: any two
fingerprints within the distance have a starting block such that they differ in no bits of the first
block, at most one bit of the first two, and so on (Qin and Xiao, "Pigeonring", 2018). With one trie
per rotation no match is missed, and traversal can start from keys that share their first block.

Node pairs with too many leaves for one task are expanded with Spark joins. The remaining pairs are
traversed to the leaves within a task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
)

from folioflow.sources.workspace import materialize

BITS = 64
_BITS_PER_LEVEL = 4
_PAIR_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class TrieJoinConfig:
    """Matches fingerprints within `max_distance` bits. `max_leaves` only affects the query plan."""

    max_distance: int = 3
    max_leaves: int = 200_000

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS or self.max_leaves < 2:
            raise ValueError("max_distance must be 0 to 63, and max_leaves at least 2.")

    @property
    def block_bits(self) -> int:
        """The block size in bits, which is also the prefix length that must match exactly."""
        return BITS // (self.max_distance + 1)

    def budget(self, depth: int) -> int:
        """Return the maximum Hamming distance allowed between two prefixes of length `depth`."""
        return min(self.max_distance, max(depth - 1, 0) // self.block_bits)

    def spanning_links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) with the same connected components as the full match graph.

        Expects distinct `fingerprint` values. Each task unions matches as it finds them and emits
        at most one edge per leaf, so a dense near-duplicate cluster never expands into all pairs.
        """
        rotations = [block * self.block_bits for block in range(self.max_distance + 1)]
        leaves = fingerprints.select(
            "fingerprint", explode(lit(rotations)).alias("turn")
        ).select("turn", _rotate_left("fingerprint", "turn").alias("key"))
        pairs = (
            reduce(DataFrame.unionByName, self._leaves_of_small_pairs(leaves))
            .groupBy("turn", "depth", "left", "right")
            .agg(sort_array(collect_list("key")).alias("keys"))
            .where("size(keys) > 1")
            .selectExpr("turn", "left = right AS with_itself", "keys")
        )
        budgets = np.array([self.budget(depth) for depth in range(BITS + 1)])
        edges = pairs.mapInArrow(
            partial(_cluster_node_pairs, budgets), "turn INT, a BIGINT, b BIGINT"
        )
        return edges.select(
            *(_rotate_left(name, f"({BITS} - turn)").alias(name) for name in "ab")
        )

    def _leaves_of_small_pairs(self, leaves: DataFrame) -> Iterator[DataFrame]:
        """Yield, for each depth, the leaves of the node pairs with at most `max_leaves` leaves."""
        depth = self.block_bits
        oversized_nodes = materialize(
            _count_leaves_per_node(leaves, depth).where(col("size") > self.max_leaves)
        )
        node_leaves = _with_ancestor_node(leaves, depth)
        yield node_leaves.join(
            oversized_nodes, ["turn", "node"], "left_anti"
        ).selectExpr("turn", "depth", "node AS left", "node AS right", "key")
        if oversized_nodes.isEmpty():
            return
        leaves = materialize(
            node_leaves.join(oversized_nodes, ["turn", "node"], "left_semi")
        )
        oversized_pairs = oversized_nodes.selectExpr(
            "turn", "node AS left", "node AS right", "0 AS errors"
        )
        while not oversized_pairs.isEmpty():
            step = min(_BITS_PER_LEVEL, BITS - depth)
            depth += step
            pairs = materialize(
                self._descend(
                    oversized_pairs, _count_leaves_per_node(leaves, depth), depth, step
                )
            )
            fits_in_task = col("size") <= self.max_leaves
            pair_nodes = pairs.where(fits_in_task).withColumn(
                "node", explode(array_distinct(array("left", "right")))
            )
            yield _with_ancestor_node(leaves, depth).join(
                pair_nodes, ["turn", "node"]
            ).select("turn", "depth", "left", "right", "key")
            oversized_pairs = pairs.where(~fits_in_task).drop("size")

    def _descend(
        self, pairs: DataFrame, children: DataFrame, depth: int, step: int
    ) -> DataFrame:
        """Expand `pairs` by `step` bits, keeping the child pairs within the error budget."""
        for side in ("left", "right"):
            side_children = children.select(
                "turn",
                shiftrightunsigned("node", step).alias(side),
                col("node").alias(f"{side}_child"),
                col("size").alias(f"{side}_size"),
            )
            pairs = pairs.join(side_children, ["turn", side])
        return (
            pairs.where("left != right OR left_child <= right_child")
            .selectExpr(
                "turn",
                "left_child AS left",
                "right_child AS right",
                f"errors + bit_count((left_child ^ right_child) & {2**step - 1}) AS errors",
                "if(left_child = right_child, left_size, left_size + right_size) AS size",
            )
            .where(f"errors <= {self.budget(depth)} AND size > 1")
        )


def _rotate_left(value: str, bits: str) -> Column:
    return expr(
        f"shiftleft({value}, {bits}) | shiftrightunsigned({value}, {BITS} - {bits})"
    )


def _with_ancestor_node(leaves: DataFrame, depth: int) -> DataFrame:
    """Add `depth` and each leaf's ancestor `node` at that depth."""
    node = shiftrightunsigned("key", BITS - depth)
    return leaves.withColumns({"depth": lit(depth), "node": node})


def _count_leaves_per_node(leaves: DataFrame, depth: int) -> DataFrame:
    return (
        _with_ancestor_node(leaves, depth)
        .groupBy("turn", "node")
        .agg(count("*").alias("size"))
    )


def _cluster_node_pairs(
    budgets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Traverse a batch's node pairs together and link each matched leaf to its cluster's root."""
    for batch in batches:
        keys = batch["keys"].flatten().to_numpy()
        sizes = batch["keys"].value_lengths().to_numpy()
        is_self_pair = batch["with_itself"].to_numpy(zero_copy_only=False)
        parent = np.arange(len(keys))
        for left, right in _iter_matching_leaf_pairs(
            _build_tries(keys.view(np.uint64), sizes, is_self_pair), budgets
        ):
            _union_sets(parent, left, right)
        non_roots = np.flatnonzero(parent != np.arange(len(keys)))
        rotations = np.repeat(batch["turn"].to_numpy(), sizes)
        yield pa.record_batch(
            {
                "turn": rotations[non_roots],
                "a": keys[non_roots],
                "b": keys[_find_roots(parent, non_roots)],
            }
        )


class _Tries(NamedTuple):
    """Path-compressed tries, stored as parallel arrays indexed by node."""

    first_leaf: np.ndarray
    key: np.ndarray  # Key of the first leaf
    open_bits: np.ndarray  # Mask of the bits after the node's prefix; zero for a leaf
    child: np.ndarray  # Index of the 0-child; the 1-child is at the next index
    start: np.ndarray  # Whether a traversal starts at the node's two children


def _build_tries(
    keys: np.ndarray, sizes: np.ndarray, is_self_pair: np.ndarray
) -> _Tries:
    """Build one trie per run of sorted keys, level by level.

    The keys of two different nodes diverge at their trie's root, so traversal starts only there.
    For a node paired with itself, a traversal starts at every internal node.
    """
    last = np.cumsum(sizes) - 1
    first = last - sizes + 1
    levels, node_count = [], 0
    while len(first):
        node_count += len(first)
        is_internal = first < last
        suffix_mask = keys[first] ^ keys[last]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        child = node_count + 2 * (np.cumsum(is_internal) - 1)
        is_start = is_internal & is_self_pair if levels else is_internal
        levels.append((first, keys[first], suffix_mask, child, is_start))
        first = first[is_internal]
        last = last[is_internal]
        split_points = _find_split_points(keys, first, last)
        first = np.column_stack([first, split_points]).ravel()
        last = np.column_stack([split_points - 1, last]).ravel()
        is_self_pair = np.repeat(is_self_pair[is_internal], 2)
    return _Tries(*map(np.concatenate, zip(*levels)))


def _find_split_points(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Binary search each range for the first key with the range's highest differing bit set."""
    while (high - low > 1).any():
        middle = (low + high) // 2
        is_set = keys[middle] ^ keys[low] > keys[middle] ^ keys[high]
        low = np.where(is_set, low, middle)
        high = np.where(is_set, middle, high)
    return high


def _iter_matching_leaf_pairs(
    tries: _Tries, budgets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf pairs within the error budget. Depth-first traversal keeps memory bounded."""
    start_nodes = tries.child[tries.start]
    stack = [(start_nodes, start_nodes + 1)]
    while stack:
        left, right = stack.pop()
        if len(left) > _PAIR_BATCH_SIZE:
            stack.extend(zip(np.array_split(left, 2), np.array_split(right, 2)))
            continue
        suffix_mask = tries.open_bits[left] | tries.open_bits[right]
        distances = np.bitwise_count(
            (tries.key[left] ^ tries.key[right]) & ~suffix_mask
        )
        within_budget = distances <= budgets[np.bitwise_count(~suffix_mask)]
        is_match = within_budget & (suffix_mask == 0)
        yield tries.first_leaf[left[is_match]], tries.first_leaf[right[is_match]]
        left = left[within_budget & ~is_match]
        right = right[within_budget & ~is_match]
        if len(left):
            shallower = np.where(
                tries.open_bits[left] >= tries.open_bits[right], left, right
            )
            children = np.concatenate(
                [tries.child[shallower], tries.child[shallower] + 1]
            )
            stack.append((children, np.tile(left + right - shallower, 2)))


def _find_roots(parent: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return the union-find root of each leaf, applying path halving in place."""
    while (parent[leaves] != leaves).any():
        parent[leaves] = parent[parent[leaves]]
        leaves = parent[leaves]
    return leaves


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))

"""NumPy routines that tasks run on Arrow batches of feature arrays.

A model has thousands of splits. As a column expression they are slow to plan, compile and run,
while NumPy evaluates a split for a whole batch at once. The module travels inside the task, so
executors need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPLIT_CACHE_SIZE = 1024


class TreeArrays(NamedTuple):
    """A symmetric tree whose splits refer to positions in the feature array."""

    round_no: int
    positions: np.ndarray
    borders: np.ndarray
    values: np.ndarray
    weights: np.ndarray


def to_columns(arrays: pa.Array, width: int) -> np.ndarray:
    """Arrays of equal length as a matrix with one contiguous row per array position."""
    return np.ascontiguousarray(
        arrays.flatten().to_numpy().reshape(len(arrays), width).T
    )


def to_arrays(columns: np.ndarray) -> pa.Array:
    """The inverse of ``to_columns``."""
    width, length = columns.shape
    offsets = np.arange(length + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, columns.T.ravel())


def compute_bin_indices(
    columns: np.ndarray, borders: Sequence[Sequence[float]]
) -> np.ndarray:
    """For each value, the number of its feature's borders that it exceeds."""
    numbers = np.zeros(columns.shape, np.int8)
    for own, values, own_borders in zip(numbers, columns, borders):
        for border in own_borders:
            own += (values > border).view(np.int8)
    return numbers


def iter_leaf_indices(
    columns: np.ndarray, trees: Sequence[TreeArrays]
) -> Iterator[np.ndarray]:
    """Per tree, the leaf that each customer reaches. Trees that share a split share its answers."""

    @lru_cache(_SPLIT_CACHE_SIZE)
    def answers(position: int, border: float) -> np.ndarray:
        return (columns[position] > border).view(np.uint8)

    for tree in trees:
        leaf = np.zeros(
            columns.shape[1], np.uint8 if len(tree.positions) <= 8 else np.uint16
        )
        for split in zip(tree.positions.tolist()[::-1], tree.borders.tolist()[::-1]):
            leaf += leaf
            leaf += answers(*split)
        yield leaf.astype(np.intp)


def log_odds(
    columns: np.ndarray, bias: float, trees: Sequence[TreeArrays]
) -> np.ndarray:
    """Each customer's log-odds of returning."""
    total = np.full(columns.shape[1], bias, dtype=float)
    for tree, leaf in zip(trees, iter_leaf_indices(columns, trees)):
        total += tree.values.take(leaf)
    return total


def iter_staged_losses(
    columns: np.ndarray,
    labels: np.ndarray,
    bias: float,
    trees: Sequence[TreeArrays],
    clip: float,
) -> Iterator[np.ndarray]:
    """Each customer's log loss after each boosting round."""
    total = np.full(columns.shape[1], bias, dtype=float)
    for _, round_trees in groupby(trees, key=lambda tree: tree.round_no):
        total += log_odds(columns, 0.0, list(round_trees))
        probability = np.clip(sigmoid(total), clip, 1 - clip)
        yield -np.log(np.where(labels == 1, probability, 1 - probability))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The probabilities that belong to log-odds."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def compute_feature_contributions(
    columns: np.ndarray,
    trees: Sequence[TreeArrays],
    tables: Sequence[dict[int, np.ndarray]],
) -> np.ndarray:
    """Each feature's contribution per customer, from each tree's table of feature and leaf."""
    total = np.zeros_like(columns)
    for table, leaf in zip(tables, iter_leaf_indices(columns, trees)):
        for position, by_leaf in table.items():
            total[position] += by_leaf.take(leaf)
    return total


def top_k_indices(
    values: np.ndarray, tie_order: np.ndarray, count: int, decimals: int
) -> np.ndarray:
    """Per customer, the positions of the ``count`` values that are largest in rounded size."""
    sizes = np.abs(values[tie_order].T, order="C").round(decimals)
    picks = np.empty((count, len(sizes)), dtype=np.int32)
    for place in range(count):
        best = sizes.argmax(axis=1)
        picks[place] = tie_order[best]
        sizes[np.arange(len(sizes)), best] = -1
    return picks

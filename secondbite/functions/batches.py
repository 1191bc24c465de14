"""Vectorized aggregations over many small groups in an Arrow batch.

Nulls are ignored, as in Spark's aggregates. The module is pickled by value, so executors need
NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted ascending by ``key`` so that no key is split across tables."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(keys.searchsorted(keys[-1]))
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def expand_array_column(rows: pa.Table, column: str, names: Sequence[str]) -> pa.Table:
    """Append one column per array position. Every array must have ``len(names)`` elements."""
    elements = rows[column].combine_chunks().flatten()
    for position, name in enumerate(names):
        values = elements.take(np.arange(position, len(elements), len(names)))
        rows = rows.append_column(name, values)
    return rows


class GroupedTable:
    """An Arrow table grouped by ``keys``. Each aggregation returns one result per group."""

    def __init__(self, rows: pa.Table, keys: Sequence[str]):
        codes = np.zeros(len(rows), np.int64)
        for key in keys:
            encoded = (
                rows[key].combine_chunks().dictionary_encode(null_encoding="encode")
            )
            codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        _, first_indices, self._numbers = np.unique(
            codes, return_index=True, return_inverse=True
        )
        self._rows, self._size = rows, len(first_indices)
        self.keys = {
            key: rows[key].take(first_indices).combine_chunks() for key in keys
        }

    def total(self, column: str) -> pa.Array:
        """Return the sum per group. As with all scalar aggregates, all-null groups yield null."""
        group_ids, values = self._known(column)
        sums = np.bincount(group_ids, values.to_numpy(), self._size)
        return pa.array(sums, pa.float64(), mask=self._sizes(group_ids) == 0)

    def extreme(self, column: str, reducer: np.ufunc) -> pa.Array:
        """Return the minimum or maximum per group, using ``np.minimum`` or ``np.maximum``."""
        group_ids, values = self._known(column)
        values = values.to_numpy()
        extrema = np.zeros(self._size, values.dtype)
        extrema[group_ids] = values
        reducer.at(extrema, group_ids, values)
        return pa.array(extrema, mask=self._sizes(group_ids) == 0)

    def median(self, column: str) -> pa.Array:
        """Return the median per group, averaging the two middle values for even counts."""
        group_ids, values = self._known(column)
        distinct, ranks = np.unique(values.to_numpy(), return_inverse=True)
        sorted_codes = np.sort(group_ids * len(distinct) + ranks)
        sizes = self._sizes(group_ids)
        nonzero_sizes = sizes[sizes > 0]
        middle_indices = (
            nonzero_sizes.cumsum()
            - nonzero_sizes
            + np.array([nonzero_sizes - 1, nonzero_sizes]) // 2
        )
        lower, upper = distinct[sorted_codes[middle_indices] % len(distinct)]
        medians = np.zeros(self._size)
        with np.errstate(invalid="ignore"):
            medians[sizes > 0] = lower * 0.5 + upper * 0.5
        return pa.array(medians, mask=sizes == 0)

    def top_share(self, column: str) -> pa.Array:
        """Return the relative frequency of each group's mode."""
        group_ids, values = self._known(column)
        codes = values.dictionary_encode().indices.to_numpy()
        pair_codes, counts = np.unique(
            group_ids * len(codes) + codes, return_counts=True
        )
        max_counts = np.zeros(self._size, counts.dtype)
        sizes = self._sizes(group_ids)
        np.maximum.at(max_counts, pair_codes // len(codes), counts)
        return pa.array(max_counts / np.maximum(sizes, 1), mask=sizes == 0)

    def occurrences(self, column: str, num_bins: int) -> np.ndarray:
        """Return one histogram row per group, counting each integer in ``[0, num_bins)``."""
        group_ids, values = self._known(column)
        values = values.to_numpy().astype(np.intp)
        flat_indices = (group_ids * num_bins + values)[
            (values >= 0) & (values < num_bins)
        ]
        return np.bincount(flat_indices, minlength=self._size * num_bins).reshape(
            self._size, num_bins
        )

    def shares(self, column: str, num_bins: int) -> np.ndarray:
        """Divide ``occurrences`` by each group's non-null count, including out-of-range values."""
        sizes = self._sizes(self._known(column)[0])
        return self.occurrences(column, num_bins) / np.maximum(sizes, 1)[:, None]

    def _known(self, column: str) -> tuple[np.ndarray, pa.Array]:
        values = self._rows[column].combine_chunks()
        return self._numbers[np.asarray(values.is_valid())], values.drop_null()

    def _sizes(self, group_ids: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, minlength=self._size)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())

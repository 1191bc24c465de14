"""NumPy views of Arrow batches, with which tasks handle many texts in one array operation.

A column of texts is one flat array and its *offsets*: text ``i`` is
``data[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_CACHE_BLOCK_SIZE = 1 << 14

# Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.
NON_WHITESPACE_MASK = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The odd constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextUnits(NamedTuple):
    """The bytes or words of some texts: their hashes, byte ranges, and each text's first unit."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which bound the memory of a task."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (slice(*run) for run in pairwise(find_run_offsets(starts // size)))


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds about ``size`` bytes of its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], size)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that split no key."""
    held, count = [], 0
    for batch in batches:
        last_group = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group and count + last_group >= rows:
            yield pa.Table.from_batches([*held, batch[:last_group]])
            held, count, batch = [], 0, batch[last_group:]
        held.append(batch)
        count += len(batch)
    if held:
        yield pa.Table.from_batches(held)


def flatten_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their offsets; a null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between neighbouring offsets, each as its raw bytes."""
    bounds = (offsets * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """The given stretches of ``data``, which may overlap, each as its raw bytes."""
    return to_binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists and their offsets; a null is an empty list."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``values`` between neighbouring offsets, each as a list."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, and then the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which no column changes."""
    opens = np.ones(len(columns[0]) + 1, bool)
    opens[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(opens)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the stretch that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the stretch that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple:
    """Unite spans of flat positions that overlap or touch in one row: (starts, ends, rows)."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    rows = rows[order]
    opens = np.ones(len(starts) + 1, bool)
    opens[1:-1] = (starts[1:] > reach[:-1]) | (rows[1:] != rows[:-1])
    return starts[opens[:-1]], reach[opens[1:]], rows[opens[:-1]]


def find_indices(
    values: np.ndarray | pa.Array, known: np.ndarray | pa.Array
) -> np.ndarray:
    """The first place of each value in ``known``, or -1."""
    return (
        pc.index_in(pa.array(values), pa.array(known)).fill_null(-1).to_numpy().copy()
    )


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.astype(np.uint64) + np.uint64(
        int(_GOLDEN_GAMMA) * (seed + 1) % 2**64
    )
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    return mixed ^ (mixed >> np.uint64(31))


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` values in a row; ``width`` is a power of two."""

    def hashed(stretch: np.ndarray) -> np.ndarray:
        hashes = stretch.astype(np.uint64) * _MIX_MULTIPLIER_1
        factor = int(_GOLDEN_GAMMA)
        covered = 1
        while covered < width:
            wider = hashes[:-covered] * np.uint64(factor)
            wider += hashes[covered:]
            hashes = wider
            factor = factor * factor % 2**64
            covered = 2 * covered
        return hashes

    return _apply_blockwise(hashed, values, width)


def rolling_reduce(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` values in a row."""

    def picked(stretch: np.ndarray) -> np.ndarray:
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            stretch = pick(stretch[:-step], stretch[step:])
            covered = covered + step
        return stretch

    return _apply_blockwise(picked, values, width)


def _apply_blockwise(
    per_window: Callable, values: np.ndarray, width: int
) -> np.ndarray:
    """Apply a function of several passes to overlapping stretches that fit in the CPU's cache."""
    starts = range(0, len(values) + 1, _CACHE_BLOCK_SIZE)
    return np.hstack(
        [per_window(values[at : at + _CACHE_BLOCK_SIZE + width - 1]) for at in starts]
    )


def pack_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start, as one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    at_every_byte = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return at_every_byte[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NON_WHITESPACE_MASK
) -> tuple:
    """Where the runs of bytes that ``in_word`` marks start and end, and each text's first run."""
    inside = np.concatenate([[False], in_word.take(data), [False]])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (border | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (border | ~inside[1:]))
    return starts, ends, np.searchsorted(starts, offsets)


def to_byte_units(data: np.ndarray, offsets: np.ndarray) -> TextUnits:
    """The texts as sequences of bytes."""
    bounds = np.arange(len(data) + 1, dtype=np.int32)
    return TextUnits(data, bounds[:-1], bounds[1:], offsets)


def to_word_units(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NON_WHITESPACE_MASK
) -> TextUnits:
    """The texts as sequences of words, hashed by their length and first and last eight bytes."""
    starts, ends, first_words = find_word_bounds(data, offsets, in_word)
    lengths = ends - starts
    head = pack_bytes(data, starts, lengths)
    tail = pack_bytes(data, np.maximum(starts, ends - 8), lengths)
    hashes = mix64(mix64(head) + tail * _GOLDEN_GAMMA + lengths.astype(np.uint64))
    return TextUnits(hashes, starts, ends, first_words)

"""Exact substring deduplication against earlier documents, using suffix arrays.

Candidate passages are partitioned so that identical substrings end up in the same group. Each group
gets a suffix array, in which suffixes that start with the same substring are adjacent. A group too
large for one array, such as a common phrase in many different contexts, is salted into slices with
one array each. The earliest occurrences of each substring are then merged across slices.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from secondbite.cluster import get_shuffle_partitions
from secondbite.llm import buffers
from secondbite.llm.passages import (
    SPAN_SCHEMA,
    WindowConfig,
    find_candidate_passages,
    remove_spans,
    split_duplicates,
)
from secondbite.llm.rows import ROW_KEY, select_keyed_texts, materialize_to_parquet
from secondbite.llm.suffix_array import build_suffix_array
from secondbite.operators.skew import lookup_join

# Small groups share a suffix array of about this size to avoid per-group setup overhead.
_SHARED_ARRAY_BYTES = 1 << 14


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, array_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches are found in the original input and never span
    document boundaries. The result has one row per input row: ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans (zero-based ``start``, exclusive ``end``) and the ``kept`` bytes, which are
    binary since a span can split a multibyte character. ``array_bytes`` is the approximate size
    limit of a suffix array and does not affect the result.

    A null text is treated as empty, and long texts are not truncated. Rows with the same ``doc_id``
    are not deduplicated against each other, so duplicate rows get the same result. A null
    ``doc_id`` sorts last. Other columns are ignored, and empty input gives an empty result.
    """
    window_config = WindowConfig(
        buffers.to_byte_units,
        unit_bytes=1,
        length=min_bytes,
        gram_share=2 / 3,
        within_text=False,
    )
    texts = select_keyed_texts(docs)
    passages, repeated_spans = find_candidate_passages(texts, window_config)
    # Search a passage only once per text, collecting the start offsets of all its occurrences.
    grouped = passages.groupBy(*ROW_KEY, "length", "group", "passage")
    passages = materialize_to_parquet(
        grouped.agg(collect_set("start").alias("starts")), "distinct-passages"
    )

    group_sizes = passages.groupBy("group").agg(F.sum("length").alias("bytes"))
    skewed_groups = materialize_to_parquet(
        group_sizes.filter(col("bytes") > array_bytes), "crowded-groups"
    )
    if skewed_groups.count():
        salt = pmod(xxhash64(*ROW_KEY, "passage"), ceil(col("bytes") / array_bytes))
        skewed_passages = lookup_join(passages, skewed_groups, "group")
        slices = skewed_passages.withColumn("group", xxhash64("group", salt)).drop(
            "bytes"
        )
        repeated_spans = repeated_spans.union(
            _find_repeats_across_slices(slices, min_bytes)
        )
        passages = lookup_join(passages, skewed_groups, "group", "left_anti")

    repeated_spans = repeated_spans.union(
        _find_repeated_spans(passages, min_bytes).drop("earliest")
    )
    return remove_spans(texts, repeated_spans, window_config).withColumnRenamed(
        "n_units", "n_bytes"
    )


def _find_repeated_spans(
    passages: DataFrame, min_bytes: int, with_earliest: bool = False
) -> DataFrame:
    """Find spans whose substrings also occur in a passage of the same group with a smaller id.

    ``with_earliest`` also returns the spans of all other substrings. Only those rows have their
    bytes in the ``earliest`` column.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in buffers.rebatch_by_key(batches, "group", rows=1):
            group_offsets = buffers.find_run_offsets(table["group"].to_numpy())
            byte_offsets = buffers.lengths_to_offsets(table["length"].to_numpy())[
                group_offsets[:-1]
            ]
            chunk_offsets = group_offsets[
                buffers.find_run_offsets(byte_offsets // _SHARED_ARRAY_BYTES)
            ]
            span_tables = [
                _search_suffix_array(table[start:end], min_bytes, with_earliest)
                for start, end in pairwise(chunk_offsets)
            ]
            yield from pa.concat_tables(span_tables).combine_chunks().to_batches()

    partitioned = passages.repartition(get_shuffle_partitions(passages), "group")
    return partitioned.sortWithinPartitions("group").mapInArrow(
        search_partition, f"{SPAN_SCHEMA}, earliest binary"
    )


def _search_suffix_array(
    passages: pa.Table, min_bytes: int, with_earliest: bool
) -> pa.Table:
    """Compute the ``_find_repeated_spans`` rows for passages that fit in one suffix array."""
    data, offsets = buffers.flatten_texts(passages["passage"])
    suffixes = build_suffix_array(data.tobytes())
    passage_indices = buffers.offsets_to_segment_ids(offsets)[suffixes]
    in_bounds = suffixes + min_bytes <= offsets[passage_indices + 1]
    suffixes, passage_indices = suffixes[in_bounds], passage_indices[in_bounds]

    substrings = np.ndarray(
        len(data) - min_bytes + 1, f"S{min_bytes}", data, strides=(1,)
    )
    run_offsets = buffers.find_run_offsets(substrings[suffixes])
    ids = passages["id"].to_numpy()[passage_indices]
    is_repeat = ids > np.repeat(
        np.minimum.reduceat(ids, run_offsets[:-1]), np.diff(run_offsets)
    )

    def build_spans(mask: np.ndarray, with_bytes: bool) -> pa.Table:
        starts = suffixes[mask]
        starts, ends, rows = buffers.merge_spans(
            starts, starts + 1, passage_indices[mask]
        )
        passage_starts, list_offsets = buffers.flatten_lists(
            passages["starts"].take(rows).combine_chunks()
        )
        span_indices = buffers.offsets_to_segment_ids(list_offsets)
        starts, ends, rows = (
            starts[span_indices],
            ends[span_indices] + min_bytes - 1,
            rows[span_indices],
        )
        nulls = pa.nulls(len(span_indices), pa.binary())
        return pa.table(
            {
                **{name: passages[name].take(rows) for name in ROW_KEY},
                "start": passage_starts.to_numpy()
                + (starts - offsets[rows]).astype(np.int32),
                "length": (ends - starts).astype(np.int32),
                "earliest": (
                    buffers.extract_byte_ranges(data, starts, ends)
                    if with_bytes
                    else nulls
                ),
            }
        )

    repeated_spans = build_spans(is_repeat, with_bytes=False)
    return (
        pa.concat_tables([repeated_spans, build_spans(~is_repeat, with_bytes=True)])
        if with_earliest
        else repeated_spans
    )


def _find_repeats_across_slices(slices: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeated spans within each slice, then compare earliest occurrences across slices."""
    spans = materialize_to_parquet(
        _find_repeated_spans(slices, min_bytes, with_earliest=True), "searched-slices"
    )
    earliest_spans = spans.filter("earliest IS NOT NULL").repartition(
        get_shuffle_partitions(spans), *ROW_KEY
    )
    offset = explode(sequence(lit(0), col("length") - min_bytes))
    substrings = earliest_spans.withColumn("skip", offset).select(
        *ROW_KEY,
        (col("start") + col("skip")).alias("start"),
        lit(min_bytes).alias("length"),
        substring("earliest", col("skip") + 1, min_bytes).alias("content"),
    )
    return (
        spans.filter("earliest IS NULL")
        .drop("earliest")
        .union(split_duplicates(substrings)[1])
    )

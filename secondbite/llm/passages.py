"""Candidate selection and span removal shared by both substring deduplication methods.

Most text is unique and does not need to be indexed in a suffix array or tree. A window's *anchor*
is the minimum hash of its short n-grams (Schleimer et al., "Winnowing", 2003). Identical windows
have the same anchor, so only windows with a recurring anchor can be duplicates. Runs of these
windows form *passages*. Anchor collisions only add false positives, which the search filters out.

Each passage has a ``group``, and identical windows always belong to passages in the same group. The
group identifies one text block containing the anchor, so a near-duplicate and its original are
compared as long passages. A frequent anchor gets its own group, which keeps the other groups small.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    lit,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)

from secondbite.cluster import get_shuffle_partitions
from secondbite.llm import buffers
from secondbite.llm.buffers import TextUnits
from secondbite.llm.rows import ROW_KEY, sparse_join, materialize_to_parquet
from secondbite.operators.skew import hot_key_sampling_params, lookup_join

SPAN_COLUMNS = [*ROW_KEY, "start", "length"]
SPAN_SCHEMA = "id long, text_hash long, start int, length int"

_ANCHORS_PER_BUCKET = 1_000_000
# An anchor with at least this many occurrences gets its own group.
_FREQUENT_ANCHOR_THRESHOLD = 16
# Maximum number of hot anchors to broadcast instead of counting.
_HOT_ANCHORS = 500_000
# A location (``places`` column) is a text hash with its low bits replaced by the block index.
_BLOCK_UNITS = 1 << 14
_BLOCK_MASK = 0xFFFF
# Longer runs of windows are split into passages that overlap by the window length minus one unit.
_PASSAGE_WINDOWS = 4096


class WindowConfig(NamedTuple):
    """Duplicate criteria: ``length`` consecutive units repeated across, or also within, texts."""

    units: Callable[[np.ndarray, np.ndarray], TextUnits]
    # A low estimate of the bytes per unit, used to choose the number of buckets.
    unit_bytes: int
    length: int
    # Maximum n-gram length as a fraction of the window. Longer n-grams produce fewer chance
    # matches, but more of them become anchors.
    gram_share: float
    within_text: bool

    @property
    def gram(self) -> int:
        """The n-gram length in units, always a power of two."""
        return 1 << int(math.log2(max(1, self.length * self.gram_share)))

    @property
    def grams(self) -> int:
        """The number of n-grams per window."""
        return self.length - self.gram + 1


def find_candidate_passages(
    texts: DataFrame, config: WindowConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate passages to search and the spans already known to be duplicates.

    ``texts`` comes from ``select_keyed_texts``. Known duplicates are whole texts or passages that
    also occur under a smaller id. Passages have the span columns, ``group`` and binary ``passage``.
    """
    if config.length < 1:
        raise ValueError("a window must hold at least one unit")
    text_digests = texts.select(
        *ROW_KEY,
        lit(0).alias("start"),
        octet_length("text").alias("length"),
        unhex(sha2("text", 256)).alias("content"),
    )
    text_digests = materialize_to_parquet(text_digests, "text-digests")
    duplicate_texts = materialize_to_parquet(
        split_duplicates(text_digests)[1], "copied-texts"
    )
    originals = sparse_join(texts.drop("doc_id"), duplicate_texts, ROW_KEY, "left_anti")

    hot_anchors = texts.sparkSession.sparkContext.broadcast(
        _detect_hot_anchors(texts, config)
    )
    num_buckets = _estimate_bucket_count(text_digests, config)
    recurring_anchors = materialize_to_parquet(
        _find_recurring_anchors(originals, config, hot_anchors, num_buckets), "anchors"
    )
    anchors_by_text = recurring_anchors.groupBy("holder").agg(
        flatten(collect_list("marks")).alias("marks")
    )
    keyed_originals = originals.withColumn(
        "holder", col("text_hash").bitwiseAND(~_BLOCK_MASK)
    )

    def extract_partition_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches_by_text_size(batches):
            yield _extract_passages(batch, config, hot_anchors.value, num_buckets)

    texts_with_anchors = sparse_join(
        keyed_originals, anchors_by_text, ["holder"], "left", recurring_anchors
    )
    passages = texts_with_anchors.mapInArrow(
        extract_partition_passages, f"{SPAN_SCHEMA}, group long, passage binary"
    )
    digest = substring(unhex(sha2("passage", 256)), 1, 16)
    candidates, duplicate_passages = split_duplicates(
        materialize_to_parquet(passages.withColumn("content", digest), "passages")
    )
    return candidates.drop("content"), duplicate_texts.union(duplicate_passages)


def split_duplicates(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with the smallest id per ``content``, and the spans of their duplicates."""
    first_ids = (
        spans.groupBy("content")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter("first_id < last_id")
    )
    joined = lookup_join(
        spans,
        materialize_to_parquet(first_ids.drop("last_id"), "first-copies"),
        "content",
        "left",
    )
    is_duplicate = col("id") > coalesce("first_id", "id")
    return joined.filter(~is_duplicate).drop("first_id"), joined.filter(
        is_duplicate
    ).select(*SPAN_COLUMNS)


def remove_spans(texts: DataFrame, spans: DataFrame, config: WindowConfig) -> DataFrame:
    """Remove spans from each text; return ``doc_id``, ``n_units``, merged spans and ``kept`` bytes."""
    spans = materialize_to_parquet(spans, "repeats")
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        collect_list(struct("start", "length")).alias("spans")
    )

    def remove_partition_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_batch_spans(batch, config)
            for batch in buffers.split_batches_by_text_size(batches)
        )

    schema = "doc_id long, n_units long, removed array<struct<start: long, end: long>>, kept binary"
    return sparse_join(texts, spans_by_row, ROW_KEY, "left", spans).mapInArrow(
        remove_partition_spans, schema
    )


def _compute_window_anchors(
    units: TextUnits, config: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash and window anchor at each unit (anchor 0 where no window fits)."""
    gram_hashes = buffers.rolling_hashes(units.hashes, config.gram)
    gram_hashes |= np.uint64(1)
    min_hashes = buffers.rolling_reduce(np.minimum, gram_hashes, config.grams)
    anchors = np.zeros(len(units.hashes), np.uint64)
    anchors[: len(min_hashes)] = min_hashes
    tail_lengths = np.minimum(np.diff(units.offsets), config.length - 1)
    anchors[buffers.concat_ranges(units.offsets[1:] - tail_lengths, tail_lengths)] = 0
    return gram_hashes, anchors


def _find_anchor_positions(
    gram_hashes: np.ndarray, anchors: np.ndarray, config: WindowConfig
) -> np.ndarray:
    """Return the positions of n-grams with the minimum hash in some window, including ties."""
    padded = np.concatenate([np.zeros(config.grams - 1, np.uint64), anchors])
    max_anchors = buffers.rolling_reduce(np.maximum, padded, config.grams)
    return np.flatnonzero(gram_hashes == max_anchors[: len(gram_hashes)])


def _find_anchor_occurrences(
    batch: pa.RecordBatch, config: WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return every anchor occurrence, rehashed for a uniform distribution, and its location."""
    units = config.units(*buffers.flatten_texts(batch["text"]))
    gram_hashes, anchors = _compute_window_anchors(units, config)
    positions = _find_anchor_positions(gram_hashes, anchors, config)
    rows = buffers.find_segment_ids(units.offsets, positions)
    block_ids = (positions - units.offsets[rows]) // _BLOCK_UNITS & _BLOCK_MASK
    locations = batch["text_hash"].to_numpy()[rows] & ~_BLOCK_MASK | block_ids
    return buffers.mix64(gram_hashes[positions]), locations


def _detect_hot_anchors(texts: DataFrame, config: WindowConfig) -> np.ndarray:
    """Sample the texts to find anchors that are too frequent to count in a single task.

    These anchors are assumed to recur, which avoids counting them without changing the result.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches_by_text_size(batches):
            yield pa.record_batch(
                {"anchor": _find_anchor_occurrences(batch, config)[0].view(np.int64)}
            )

    fraction, count_threshold = hot_key_sampling_params(texts.sparkSession)
    sampled_anchors = texts.sample(fraction, seed=0).mapInArrow(
        extract_anchors, "anchor long"
    )
    hot_anchors = (
        sampled_anchors.groupBy("anchor").count().filter(col("count") > count_threshold)
    )
    top_anchors = (
        hot_anchors.orderBy(desc("count"), "anchor").limit(_HOT_ANCHORS).toArrow()
    )
    return top_anchors["anchor"].to_numpy().view(np.uint64)


def _estimate_bucket_count(text_sizes: DataFrame, config: WindowConfig) -> int:
    """Return a multiple of the partition count large enough for each bucket to fit in task memory."""
    estimated_units = (
        text_sizes.agg(F.sum("length")).first()[0] or 1
    ) / config.unit_bytes
    estimated_anchors = 2 * estimated_units / (config.grams + 1)
    num_partitions = get_shuffle_partitions(text_sizes)
    return num_partitions * math.ceil(
        estimated_anchors / _ANCHORS_PER_BUCKET / num_partitions
    )


def _bucketize_anchors(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    """Encode anchors for counting, with the bucket id above the low 32 bits of the hash."""
    return (anchors % np.uint64(num_buckets << 32)).view(np.int64)


def _find_recurring_anchors(
    texts: DataFrame, config: WindowConfig, hot_anchors: Broadcast, num_buckets: int
) -> DataFrame:
    """Return recurring anchors and their groups (``marks``) by text hash prefix (``holder``).

    A text can have several output rows. Each batch of texts shuffles one packed row per bucket,
    because one row per anchor would take more space than the texts themselves.
    """

    def pack_anchors_by_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches_by_text_size(batches):
            anchors, locations = _find_anchor_occurrences(batch, config)
            # Periodic text repeats its anchor every period; two occurrences prove that it recurs.
            run_offsets = buffers.find_run_offsets(anchors, locations)
            keep_idx = buffers.concat_ranges(
                run_offsets[:-1], np.minimum(np.diff(run_offsets), 2)
            )
            keep_idx = keep_idx[
                buffers.find_indices(anchors[keep_idx], hot_anchors.value) < 0
            ]
            anchors = _bucketize_anchors(anchors[keep_idx], num_buckets)
            locations = locations[keep_idx]

            order = np.argsort(anchors >> 32, kind="stable")
            bucket_ids = (anchors[order] >> 32).astype(np.int32)
            bucket_offsets = buffers.find_run_offsets(bucket_ids)
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[bucket_offsets[:-1]],
                    "anchors": buffers.to_binary_array(
                        anchors[order].astype(np.uint32), bucket_offsets
                    ),
                    "places": buffers.to_binary_array(locations[order], bucket_offsets),
                }
            )

    def find_recurring_in_bucket(bucket: pa.Table) -> pa.Table:
        return _mark_recurring_anchors(bucket, config.within_text)

    return (
        texts.mapInArrow(
            pack_anchors_by_bucket, "bucket int, anchors binary, places binary"
        )
        .repartitionById(get_shuffle_partitions(texts), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            find_recurring_in_bucket,
            "holder long, marks array<struct<anchor: long, group: long>>",
        )
    )


def _mark_recurring_anchors(bucket: pa.Table, within_text: bool) -> pa.Table:
    anchors = buffers.flatten_texts(bucket["anchors"])[0].view(np.uint32)
    order = np.argsort(anchors)
    counts = np.diff(buffers.find_run_offsets(anchors[order]))
    order = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    anchors = anchors[order].astype(np.int64) | bucket["bucket"][0].as_py() << 32
    locations = buffers.flatten_texts(bucket["places"])[0].view(np.int64)[order]

    run_starts = buffers.lengths_to_offsets(counts)[:-1]
    min_locations = np.minimum.reduceat(locations, run_starts)
    max_locations = np.maximum.reduceat(locations, run_starts)
    groups = np.repeat(
        np.where(
            counts >= _FREQUENT_ANCHOR_THRESHOLD, anchors[run_starts], min_locations
        ),
        counts,
    )
    recurring_idx = np.flatnonzero(
        np.repeat(within_text | (min_locations != max_locations), counts)
    )

    recurring_idx = recurring_idx[np.argsort(locations[recurring_idx])]
    text_keys = locations[recurring_idx] & ~_BLOCK_MASK
    anchor_groups = pa.StructArray.from_arrays(
        [anchors[recurring_idx], groups[recurring_idx]], ["anchor", "group"]
    )
    text_offsets = buffers.find_run_offsets(text_keys)
    return pa.table(
        {
            "holder": text_keys[text_offsets[:-1]],
            "marks": buffers.to_list_array(anchor_groups, text_offsets),
        }
    )


def _extract_passages(
    batch: pa.RecordBatch,
    config: WindowConfig,
    hot_anchors: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Extract runs of consecutive windows whose anchors recur and belong to the same group."""
    data, offsets = buffers.flatten_texts(batch["text"])
    units = config.units(data, offsets)
    _, window_anchors = _compute_window_anchors(units, config)
    is_run_start = np.zeros(len(window_anchors) + 1, bool)
    is_run_start[buffers.find_run_offsets(window_anchors)] = is_run_start[
        units.offsets
    ] = True
    run_offsets = np.flatnonzero(is_run_start)
    anchors = buffers.mix64(window_anchors[run_offsets[:-1]])

    anchor_groups = batch["marks"].flatten()
    groups = _bucketize_anchors(anchors, num_buckets)
    match_idx = buffers.find_indices(groups, anchor_groups.field("anchor"))
    is_hot = buffers.find_indices(anchors, hot_anchors) >= 0
    is_matched = (match_idx >= 0) & ~is_hot
    groups[is_matched] = anchor_groups.field("group").to_numpy()[match_idx[is_matched]]
    is_recurring = (is_matched | is_hot) & (window_anchors[run_offsets[:-1]] != 0)

    rows = buffers.find_segment_ids(units.offsets, run_offsets[:-1])
    bounds = buffers.find_run_offsets(rows, groups, is_recurring)
    start_runs = bounds[:-1][is_recurring[bounds[:-1]]]
    end_runs = bounds[1:][is_recurring[bounds[:-1]]]
    passage_counts = -(
        (run_offsets[start_runs] - run_offsets[end_runs]) // _PASSAGE_WINDOWS
    )
    start_runs = np.repeat(start_runs, passage_counts)
    end_runs = np.repeat(end_runs, passage_counts)
    rows, starts = rows[start_runs], run_offsets[
        start_runs
    ] + _PASSAGE_WINDOWS * buffers.concat_ranges(0, passage_counts)
    ends = (
        np.minimum(starts + _PASSAGE_WINDOWS, run_offsets[end_runs]) + config.length - 1
    )
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in ROW_KEY},
            "start": (starts - units.offsets[rows]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "group": groups[start_runs],
            "passage": buffers.extract_byte_ranges(
                data, units.starts[starts], units.ends[ends - 1]
            ),
        }
    )


def _remove_batch_spans(batch: pa.RecordBatch, config: WindowConfig) -> pa.RecordBatch:
    data, offsets = buffers.flatten_texts(batch["text"])
    units = config.units(data, offsets)
    spans, span_offsets = buffers.flatten_lists(batch["spans"])
    rows = buffers.offsets_to_segment_ids(span_offsets)
    starts = units.offsets[rows] + spans.field("start").to_numpy()
    # A duplicate text's span length is in bytes, and the text may be shorter than a window.
    ends = np.minimum(
        starts + spans.field("length").to_numpy(), units.offsets[rows + 1]
    )
    has_full_window = ends - starts >= config.length
    starts, ends, rows = buffers.merge_spans(
        starts[has_full_window], ends[has_full_window], rows[has_full_window]
    )

    byte_starts = units.starts[starts]
    byte_lengths = units.ends[ends - 1] - byte_starts
    keep_mask = np.ones(len(data), bool)
    keep_mask[buffers.concat_ranges(byte_starts, byte_lengths)] = False
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    output_offsets = offsets - buffers.lengths_to_offsets(byte_lengths)[span_offsets]
    bounds = [starts - units.offsets[rows], ends - units.offsets[rows]]
    removed_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_units": np.diff(units.offsets),
            "removed": buffers.to_list_array(removed_spans, span_offsets),
            "kept": buffers.to_binary_array(data[keep_mask], output_offsets),
        }
    )

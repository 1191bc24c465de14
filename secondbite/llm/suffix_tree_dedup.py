"""Remove repeated word sequences with a prefix-partitioned suffix tree.

As in Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction" (2011), the
full tree is never materialized. Suffixes are partitioned by a prefix that is extended until its
partition fits in memory, and each partition forms the subtree under that prefix.

Subtrees are truncated to the window length, which limits the words shuffled per suffix. An internal
node at full depth represents a repeated window. Longer repeats appear as full-depth nodes at
consecutive positions and are merged into a maximal repeat.

To keep suffixes small, edges are labelled with a one-byte hash per word. Each path ends in a 64-bit
hash of the whole window, so windows with colliding labels still branch before reaching full depth.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from xxhash import xxh3_64_intdigest

from secondbite.cluster import checkpoint, get_shuffle_partitions
from secondbite.llm import buffers
from secondbite.llm.passages import (
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    WindowConfig,
    find_candidate_passages,
    remove_spans,
)
from secondbite.llm.rows import ROW_KEY, select_keyed_texts, materialize_to_parquet
from secondbite.operators.skew import lookup_join

_LEAVES_PER_BATCH = 20_000


def remove_repeated_words(
    docs: DataFrame, min_words: int = 20, subtree_leaves: int = 100_000
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position. Words are split on ASCII
    whitespace and compared exactly, always against the original input. The result has one row per
    input row: ``doc_id``, ``n_words``, the maximal ``removed`` spans (zero-based word offsets,
    ``start`` inclusive and ``end`` exclusive) and the ``kept`` text, with its remaining whitespace
    preserved. ``subtree_leaves`` limits the suffixes per subtree and does not affect the result.

    Null texts have no words, and long texts are never truncated. Duplicate rows are treated as one
    document and get the same result. A null ``doc_id`` sorts last. Other columns are ignored, and
    empty input produces an empty result.
    """
    window_config = WindowConfig(
        buffers.to_word_units,
        unit_bytes=4,
        length=min_words,
        gram_share=1 / 2,
        within_text=True,
    )
    texts = select_keyed_texts(docs)
    passages, duplicate_spans = find_candidate_passages(texts, window_config)
    hashed = passages.distinct().mapInArrow(
        _hash_passage_words, f"{SPAN_SCHEMA}, hashes binary"
    )
    suffixes, hot_node_duplicates = _partition_suffixes_by_prefix(
        materialize_to_parquet(hashed, "word-hashes"), min_words, subtree_leaves
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrees in buffers.rebatch_by_key(batches, "prefix", _LEAVES_PER_BATCH):
            yield from _find_duplicate_suffixes(subtrees, min_words).to_batches()

    partitioned = suffixes.repartition(get_shuffle_partitions(docs), "prefix")
    sorted_suffixes = partitioned.sortWithinPartitions("prefix")
    duplicates = sorted_suffixes.mapInArrow(
        find_duplicates, "id long, text_hash long, start int"
    )
    if hot_node_duplicates is not None:
        duplicates = duplicates.union(hot_node_duplicates)
    spans_to_remove = duplicate_spans.union(
        duplicates.withColumn("length", lit(min_words)).select(*SPAN_COLUMNS)
    )
    deduplicated = remove_spans(
        texts, spans_to_remove, window_config
    ).withColumnRenamed("n_units", "n_words")
    return deduplicated.withColumn("kept", col("kept").cast("string"))


def find_full_depth_nodes(
    paths: np.ndarray, subtree_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build subtrees top-down and yield the internal nodes that reach full depth.

    Row i of ``paths`` holds the labels of suffix i, and ``subtree_offsets`` delimits each subtree's
    rows. A node's edge spans the longest common prefix of its leaves, then branches on the next
    label. For each tree level, yield the leaf indices of its full-depth nodes and per-node offsets.
    """
    full_depth = paths.shape[1]
    leaves = np.arange(len(paths))
    sizes = np.diff(subtree_offsets)
    while (is_internal := sizes > 1).any():
        leaves = leaves[np.repeat(is_internal, sizes)]
        sizes = sizes[is_internal]
        offsets = buffers.lengths_to_offsets(sizes)
        node_ids = buffers.offsets_to_segment_ids(offsets)
        mismatches = paths[leaves] != paths[leaves[offsets[node_ids]]]
        lcp_lengths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), full_depth
        )
        depths = np.minimum.reduceat(lcp_lengths, offsets[:-1])

        is_full_depth = depths == full_depth
        yield leaves[is_full_depth[node_ids]], buffers.lengths_to_offsets(
            sizes[is_full_depth]
        )

        leaves = leaves[~is_full_depth[node_ids]]
        node_ids = node_ids[~is_full_depth[node_ids]]
        child_keys = node_ids << 32 | paths[leaves, depths[node_ids]]
        order = np.argsort(child_keys)
        leaves = leaves[order]
        sizes = np.diff(buffers.find_run_offsets(child_keys[order]))


def _hash_passage_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each passage with the 64-bit ``hashes`` of its words."""
    for batch in batches:
        for rows in buffers.iter_text_slices(batch["passage"]):
            words = chain.from_iterable(
                map(bytes.split, batch["passage"][rows].to_pylist())
            )
            hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
            offsets = buffers.lengths_to_offsets(batch["length"][rows].to_numpy())
            spans = batch[rows].select(SPAN_COLUMNS)
            yield spans.append_column(
                "hashes", buffers.to_binary_array(hashes, offsets)
            )


def _hash_prefixes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the ``length`` words at each start by combining two rolling hashes that cover them."""
    width = 1 << length.bit_length() - 1
    window_hashes = buffers.rolling_hashes(word_hashes, width)
    hashes = (
        buffers.mix64(window_hashes[starts], length)
        + window_hashes[starts + length - width]
    )
    return hashes.view(np.int64)


def _generate_suffixes(
    passages: DataFrame,
    depth: int,
    oversized_by_level: list[DataFrame],
    as_leaves: bool,
) -> DataFrame:
    """Return every suffix of ``depth`` words, keyed by its shortest non-oversized ``prefix``.

    ``oversized_by_level`` holds the prefixes with too many suffixes at each ``level``, for prefix
    lengths of 1, 2, 4, ... words. ``as_leaves`` adds each suffix's position and tree path, which
    are not needed for counting.
    """
    prefix_lengths = {
        f"prefix_{level}": min(1 << level, depth)
        for level in range(len(oversized_by_level) + 1)
    }

    def extract_suffixes(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = buffers.flatten_texts(batch["hashes"])
        word_hashes = data.view(np.uint64)
        counts = batch["length"].to_numpy() - depth + 1
        starts = buffers.concat_ranges(offsets[:-1] // word_hashes.itemsize, counts)
        columns = {
            name: _hash_prefixes(word_hashes, starts, length)
            for name, length in prefix_lengths.items()
        }
        if as_leaves:
            labels = np.lib.stride_tricks.sliding_window_view(
                word_hashes.astype(np.uint8), depth
            )[starts]
            columns |= {
                name: np.repeat(batch[name].to_numpy(), counts) for name in ROW_KEY
            }
            columns["start"] = buffers.concat_ranges(
                batch["start"].to_numpy(), counts
            ).astype(np.int32)
            columns["window"] = _hash_prefixes(word_hashes, starts, depth)
            columns["labels"] = buffers.to_binary_array(
                labels, depth * np.arange(len(starts) + 1)
            )
        return pa.record_batch(columns)

    def explode_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                extract_suffixes(batch[rows])
                for rows in buffers.iter_text_slices(batch["hashes"])
            )

    schema = ", ".join(f"{name} long" for name in prefix_lengths)
    if as_leaves:
        schema += ", id long, text_hash long, start int, window long, labels binary"
    suffixes = passages.mapInArrow(explode_suffixes, schema)
    suffixes = suffixes.withColumns({"prefix": col("prefix_0"), "level": lit(0)})
    for level, oversized in enumerate(oversized_by_level, start=1):
        within_limit = col("count").isNull()
        updates = {
            "prefix": when(within_limit, col("prefix")).otherwise(
                col(f"prefix_{level}")
            ),
            "level": when(within_limit, col("level")).otherwise(level),
        }
        suffixes = (
            lookup_join(suffixes, oversized, "prefix", "left")
            .withColumns(updates)
            .drop("count")
        )
    return suffixes.drop(*prefix_lengths)


def _partition_suffixes_by_prefix(
    passages: DataFrame, depth: int, max_leaves: int
) -> tuple[DataFrame, DataFrame | None]:
    """Key every suffix of ``depth`` words by a ``prefix`` shared by at most ``max_leaves`` of them.

    Prefixes over the limit are doubled in length. One that still exceeds it at full depth is itself
    a full-depth node (a hot node). Its leaves are never gathered into one partition; all but the
    earliest are returned as duplicates in a second DataFrame, which is None without hot nodes.
    """
    oversized_by_level = []
    while True:
        level = len(oversized_by_level)
        suffixes = _generate_suffixes(
            passages, depth, oversized_by_level, as_leaves=False
        )
        prefix_counts = suffixes.filter(col("level") == level).groupBy("prefix").count()
        oversized = materialize_to_parquet(
            prefix_counts.filter(col("count") > max_leaves), "crowded-prefixes"
        )
        all_within_limit = oversized.count() == 0
        if all_within_limit or 1 << level >= depth:
            break
        oversized_by_level.append(oversized)

    suffixes = _generate_suffixes(
        passages, depth, oversized_by_level, as_leaves=True
    ).drop("level")
    if all_within_limit:
        return suffixes, None
    position = struct("id", "start")
    node_key = ["prefix", "window", "labels"]
    hot_nodes = lookup_join(suffixes, oversized, "prefix", "left_semi").groupBy(
        node_key
    )
    first_occurrences = checkpoint(hot_nodes.agg(F.min(position).alias("earliest")))
    joined = lookup_join(suffixes, first_occurrences, node_key, "left")
    duplicates = joined.filter(position > col("earliest")).select(*ROW_KEY, "start")
    return joined.filter(col("earliest").isNull()).drop("earliest"), duplicates


def _find_duplicate_suffixes(subtrees: pa.Table, depth: int) -> pa.Table:
    """Return the suffixes under each full-depth node, excluding the first occurrence."""
    labels = buffers.flatten_texts(subtrees["labels"])[0].reshape(-1, depth)
    paths = np.hstack(
        [labels, subtrees["window"].to_numpy().view(np.uint8).reshape(-1, 8)]
    )
    ids = subtrees["id"].to_numpy()
    starts = subtrees["start"].to_numpy()
    positions = np.unique(ids, return_inverse=True)[1] << 32 | starts

    is_duplicate = np.zeros(len(paths), bool)
    for leaves, node_offsets in find_full_depth_nodes(
        paths, buffers.find_run_offsets(subtrees["prefix"].to_numpy())
    ):
        first_positions = np.minimum.reduceat(positions[leaves], node_offsets[:-1])
        is_duplicate[leaves] = positions[leaves] > np.repeat(
            first_positions, np.diff(node_offsets)
        )
    return subtrees.select([*ROW_KEY, "start"]).filter(is_duplicate)

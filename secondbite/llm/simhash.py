"""SimHash near-duplicate detection using a meet-in-the-middle Hamming distance search.

Two fingerprints within Hamming distance d share a *variant* within ceil(d / 2) of both. Each
fingerprint emits all such variants, the variants are shuffled, and fingerprints that collide on a
variant are verified as candidate pairs.

A fingerprint has many variants (2,081 for distance 3), so they are expanded only after the shuffle.
A variant's bucket is the XOR of its bit slices. This hash is linear, so all of a fingerprint's
variants fall into a few dozen buckets, and only one row is shuffled to each.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from secondbite.cluster import checkpoint, get_shuffle_partitions
from secondbite.llm.buffers import (
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)
from secondbite.llm.components import (
    EDGE_SCHEMA,
    with_component_minimum,
    build_spanning_stars,
)
from secondbite.llm.rows import (
    ROW_KEY,
    select_keyed_texts,
    row_key_columns,
    sparse_join,
)
from secondbite.operators.skew import lookup_join

HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000
_VARIANTS_PER_BUCKET = 1_000_000
_MIN_BUCKET_BITS = 4


def find_simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. A null or blank text has fingerprint 0 and is
    matched like any other. Long texts are not truncated. Duplicate rows each get a result. A null
    ``doc_id`` is used as the component id only if the component has no other id. Other columns are
    ignored, and empty input gives an empty result.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per component of ``find_simhash_components``, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties, such as duplicate rows, are
    broken by a content hash, and exactly one row remains. All null and blank texts belong to the
    same component.
    """
    is_first = (col("id") == col("first.id")) & (
        col("text_hash") == col("first.text_hash")
    )
    key_stats = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy(*ROW_KEY)
        .agg(bool_or(is_first).alias("stays"), F.count("*").alias("rows"))
    )
    duplicate_keys = checkpoint(key_stats.filter("NOT stays OR rows > 1"))

    rows = docs.select(struct("*").alias("row"), *row_key_columns())
    deduplicated = sparse_join(rows, duplicate_keys, ROW_KEY, "left_anti").select("row")
    if not duplicate_keys.filter("stays").isEmpty():
        tied_rows = sparse_join(rows, duplicate_keys.filter("stays"), ROW_KEY, "inner")
        tiebreak_window = Window.partitionBy(*ROW_KEY).orderBy(
            xxhash64(col("row").cast("string"))
        )
        ranked = tied_rows.withColumn("number", row_number().over(tiebreak_window))
        deduplicated = deduplicated.union(ranked.filter("number = 1").select("row"))
    return deduplicated.select("row.*")


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the unsigned SimHash by a strict bitwise majority of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles).tobytes(), "little")


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``node``, ``root``) between distinct fingerprints.

    The edges give the same connected components as all pairs within ``max_distance`` would. The
    fingerprints are in the ``node`` column, which is read twice.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    flip_masks = _generate_flip_masks((max_distance + 1) // 2)
    n_buckets = max(1, fingerprints.count() * len(flip_masks) / _VARIANTS_PER_BUCKET)
    bucket_bits = max(_MIN_BUCKET_BITS, math.ceil(math.log2(n_buckets)))
    flip_masks = flip_masks[
        np.argsort(_xor_fold(flip_masks, bucket_bits), kind="stable")
    ]
    bucket_deltas = _xor_fold(flip_masks, bucket_bits)

    def find_bucket_edges(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy().view(np.uint64)
        node_deltas = _xor_fold(nodes, bucket_bits) ^ table["bucket"].to_numpy().view(
            np.uint64
        )
        starts = np.searchsorted(bucket_deltas, node_deltas)
        counts = np.searchsorted(bucket_deltas, node_deltas, "right") - starts
        source_nodes = np.repeat(nodes, counts)
        return _verify_candidate_pairs(
            source_nodes,
            source_nodes ^ flip_masks[concat_ranges(starts, counts)],
            max_distance,
        )

    bit_slices = [
        shiftrightunsigned("node", shift) for shift in range(0, 64, bucket_bits)
    ]
    base_bucket = reduce(lambda a, b: a.bitwiseXOR(b), bit_slices).bitwiseAND(
        (1 << bucket_bits) - 1
    )
    exploded = fingerprints.select(
        "node", explode(lit(np.unique(bucket_deltas).tolist())).alias("move")
    )
    return (
        exploded.select("node", base_bucket.bitwiseXOR(col("move")).alias("bucket"))
        .repartition(get_shuffle_partitions(fingerprints), "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_edges, EDGE_SCHEMA)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, along with the ``first`` row of its component."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            fingerprints = np.array(
                [compute_fingerprint(text.as_py(), shingle_words) for text in texts],
                "u8",
            )
            yield batch.drop_columns("text").append_column(
                "node", pa.array(fingerprints.view(np.int64))
            )

    schema = "doc_id long, id long, text_hash long, node long"
    rows = checkpoint(select_keyed_texts(docs).mapInArrow(fingerprint_batches, schema))
    nodes = checkpoint(
        rows.groupBy("node").agg(F.min(struct(*ROW_KEY, "doc_id")).alias("row"))
    )
    representatives = with_component_minimum(
        nodes, build_fingerprint_edges(nodes, max_distance), "row"
    )
    components = lookup_join(rows, representatives.drop("row"), "node")
    return components.withColumnsRenamed({"node": "fingerprint", "minimum": "first"})


def _generate_flip_masks(radius: int) -> np.ndarray:
    """Return every 64-bit mask with at most ``radius`` bits set."""
    bit_combinations = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )


def _xor_fold(values: np.ndarray, n_bits: int) -> np.ndarray:
    bit_slices = [values >> np.uint64(shift) for shift in range(0, 64, n_bits)]
    return np.bitwise_xor.reduce(bit_slices) & np.uint64((1 << n_bits) - 1)


def _verify_candidate_pairs(
    fingerprints: np.ndarray, variants: np.ndarray, max_distance: int
) -> pa.Table:
    """Pair each variant's fingerprints with the one nearest to it, and filter by ``max_distance``.

    If any two fingerprints match through a variant, the nearest one matches both. These pairs
    therefore give the same connectivity as all pairs, without the quadratic cost. A pair collides
    on several variants, so the pairs are deduplicated to one edge per fingerprint.
    """
    order = np.argsort(variants)
    group_sizes = np.diff(find_run_offsets(variants[order]))
    collision_indices = order[np.repeat(group_sizes > 1, group_sizes)]
    fingerprints = fingerprints[collision_indices]
    variants = variants[collision_indices]

    order = np.lexsort(
        (fingerprints, np.bitwise_count(fingerprints ^ variants), variants)
    )
    fingerprints = fingerprints[order]
    group_offsets = find_run_offsets(variants[order])
    nearest = fingerprints[group_offsets[offsets_to_segment_ids(group_offsets)]]
    is_match = np.bitwise_count(fingerprints ^ nearest) <= max_distance
    return build_spanning_stars(
        fingerprints[is_match].view(np.int64), nearest[is_match].view(np.int64)
    )

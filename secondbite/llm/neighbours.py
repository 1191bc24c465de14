"""Approximate maximum inner product search with one HNSW graph per shard.

The index is a plain table with one row per shard, so it can be written to Parquet and reused.
Vectors are hash-partitioned into shards, regardless of data skew. Every query runs against every
shard, in blocks, and the per-shard top-k results are merged.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from secondbite.cluster import checkpoint, get_shuffle_partitions
from secondbite.llm import buffers
from secondbite.llm.embeddings import is_valid_vector, to_matrix, normalize_rows
from secondbite.llm.hnsw import Graph, augment_to_unit_sphere
from secondbite.operators.skew import lookup_join

# Identical vectors in a shard share a node, with ids ``vec_ids[id_offsets[n]:id_offsets[n + 1]]``.
# ``neighbours`` holds the concatenated layers; the bottom layer has twice as many slots per node.
INDEX_SCHEMA = (
    "dimensions int, shard int, vec_ids array<long>, id_offsets array<long>, "
    "vectors array<double>, layer_sizes array<long>, neighbours array<int>"
)

_SHARD_KEY = ["dimensions", "shard"]
_QUERY_BLOCK_SIZE = 128


def build_index(
    embeddings: DataFrame, shard_rows: int = 8192, degree: int = 16, beam: int = 100
) -> DataFrame:
    """Build an ``INDEX_SCHEMA`` index table from ``embeddings`` (``vec_id``, ``embedding``).

    A task holds one shard of about ``shard_rows`` vectors. Larger shards use more memory but make
    searches cheaper. Rows are dropped if the id is null or the vector is null, zero, or has a null
    or non-finite component. Rows are deduplicated, and other columns are ignored.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    valid_rows = checkpoint(_filter_valid_embeddings(embeddings))
    shard_counts = valid_rows.groupBy("dimensions").agg(
        ceil(count("*") / shard_rows).alias("shards")
    )
    shard_id = pmod(xxhash64("vec_id", "embedding"), col("shards")).cast("int")

    def build_shard(table: pa.Table) -> pa.Table:
        vectors, node_ids = np.unique(
            to_matrix(table["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(vectors))
        vectors = vectors[permutation]
        node_ids = np.argsort(permutation)[node_ids.ravel()]
        graph = Graph.build(augment_to_unit_sphere(vectors), degree, beam)
        vec_ids = table["vec_id"].to_numpy()
        arrays = {
            "vec_ids": vec_ids[np.lexsort((vec_ids, node_ids))],
            "id_offsets": buffers.lengths_to_offsets(np.bincount(node_ids)),
            "vectors": vectors.ravel(),
            "layer_sizes": np.array([*map(len, graph.layers)]),
            "neighbours": np.concatenate([layer.ravel() for layer in graph.layers]),
        }
        list_columns = {
            name: buffers.to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
        return pa.table({name: table[name][:1] for name in _SHARD_KEY} | list_columns)

    sharded = lookup_join(
        valid_rows, checkpoint(shard_counts), "dimensions"
    ).withColumn("shard", shard_id)
    partitioned = sharded.repartitionById(get_shuffle_partitions(valid_rows), "shard")
    return partitioned.groupBy(*_SHARD_KEY).applyInArrow(build_shard, INDEX_SCHEMA)


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 200
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``index`` is read twice, so it should be materialized. ``queries`` has the same schema as the
    indexed embeddings and is filtered the same way. Each query is searched against all vectors of
    the same dimensionality, excluding those with its own id. The score is the double-precision
    inner product of the original vectors. Ranks start at 1, with ties broken by the smaller
    ``vec_id``. Distinct vectors that share a query id are ranked separately. If either input is
    empty, so is the result. A wider ``beam`` improves recall.
    """
    max_shard_ids = checkpoint(
        index.groupBy("dimensions").agg(F.max("shard").alias("last"))
    )
    shard_queries = lookup_join(
        _filter_valid_embeddings(queries), max_shard_ids, "dimensions"
    ).select(
        "dimensions",
        explode(sequence(lit(0), "last")).alias("shard"),
        "vec_id",
        "embedding",
        xxhash64("embedding").alias("query_hash"),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            is_query = np.asarray(batch["vec_id"].is_valid())
            key_columns = [batch[name].to_numpy() for name in _SHARD_KEY]
            block_offsets = buffers.find_run_offsets(
                *key_columns, is_query, np.arange(len(batch)) // _QUERY_BLOCK_SIZE
            )
            for start, end in pairwise(block_offsets):
                key = [column[start] for column in key_columns]
                if not is_query[start]:
                    shard = _IndexShard(key, batch[start:end])
                elif shard is not None and shard.key == key:
                    yield shard.nearest(batch[start:end], k, max(beam, k + 1))

    # Index rows have a null vec_id and sort first, so each shard loads before its queries stream in.
    combined = index.unionByName(shard_queries, allowMissingColumns=True)
    combined = combined.repartitionById(get_shuffle_partitions(index), "shard")
    candidates = combined.sortWithinPartitions(*_SHARD_KEY, "vec_id").mapInArrow(
        search_partition, "query_id long, query_hash long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    valid_rows = embeddings.filter(col("vec_id").isNotNull() & is_valid_vector())
    vector = col("embedding").cast("array<double>")
    valid_rows = valid_rows.select(col("vec_id").cast("long"), vector).distinct()
    return valid_rows.withColumn("dimensions", F.size("embedding"))


class _IndexShard:
    """A searchable shard deserialized from one row of the index."""

    def __init__(self, key: list, row: pa.RecordBatch):
        def flatten_column(name: str) -> np.ndarray:
            return row[name].flatten().to_numpy()

        self.key = key
        self.vec_ids = flatten_column("vec_ids")
        self.id_offsets = flatten_column("id_offsets")
        layer_sizes = flatten_column("layer_sizes")
        neighbours = flatten_column("neighbours")
        self.vectors = flatten_column("vectors").reshape(layer_sizes[0], -1)
        layer_ends = layer_sizes[0] + np.cumsum(layer_sizes)
        flat_layers = np.split(
            neighbours, layer_ends[:-1] * (len(neighbours) // layer_ends[-1])
        )
        layers = [
            layer.reshape(size, -1)
            for layer, size in zip(flat_layers, layer_sizes, strict=True)
        ]
        self.graph = Graph(augment_to_unit_sphere(self.vectors), layers)

    def nearest(self, query_batch: pa.RecordBatch, k: int, beam: int) -> pa.RecordBatch:
        """Return each query's top ``k`` candidates in this shard, with exact scores."""
        queries = to_matrix(query_batch["embedding"])
        query_ids = query_batch["vec_id"].to_numpy()
        unit_queries = np.pad(normalize_rows(queries), [(0, 0), (0, 1)]).astype(
            np.float32
        )
        candidates = self.graph.search(unit_queries, beam)
        scores = np.array(
            [(self.vectors[row] * q).sum(axis=1) for row, q in zip(candidates, queries)]
        )
        query_idx = np.nonzero(candidates >= 0)[0]
        nodes = candidates[candidates >= 0]
        scores = scores[candidates >= 0]

        # Among a node's identical vectors, only the smallest ids can make the top k.
        id_counts = np.minimum(np.diff(self.id_offsets)[nodes], k + 1)
        vec_ids = self.vec_ids[buffers.concat_ranges(self.id_offsets[nodes], id_counts)]
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        order = np.lexsort((vec_ids, -scores, query_idx))
        order = order[vec_ids[order] != query_ids[query_idx[order]]]
        query_offsets = buffers.find_run_offsets(query_idx[order])
        top_k = order[
            buffers.concat_ranges(
                query_offsets[:-1], np.minimum(np.diff(query_offsets), k)
            )
        ]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "query_hash": query_batch["query_hash"].take(query_idx[top_k]),
                "vec_id": vec_ids[top_k],
                "score": scores[top_k],
            }
        )

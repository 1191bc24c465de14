"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Each label is the root of a tree. Spark splits nodes (*cells*) that are too large for one task
around sampled centres, and expands cell pairs into pairs of their children. A pair is resolved once
its covering radii show that all or none of its point pairs meet the threshold. Each remaining pair
of small cells is one task, which continues the traversal on the cells' own cover trees.

Edges are counted and merged locally, so the pairs in a cluster of near-duplicates are never
materialized as rows. Pruning depends on the data: for unstructured vectors, the radii rule out
little, and most cell pairs within a label must be compared.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    equal_null,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from secondbite.cluster import checkpoint, get_shuffle_partitions
from secondbite.llm.buffers import to_list_array
from secondbite.llm.components import with_component_minimum, merge_component_labels
from secondbite.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    cosine_to_euclidean,
    find_similar_ranges,
)
from secondbite.llm.embeddings import is_valid_vector, to_matrix, normalize_rows
from secondbite.llm.rows import materialize_to_parquet
from secondbite.operators.skew import lookup_join, salted_join

_MAX_CHILDREN = 32


def find_embedding_components(
    embeddings: DataFrame, min_cosine: float = 0.93, cell_rows: int = 8192
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they share a ``label`` and their ``embedding``s have the same dimension
    and a double-precision cosine similarity of at least ``min_cosine``. ``n_links`` counts the
    other rows linked directly. ``component_id`` is the smallest ``vec_id`` in the connected
    component, and rows with that id are kept. ``cell_rows`` limits the number of vectors per cover
    tree and does not affect the result.

    A row has no links if its label is null or its vector is null, zero, or contains a null or
    non-finite element. Duplicate rows link to each other and get the same result. A row with a
    null ``vec_id`` links like any other, but is kept only if every id in its component is null.
    Other columns are ignored, and empty input returns an empty result.
    """
    is_valid = is_valid_vector() & col("label").isNotNull()
    vec_id = col("vec_id").cast("long")
    valid_rows = embeddings.filter(is_valid).select(
        vec_id, col("label").cast("string"), "embedding"
    )
    schema = "vec_id long, label string, unit array<double>, direction binary"
    normalized = materialize_to_parquet(
        valid_rows.mapInArrow(_normalize_embeddings, schema), "unit-vectors"
    )

    # Deduplicate rows with the same label and unit vector into one weighted point.
    points = normalized.groupBy("direction", "label", "unit").agg(
        count("*").alias("weight"), F.min("vec_id").alias("first_id")
    )
    points = materialize_to_parquet(
        points.withColumn("node", monotonically_increasing_id()), "points"
    )
    edges = materialize_to_parquet(
        _link_similar_points(points, min_cosine, cell_rows), "vector-links"
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = points.drop("label", "unit").join(link_counts, "node", "left")
    nodes = with_component_minimum(nodes, edges.filter("node != root"), "first_id")
    valid_results = lookup_join(
        normalized.select("vec_id", "direction"), nodes, "direction"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + col("weight") - 1).alias("n_links"),
        col("minimum").alias("component_id"),
    )
    invalid_results = embeddings.filter(~is_valid).select(
        vec_id, lit(0).cast("long"), vec_id.alias("own")
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", equal_null("vec_id", "component_id")
    )


def _normalize_embeddings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each embedding with its unit vector and add a hash of that vector and the label."""
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            # Adding zero turns -0.0 into 0.0.
            unit_vectors = normalize_rows(to_matrix(rows["embedding"])) + 0.0
            labels = rows["label"].to_pylist()
            digests = [
                xxh3_128_digest(f"{dim} {label}".encode() + vector.tobytes())
                for label, vector in zip(labels, unit_vectors, strict=True)
            ]
            vector_lists = to_list_array(
                unit_vectors.ravel(), dim * np.arange(len(unit_vectors) + 1)
            )
            rows = rows.drop_columns("embedding").append_column("unit", vector_lists)
            yield rows.append_column("direction", pa.array(digests, pa.binary()))


def _link_similar_points(
    points: DataFrame, min_cosine: float, cell_rows: int
) -> DataFrame:
    """Return a weighted ``links`` count and a connected ``root`` per cell pair and linked point."""
    root_cell = concat_ws(" ", size("unit").cast("string"), F.hex("label"))
    points = points.select("node", "unit", "weight", root_cell.alias("cell"))
    pairs = points.select(
        col("cell").alias("left"), col("cell").alias("right")
    ).distinct()
    resolved_edges = []
    while True:
        oversized_cells = checkpoint(
            points.groupBy("cell").count().filter(col("count") > cell_rows)
        )
        if oversized_cells.count() == 0:
            break
        points, children = _split_cells(points, oversized_cells, cell_rows)
        pairs, matched_pairs = _classify_child_pairs(
            pairs, children, cosine_to_euclidean(min_cosine)
        )
        resolved_edges.append(_link_close_cells(points, matched_pairs))
        points = lookup_join(
            points,
            _explode_pair_cells(pairs).select("cell").distinct(),
            "cell",
            "left_semi",
        )

    def traverse_cell_pair(table: pa.Table) -> pa.Table:
        return _traversed(table, min_cosine)

    traversal_edges = (
        points.join(_explode_pair_cells(pairs), "cell")
        .repartition(get_shuffle_partitions(points), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(traverse_cell_pair, "node long, links long, root long")
    )
    return reduce(DataFrame.union, resolved_edges, traversal_edges)


def _explode_pair_cells(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("cell", explode(array_distinct(array("left", "right"))))


def _split_cells(
    points: DataFrame, oversized_cells: DataFrame, cell_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split cells one level and return the reassigned points and each ``cell``'s child ``ball``s.

    A cell within the size limit becomes its own only child.
    """
    sample_window = Window.partitionBy("cell").orderBy(xxhash64("cell", "unit"), "node")
    num_children = coalesce(ceil(2 * col("count") / cell_rows), lit(1))
    ranked = points.withColumn("child", row_number().over(sample_window))
    candidates = ranked.filter(col("child") <= _MAX_CHILDREN).join(
        oversized_cells, "cell", "left"
    )
    centres = candidates.filter(col("child") <= num_children)
    centres = checkpoint(
        centres.select("cell", "child", struct("node", "unit").alias("centre"))
    )

    def build_sort_key(candidate: Column) -> Column:
        distance = _euclidean_distance(col("unit"), candidate["centre"]["unit"]).alias(
            "distance"
        )
        # Break ties so a centre stays in its own child even if rounding puts another at distance 0.
        is_other = (candidate["centre"]["node"] != col("node")).alias("is_other")
        return struct(distance, is_other, candidate["child"].alias("child"))

    centres_by_cell = centres.groupBy("cell").agg(
        collect_list(struct("child", "centre")).alias("all")
    )
    assigned = salted_join(points, centres_by_cell, ["cell"]).select(
        *points.columns, inline(array(array_min(transform("all", build_sort_key))))
    )
    assigned = materialize_to_parquet(assigned, "cells")
    child_name = concat_ws("/", "cell", col("child").cast("string"))
    child_stats = assigned.groupBy("cell", "child").agg(
        F.max("distance").alias("radius"), F.sum("weight").alias("weight")
    )
    ball = struct(child_name.alias("name"), "centre.*", "radius", "weight").alias(
        "ball"
    )
    children = checkpoint(
        child_stats.join(centres, ["cell", "child"]).select("cell", ball)
    )
    return assigned.select("node", "unit", "weight", child_name.alias("cell")), children


def _classify_child_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: float
) -> tuple[DataFrame, ...]:
    """Return the unresolved child pairs and the ball pairs entirely within ``max_distance``."""
    child_pairs = pairs.join(children.toDF("left", "a"), "left")
    child_pairs = child_pairs.join(children.toDF("right", "b"), "right")
    is_canonical = (col("left") != col("right")) | (col("a.name") <= col("b.name"))
    distance = col("apart")
    radii = col("a.radius") + col("b.radius") + DISTANCE_TOLERANCE
    child_pairs = child_pairs.filter(is_canonical).withColumn(
        "apart", _euclidean_distance(col("a.unit"), col("b.unit"))
    )
    balls = [col(side).dropFields("unit").alias(side) for side in "ab"]
    candidates = checkpoint(
        child_pairs.filter(distance - radii <= max_distance).select(*balls, "apart")
    )
    unresolved = candidates.filter(distance + radii > max_distance).select(
        "a.name", "b.name"
    )
    return unresolved.toDF("left", "right"), candidates.filter(
        distance + radii <= max_distance
    )


def _link_close_cells(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Link each point to all points in the paired cell except itself, without a traversal."""
    reversed_pairs = pairs.filter("a.name != b.name").select("b", "a")
    cell_link_counts = (
        pairs.select("a", "b")
        .union(reversed_pairs)
        .groupBy(col("a.name").alias("cell"), col("a.node").alias("centre"))
        .agg(
            F.sum("b.weight").alias("links"),
            expr("bool_or(a.name = b.name) AS meets_itself"),
        )
    )
    member_edges = lookup_join(points, cell_link_counts, "cell").selectExpr(
        "node", "links - if(meets_itself, weight, 0)", "centre"
    )
    return member_edges.union(pairs.select("a.node", lit(0), "b.node"))


def _euclidean_distance(a: Column, b: Column) -> Column:
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _traversed(table: pa.Table, min_cosine: float) -> pa.Table:
    """Traverse a pair of cells, or a cell paired with itself, and aggregate the links per point."""
    is_left = pc.equal(table["cell"], table["left"])
    cells = [
        cell
        for cell in (table.filter(is_left), table.filter(pc.invert(is_left)))
        if cell
    ]
    trees = [CoverTree.build(to_matrix(cell["unit"])) for cell in cells]
    ordered = pa.concat_tables(
        [cell.take(tree.order) for cell, tree in zip(cells, trees)]
    )
    nodes = ordered["node"].to_numpy()
    weights = ordered["weight"].to_numpy()
    cumulative_weights = np.append(0, np.cumsum(weights))
    right_offset = len(nodes) - len(cells[-1])

    # Both are difference arrays, so a range update writes only two entries.
    link_counts, merge_deltas = np.zeros((2, len(nodes) + 1), np.int64)
    labels = np.arange(len(nodes))
    for left_starts, left_ends, right_starts, right_ends in find_similar_ranges(
        trees[0], trees[-1], min_cosine
    ):
        sides = [
            (left_starts, left_ends),
            (right_starts + right_offset, right_ends + right_offset),
        ]
        labels = merge_component_labels(
            labels, left_starts, right_starts + right_offset
        )
        # A self-join already yields each pair in both directions.
        for (start, end), (other_start, other_end) in zip(
            sides[: len(trees)], sides[::-1]
        ):
            neighbour_weights = (
                cumulative_weights[other_end] - cumulative_weights[other_start]
            )
            np.add.at(link_counts, start, neighbour_weights)
            np.subtract.at(link_counts, end, neighbour_weights)
            np.add.at(merge_deltas, start + 1, 1)
            np.subtract.at(merge_deltas, end, 1)

    merge_indices = np.flatnonzero(np.cumsum(merge_deltas))
    roots = nodes[merge_component_labels(labels, merge_indices - 1, merge_indices)]
    link_counts = np.cumsum(link_counts)[:-1] - (weights if len(trees) == 1 else 0)
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )

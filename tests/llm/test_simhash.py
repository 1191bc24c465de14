"""Tests for SimHash fingerprints, similarity edges and connected components."""

import random

import pytest

from secondbite.llm import queries
from secondbite.llm.components import connected_components
from secondbite.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    build_fingerprint_edges,
    find_simhash_components,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def expected_components(rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    roots = brute_force.cluster_fingerprints(fingerprints, 3)
    doc_ids_by_root = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        doc_ids_by_root.setdefault(roots[value], []).append(doc_id)
    return [
        (
            doc_id,
            value,
            min(doc_ids_by_root[roots[value]], key=brute_force.nulls_last_key),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_components_match_brute_force_on_edge_cases(spark):
    actual = find_simhash_components(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    ).collect()
    unsigned_rows = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert sort_rows(unsigned_rows) == sort_rows(
        expected_components(make_edge_case_rows())
    )


def test_query_matches_brute_force(spark, folder):
    rows = queries.read_documents(spark, folder).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in expected_components(rows)
    ]
    actual = queries.simhash_near_duplicates(spark, folder).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_fingerprint_counts_all_shingles_in_long_text():
    text = "same " * 70_000 + generate_text(1, 60_000)
    assert compute_fingerprint(text.encode(), 3) == brute_force.simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_edges_cluster_fingerprints_by_hamming_distance(spark, distance):
    rng = random.Random(distance)
    fingerprints = [
        0,
        -1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(20)),
    ]
    for _ in range(400):
        bits = rng.sample(range(64), rng.randint(1, 6))
        flipped = rng.choice(fingerprints) ^ sum(1 << bit for bit in bits)
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    nodes = spark.createDataFrame(
        [(value,) for value in set(fingerprints)], "node long"
    )
    actual = dict(
        connected_components(build_fingerprint_edges(nodes, distance)).collect()
    )
    expected = brute_force.cluster_fingerprints(fingerprints, distance)
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_long_chain_across_partitions_forms_one_component(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = random.Random(0).sample(range(300), 300)
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "node long, root long")
    assert sort_rows(connected_components(edges).collect()) == sort_rows(
        (node, 0) for node in range(1, 300)
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(
    spark, large_data_plans
):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    deduplicated = drop_near_duplicates(docs)
    rows = deduplicated.collect()
    fingerprints = [brute_force.simhash(text) for _, text in make_edge_case_rows()]
    roots = brute_force.cluster_fingerprints(fingerprints, 3)
    assert deduplicated.columns == docs.columns
    assert set(rows) <= set(docs.collect())
    assert sorted(roots[brute_force.simhash(row.text)] for row in rows) == sorted(
        {*roots.values()}
    )
    assert {row.doc_id for row in rows} == {
        row[2] for row in expected_components(make_edge_case_rows())
    }


def test_empty_table(spark):
    assert find_simhash_components(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []

"""Tests for raking token weights to target marginals and sampling documents by those weights."""

import random
from collections import Counter
from itertools import product

import pytest

from secondbite.llm import queries
from secondbite.llm.mixing import (
    MixConfig,
    mix_to_targets,
    compute_mixing_decisions,
    rake_probabilities,
)
from secondbite.operators.skew import BROADCAST_ROWS_SETTING
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    sort_rows,
    with_conflicting_columns,
)

CELLS_SCHEMA = "source string, lang string, topic string, tokens long"
TARGETS = {
    "source": {"web": 2, "books": 1, "code": 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"food": 1, "law": 1},
}


def make_skewed_cells():
    rng = random.Random(0)
    return {cell: rng.randrange(500, 3000) for cell in product(*TARGETS.values())}


def collect_raked_probabilities(spark, cells, config):
    cells_df = spark.createDataFrame(
        [(*cell, tokens) for cell, tokens in cells.items()], CELLS_SCHEMA
    )
    return {
        row[:3]: row.probability
        for row in rake_probabilities(cells_df, config).collect()
    }


def compute_marginal_totals(weights, axis):
    totals = Counter()
    for cell, weight in weights:
        totals[cell[axis]] += weight
    return totals


def test_expected_tokens_match_all_three_marginals(spark):
    cells = make_skewed_cells()
    probabilities = collect_raked_probabilities(
        spark, cells, MixConfig(TARGETS, keep_share=0.5)
    )
    expected_tokens = [
        (cell, tokens * probabilities[cell]) for cell, tokens in cells.items()
    ]
    token_budget = 0.5 * sum(cells.values())
    assert all(0 < probability <= 1 for probability in probabilities.values())
    for axis, weights in enumerate(TARGETS.values()):
        target_totals = {
            value: token_budget * weights[value] / sum(weights.values())
            for value in weights
        }
        assert compute_marginal_totals(expected_tokens, axis) == pytest.approx(
            target_totals, rel=1e-4
        )


def test_fully_samples_undersized_source_and_excludes_unlisted_source(spark):
    cells = {("web", "en", "a"): 900, ("books", "en", "a"): 50, ("spam", "en", "a"): 50}
    probabilities = collect_raked_probabilities(
        spark, cells, MixConfig({"source": {"web": 1, "books": 1, "absent": 5}})
    )
    assert list(map(probabilities.get, cells)) == pytest.approx([0.5, 1, 0])


def test_distributed_raking_matches_single_process_raking(spark, configure, caplog):
    config = MixConfig(TARGETS, keep_share=0.7, max_sweeps=2)
    single_process_result = collect_raked_probabilities(
        spark, make_skewed_cells(), config
    )
    assert "still moved" in caplog.text
    configure(BROADCAST_ROWS_SETTING, "5")
    assert collect_raked_probabilities(
        spark, make_skewed_cells(), config
    ) == pytest.approx(single_process_result)


def test_sample_matches_targets_regardless_of_partitioning(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(1 + id % 17)) AS text",
        "elt(int(1 + least(id % 5, 2)), 'books', 'code', 'web') AS source",
        "if(id % 7 < 5, 'en', 'fr') AS lang",
        "if(id % 3 = 0, 'law', 'food') AS subject",
    )
    config = MixConfig(TARGETS, keep_share=0.3, topic_column="subject")
    sample = mix_to_targets(docs, config).collect()
    sampled_tokens = [(row[2:], len(split_words(row.text))) for row in sample]
    total = sum(tokens for _, tokens in sampled_tokens)
    assert total == pytest.approx(0.3 * 9 * 30_000, rel=0.03)
    for axis, weights in enumerate(TARGETS.values()):
        for value, tokens in compute_marginal_totals(sampled_tokens, axis).items():
            assert tokens / total == pytest.approx(
                weights[value] / sum(weights.values()), abs=0.02
            )
    assert sorted(mix_to_targets(docs.repartition(5), config).collect()) == sorted(
        sample
    )


def test_mixing_handles_edge_cases(spark):
    docs = with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    rows = compute_mixing_decisions(docs).collect()
    assert sort_rows((row.doc_id, row.n_tokens) for row in rows) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text in make_edge_case_rows()
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert {row.source for row in rows} == {"", "web", "books"}
    full_sample = mix_to_targets(docs, MixConfig(keep_share=1.0))
    assert full_sample.columns == docs.columns
    assert sort_rows(full_sample.collect()) == sort_rows(
        row for row in docs.collect() if split_words(row.text)
    )


def test_empty_table(spark):
    assert mix_to_targets(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [{"keep_share": 0}, {"targets": {"year": {}}}, {"targets": {"lang": {"en": -1}}}],
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        MixConfig(**wrong)


def test_source_mix_query_flattens_token_distribution(spark, larger_folder):
    rows = queries.source_mix(spark, larger_folder).collect()
    token_budget = sum(row.n_tokens for row in rows) / 2
    for axis in (1, 2, 3):
        available_tokens = compute_marginal_totals(
            [(row, row.n_tokens) for row in rows], axis
        )
        expected_tokens = compute_marginal_totals(
            [(row, row.n_tokens * row.probability) for row in rows], axis
        )
        rates = [
            expected_tokens[v] / available_tokens[v] ** 0.5
            for v in available_tokens
            if expected_tokens[v] < 0.99 * available_tokens[v]
        ]
        assert sum(expected_tokens.values()) == pytest.approx(token_budget, rel=1e-3)
        assert min(rates) == pytest.approx(max(rates), rel=0.02)

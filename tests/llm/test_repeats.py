"""Tests for substring deduplication with byte-level suffix arrays and word-level suffix trees."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from secondbite.llm import queries
from secondbite.llm.suffix_array import build_suffix_array
from secondbite.llm.suffix_array_dedup import remove_repeated_bytes
from secondbite.llm.suffix_tree_dedup import remove_repeated_words
from tests.llm.brute_force import remove_repeated_spans, split_words
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)


def expected_byte_dedup(rows, window_size):
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return list(remove_repeated_spans(sequences, window_size, within_document=False))


def expected_word_dedup(rows, window_size):
    sequences = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    return list(remove_repeated_spans(sequences, window_size, within_document=True))


def collect_normalized_rows(result, to_units):
    return sort_rows(
        (
            doc_id,
            size,
            [tuple(span) for span in removed_spans],
            list(to_units(retained)),
        )
        for doc_id, size, removed_spans, retained in result.collect()
    )


def make_repeated_phrase_rows():
    """Return rows that embed a shared phrase in random text from a three-word vocabulary."""
    rng = random.Random(0)
    phrase = generate_text(0, 12)
    return [
        (
            rng.randrange(70),
            f"{generate_text(n, rng.randrange(30), 3)} {phrase} {generate_text(-n, 9, 3)}",
        )
        for n in range(80)
    ]


@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from(b"\x00a\xff"), max_size=200).map(bytes)
)
@settings(max_examples=500, deadline=None)
def test_suffix_array_sorts_suffixes(text):
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


@pytest.mark.parametrize(
    "text", [b"a" * 900, b"ab" * 700, b"a" + b"b" * 800, b"abb" * 300 + b"c"]
)
def test_suffix_array_handles_periodic_texts(text):
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_byte_dedup_handles_edge_cases(spark):
    result = remove_repeated_bytes(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    assert collect_normalized_rows(result, bytes) == sort_rows(
        expected_byte_dedup(make_edge_case_rows(), 50)
    )


def test_word_dedup_handles_edge_cases(spark):
    result = remove_repeated_words(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows()))
    )
    assert collect_normalized_rows(result, split_words) == sort_rows(
        expected_word_dedup(make_edge_case_rows(), 20)
    )


def test_byte_dedup_is_exact_when_groups_exceed_suffix_array_limit(
    spark, large_data_plans
):
    result = remove_repeated_bytes(
        create_documents_df(spark, make_repeated_phrase_rows()), 23, array_bytes=400
    )
    assert collect_normalized_rows(result, bytes) == sort_rows(
        expected_byte_dedup(make_repeated_phrase_rows(), 23)
    )


def test_word_dedup_is_exact_when_hot_prefixes_are_extended(spark):
    result = remove_repeated_words(
        create_documents_df(spark, make_repeated_phrase_rows()), 6, subtree_leaves=3
    )
    assert collect_normalized_rows(result, split_words) == sort_rows(
        expected_word_dedup(make_repeated_phrase_rows(), 6)
    )


def test_ignores_repeats_below_min_length_or_spanning_document_boundaries(spark):
    rows = [(1, "a b c"), (2, "d e f g"), (3, "b c d e"), (4, "x d e\tf\ny")]
    result = remove_repeated_words(create_documents_df(spark, rows, 1), 3)
    retained_texts = dict(result.select("doc_id", "kept").collect())
    assert retained_texts == {1: "a b c", 2: "d e f g", 3: "b c d e", 4: "x \ny"}


def test_dedup_handles_very_long_periodic_texts(spark):
    docs = create_documents_df(
        spark, [(1, "ha " * 300_000), (2, "oh " + "ha " * 300_000)]
    )
    assert collect_normalized_rows(remove_repeated_words(docs), split_words) == [
        (1, 300_000, [(1, 300_000)], ["ha"]),
        (2, 300_001, [(1, 300_001)], ["oh"]),
    ]
    modified_docs = remove_repeated_bytes(docs).filter("size(removed) > 0")
    assert collect_normalized_rows(modified_docs, bytes) == [
        (2, 900_003, [(2, 900_003)], [*b"oh"])
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_table(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []


def test_queries_match_brute_force(spark, folder):
    def sum_span_lengths(spans):
        return sum(end - start for start, end in spans)

    rows = queries.read_documents(spark, folder).select("doc_id", "text").collect()
    assert sort_rows(
        queries.repeated_byte_removal(spark, folder).collect()
    ) == sort_rows(
        (
            doc_id,
            size,
            sum_span_lengths(spans),
            len(spans),
            hashlib.sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, spans, retained in expected_byte_dedup(rows, 50)
    )
    assert sort_rows(
        queries.repeated_word_removal(spark, folder).collect()
    ) == sort_rows(
        (
            doc_id,
            size,
            sum_span_lengths(spans),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, size, spans, retained in expected_word_dedup(rows, 20)
    )

"""Tests for chunked BPE and the binary token store, using the tokenizers library as the reference."""

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from secondbite.llm import buffers, chunked_bpe, queries
from secondbite.llm.chunked_bpe import BYTE_BPE_FILE
from secondbite.llm.perfect_hash import PerfectHash
from secondbite.llm.rows import select_keyed_texts
from secondbite.llm.token_store import (
    WORD_BPE_FILE,
    TokenStore,
    fetch_tokens,
    read_stored_keys,
    write_token_store,
)
from secondbite.llm.tokenizer import Encoder
from tests.llm.brute_force import nulls_last_key
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_conflicting_columns,
)

REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for name in (BYTE_BPE_FILE, WORD_BPE_FILE)
}
ENCODERS = {name: Encoder(name) for name in REFERENCE_TOKENIZERS}

FRAGMENTS = [
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\N{EM SPACE}",
        "\x85",
        "\x1c",
        "\x00",
        "'",
        "s",
        "'ll",
    ],
    *[
        "the",
        "A",
        "ing",
        "é",
        "e",
        "\N{COMBINING ACUTE ACCENT}",
        "Σ",
        "İ",
        "7",
        "42",
        ".",
        ",",
    ],
    *["漢", "🙂", "<|endoftext|>", "<|startoftext|>", "<|"],
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


def get_reference_token_ids(text, name=BYTE_BPE_FILE):
    return REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(encoder, text, split_points):
    bounds = [0, *sorted(split_points), len(text)]
    ids, offsets = encoder.encode(
        pa.array([text[start:end] for start, end in zip(bounds, bounds[1:])])
    )
    doc_offsets = offsets[[0, -1]]
    return chunked_bpe.repair_chunk_boundaries(
        ids, doc_offsets, np.setdiff1d(offsets, doc_offsets), encoder
    )[0].tolist()


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
@given(st.lists(edge_case_texts | st.none(), max_size=4))
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_reference(name, texts):
    token_ids = buffers.to_list_array(
        *ENCODERS[name].encode(pa.array(texts, pa.string()))
    )
    assert token_ids.to_pylist() == [
        get_reference_token_ids(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
def test_ascii_words_skip_per_word_fallback(name, monkeypatch):
    # The words are synthetic test data.
    rng = random.Random(3)
    text = " ".join(
        "".join(rng.choices("theQXzing", k=rng.randint(1, 30))) for _ in range(1200)
    )
    encoder = Encoder(name)
    monkeypatch.setattr(
        encoder, "_tokenize", lambda words: pytest.fail(f"{words} went singly")
    )

    assert encoder.encode(pa.array([text]))[0].tolist() == get_reference_token_ids(
        text, name
    )


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
def test_words_with_accents_or_trailing_punctuation_skip_per_word_fallback(
    name, monkeypatch
):
    # The words are synthetic test data.
    rng = random.Random(4)
    words = [
        "".join(rng.choices("thÉéçñßŁŸжЁ", k=rng.randint(1, 9))) for _ in range(1200)
    ]
    separators = " \n" if name == WORD_BPE_FILE else " "
    text = "".join(
        f"{rng.choice(separators)}{word}a{rng.choice(['', '?!', '):'])}"
        for word in words
    )
    encoder, fallback_words = Encoder(name), []
    tokenize = encoder._tokenize
    monkeypatch.setattr(
        encoder,
        "_tokenize",
        lambda batch: fallback_words.extend(batch) or tokenize(batch),
    )

    assert encoder.encode(pa.array([text]))[0].tolist() == get_reference_token_ids(
        text, name
    )
    assert {word.as_py() for word in fallback_words} == {b"?!", b"):"}


@pytest.mark.parametrize("name", REFERENCE_TOKENIZERS)
def test_all_one_and_two_byte_characters_match_reference(name):
    texts = [
        f"{c} a{c} {c}{c}b\n{c}'s{c}a-{c}\n\nA{c}'d" for c in map(chr, range(0x800))
    ]
    token_ids = buffers.to_list_array(*ENCODERS[name].encode(pa.array(texts)))
    assert token_ids.to_pylist() == [
        get_reference_token_ids(text, name) for text in texts
    ]


def test_encoder_handles_slot_collisions_and_oversized_words(monkeypatch):
    monkeypatch.setattr("secondbite.llm.tokenizer._SLOTS", 7)
    suffixes = ["", "\x00", "b", "b" * 256, "é" * 40]
    text = " ".join(
        "a" * length + suffix for length in range(1, 30) for suffix in suffixes
    )
    encoder = Encoder(BYTE_BPE_FILE)
    for _ in range(3):
        assert encoder.encode(pa.array([text]))[0].tolist() == get_reference_token_ids(
            text
        )


@given(edge_case_texts, st.lists(st.integers(0, 80), max_size=6))
@settings(max_examples=500, deadline=None)
def test_boundary_repair_handles_arbitrary_split_points(text, split_points):
    assert encode_in_chunks(
        ENCODERS[BYTE_BPE_FILE], text, split_points
    ) == get_reference_token_ids(text)


def test_boundary_repair_window_expands_to_cover_shifted_tokens(tmp_path):
    # Use a synthetic vocabulary with no split regex, so a chunk boundary shifts all subsequent tokens.
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "aa": 2}, [("a", "a")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(str(tmp_path / "pairs.json"))
    text = "b" * 9 + "a" * 200 + "b" * 300
    encoder = Encoder(str(tmp_path / "pairs.json"))
    assert encode_in_chunks(encoder, text, [12]) == tokenizer.encode(text).ids


def test_insertion_changes_only_adjacent_chunks():
    def get_distinct_chunks(*texts):
        return {
            *chunked_bpe.split_content_defined_chunks(
                *buffers.flatten_texts(pa.array(texts)), 64
            )[1]
        }

    text = generate_text(1, 3000)
    assert len(get_distinct_chunks(text)) > 100
    assert (
        len(
            get_distinct_chunks(text)
            - get_distinct_chunks("another", f"{text[:999]} inserted {text[999:]}")
        )
        <= 3
    )


def test_each_shared_chunk_has_one_source(spark):
    rows = [
        (n, f"{generate_text(n, 50)} {generate_text(0, 400)}") for n in range(1, 6)
    ] + [(6, generate_text(9, 400))]
    occurrences = chunked_bpe.find_shared_chunks(
        select_keyed_texts(create_documents_df(spark, rows)), 64
    ).collect()
    sources = [row.chunk for row in occurrences if row.is_source]
    assert len(sources) == len({row.chunk for row in occurrences}) > 20
    assert {row.id for row in occurrences} == {1, 2, 3, 4, 5}


def test_bpe_round_trips_edge_case_rows(spark, large_data_plans):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    actual = chunked_bpe.decode(chunked_bpe.encode(docs_df, chunk_bytes=32)).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, get_reference_token_ids(text), text or "")
        for doc_id, text in make_edge_case_rows()
    )


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = random.Random(0)
    id_lists = [
        [rng.randrange(limit) for _ in range(30)] for limit in (256, 50_257, 60_000) * 5
    ]
    rows = [(ids, "old") for ids in [*id_lists, None]]
    decoded_df = chunked_bpe.decode(
        spark.createDataFrame(rows, "ids array<int>, text string")
    )
    expected = [
        REFERENCE_TOKENIZERS[BYTE_BPE_FILE].decode(ids, skip_special_tokens=False)
        for ids in [*id_lists, []]
    ]
    assert [row.text for row in decoded_df.collect()] == expected


def test_encode_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        chunked_bpe.encode(create_documents_df(spark, []), WORD_BPE_FILE)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_perfect_and_minimal(count):
    keys = np.column_stack(
        [np.arange(count) // 3 * 2**40 - 2**50, np.arange(count) % 3]
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 4 * count + 256


def test_token_store_round_trips_edge_case_rows(spark, tmp_path):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows())
    )
    store_path = str(tmp_path / "a store")
    write_token_store(
        docs_df, store_path, end_id=2, shard_bytes=2000, keys_per_index_part=2
    )
    store = TokenStore(store_path)
    rows = (
        fetch_tokens(store, read_stored_keys(spark, store)).orderBy("start").collect()
    )

    expected = [
        (doc_id, [*get_reference_token_ids(text, WORD_BPE_FILE), 2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.ids) for row in rows) == sort_rows(expected)
    assert [row.doc_id for row in rows] == sorted(
        (row[0] for row in expected), key=nulls_last_key
    )
    assert [row.start for row in rows] == np.cumsum([0, *(len(r.ids) for r in rows)])[
        :-1
    ].tolist()
    shards = sorted(Path(store_path, "payload").iterdir())
    payload = np.frombuffer(b"".join(map(Path.read_bytes, shards)), "<u2")
    assert len(shards) > 8 and payload.tolist() == [
        token_id for row in rows for token_id in row.ids
    ]

    assert all(store.get(row.doc_id, row["copy"]).tolist() == row.ids for row in rows)
    assert all(store.get(missing_id) is None for missing_id in range(100, 600))
    lookup_keys_df = spark.createDataFrame([(4,), (4,), (999,)], "doc_id long")
    assert [row.doc_id for row in fetch_tokens(store, lookup_keys_df).collect()] == [
        4,
        4,
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, store_path, end_id=2)


def test_token_store_supports_ids_above_uint16_and_detects_truncated_shard(
    spark, tmp_path
):
    store = write_token_store(
        create_documents_df(spark, [(1, "one")]), str(tmp_path), end_id=70_000
    )
    assert store.get(1).tolist() == [
        *get_reference_token_ids("one", WORD_BPE_FILE),
        70_000,
    ]
    # Truncate the shard to simulate corruption.
    next(Path(tmp_path, "payload").iterdir()).write_bytes(b"1234")
    with pytest.raises(OSError, match="shorter"):
        store.get(1)


def test_empty_table(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    store = write_token_store(empty_df, str(tmp_path), end_id=2)
    assert (
        fetch_tokens(store, read_stored_keys(spark, store)).collect() == []
        and store.get(1) is None
    )
    assert chunked_bpe.decode(chunked_bpe.encode(empty_df)).collect() == []


def test_queries_match_reference(spark, folder):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = sorted(
        queries.read_documents(spark, folder).select("doc_id", "text").collect()
    )
    assert sort_rows(queries.bpe_round_trip(spark, folder).collect()) == sort_rows(
        (
            n,
            len(get_reference_token_ids(text)),
            sha256_hex(",".join(map(str, get_reference_token_ids(text)))),
            sha256_hex(text or ""),
        )
        for n, text in rows
    )
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*get_reference_token_ids(text, WORD_BPE_FILE), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(
        queries.token_store_round_trip(spark, folder).collect()
    ) == sort_rows(expected)

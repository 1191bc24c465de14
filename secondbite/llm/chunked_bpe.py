"""Byte-level BPE that encodes text shared by several documents only once.

Texts are split by content-defined chunking with a rolling hash, so identical passages produce
identical chunks regardless of position. Chunks that occur in multiple documents are encoded once,
and their token ids are joined back to those documents. A chunk boundary can split a token, so each
boundary is re-encoded in a window that expands until it matches the token ids on both sides.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct
from pyspark.sql.types import StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from secondbite.llm import buffers
from secondbite.llm.rows import (
    ROW_KEY,
    broadcast_with_code,
    select_keyed_texts,
    sparse_join,
    materialize_to_parquet,
    valid_utf8_text,
)
from secondbite.llm.tokenizer import Encoder, id_type
from secondbite.operators.skew import lookup_join, salted_join

BYTE_BPE_FILE = "byte_bpe_50k.json"

_HASH_WINDOW_BYTES = 16


def encode(
    docs: DataFrame,
    tokenizer_file: str = BYTE_BPE_FILE,
    chunk_bytes: int = 512,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row.

    If ``decoded`` is set, the same tasks also add the ``text`` column that ``decode`` would return.

    ``chunk_bytes`` is the target chunk size and does not affect the result. A null or empty text
    has no ids. Duplicate rows and rows with a null or non-unique ``doc_id`` are all encoded. Other
    columns are ignored, and empty input returns an empty result.
    """
    encoder = _broadcast_lossless_encoder(docs.sparkSession, tokenizer_file)
    texts = select_keyed_texts(docs.select("doc_id", valid_utf8_text().alias("text")))
    chunk_refs = find_shared_chunks(texts, chunk_bytes)
    encoded_chunks = materialize_to_parquet(
        _encode_shared_chunks(texts, chunk_refs, encoder, chunk_bytes), "chunk-ids"
    )
    reusable_chunks = (
        salted_join(chunk_refs, encoded_chunks, ["chunk"])
        .groupBy(*ROW_KEY)
        .agg(collect_list(struct("chunk", "ids")).alias("reusable"))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches_by_text_size(batches):
            ids = buffers.to_list_array(
                *_assemble_token_ids(batch, encoder.value, chunk_bytes)
            )
            encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
            yield _with_decoded_text(encoded, encoder.value) if decoded else encoded

    texts_with_chunks = sparse_join(texts, reusable_chunks, ROW_KEY, "left", chunk_refs)
    schema = "doc_id long, ids array<int>"
    return texts_with_chunks.mapInArrow(
        encode_batches, f"{schema}, text string" if decoded else schema
    )


def decode(encoded: DataFrame, tokenizer_file: str = BYTE_BPE_FILE) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``text`` column, replacing any existing one.

    As in the ``tokenizers`` library, unknown ids are skipped and invalid UTF-8 bytes become
    U+FFFD. A null list decodes to an empty string, and a null id is treated as unknown.
    """
    encoder = _broadcast_lossless_encoder(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offsets = buffers.flatten_lists(batch["ids"])[1][:-1]
            for start, end in pairwise(
                buffers.find_run_offsets(4 * row_offsets // buffers.SLICE_BYTES)
            ):
                yield _with_decoded_text(batch[start:end], encoder.value)

    encoded = encoded.drop("text")
    schema = StructType([*encoded.schema, StructField("text", StringType())])
    return encoded.mapInArrow(decode_batches, schema)


def find_shared_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return one row per document and ``chunk`` hash, for chunks found in multiple documents.

    ``texts`` comes from ``select_keyed_texts``. ``is_source`` marks the single document from which
    the chunk is encoded. Only hashes are shuffled, not text.
    """

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches_by_text_size(batches):
            data, offsets = buffers.flatten_texts(batch["text"])
            boundaries, hashes = split_content_defined_chunks(
                data, offsets, chunk_bytes
            )
            rows = batch.select(ROW_KEY).take(
                buffers.find_segment_ids(offsets, boundaries[:-1])
            )
            yield rows.append_column("chunk", pa.array(hashes))

    chunk_refs = materialize_to_parquet(
        texts.mapInArrow(hash_chunks, "id long, text_hash long, chunk long"), "chunks"
    )
    id_ranges = chunk_refs.groupBy("chunk").agg(
        F.min("id").alias("source"), F.max("id").alias("last")
    )
    shared_chunks = materialize_to_parquet(
        id_ranges.filter("source < last").drop("last"), "shared-chunks"
    )
    shared_refs = lookup_join(chunk_refs, shared_chunks, "chunk")
    shared_refs = shared_refs.select(
        "chunk", *ROW_KEY, (col("id") == col("source")).alias("is_source")
    )
    return materialize_to_parquet(shared_refs.distinct(), "chunk-uses")


def split_content_defined_chunks(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at UTF-8 character boundaries and return the chunk offsets and hashes.

    A boundary depends only on the few preceding bytes, so an edit does not move distant boundaries.
    """
    window_hashes = buffers.rolling_hashes(data[:-1], _HASH_WINDOW_BYTES)
    boundaries = (
        np.flatnonzero(window_hashes <= np.uint64((2**64 - 1) // chunk_bytes))
        + _HASH_WINDOW_BYTES
    )
    within_text = (
        boundaries - offsets[buffers.find_segment_ids(offsets, boundaries)]
        >= _HASH_WINDOW_BYTES
    )
    boundaries = boundaries[within_text & (data[boundaries] & 0xC0 != 0x80)]
    # Enforce a minimum spacing, or periodic text would be split at every repetition.
    boundaries = np.union1d(
        boundaries[np.diff(boundaries, prepend=0) >= _HASH_WINDOW_BYTES], offsets
    )
    chunks = (data[start:end] for start, end in pairwise(boundaries.tolist()))
    return boundaries, np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64).view(
        np.int64
    )


def repair_chunk_boundaries(
    ids: np.ndarray, offsets: np.ndarray, boundaries: np.ndarray, encoder: Encoder
) -> tuple[np.ndarray, np.ndarray]:
    """Re-encode around ``boundaries`` so separately encoded segments match the full-text encoding.

    A sequence is the BPE encoding of its text if and only if each adjacent token pair is the
    encoding of its own text. A window is therefore consistent with its context once re-encoding
    preserves its first and last ids. Windows end only where truncation cannot affect how the split
    pattern matches.
    """
    is_restart_point = np.append(encoder.can_restart[ids], True)
    is_restart_point[offsets] = True
    restart_points = np.flatnonzero(is_restart_point)
    boundary_rows = buffers.find_segment_ids(offsets, boundaries)
    window_radius = 2
    while True:
        window_starts = restart_points.take(
            np.searchsorted(restart_points, boundaries) - window_radius, mode="clip"
        )
        window_ends = restart_points.take(
            np.searchsorted(restart_points, boundaries, "right") + window_radius - 1,
            mode="clip",
        )
        starts, ends, rows = buffers.merge_spans(
            np.maximum(window_starts, offsets[boundary_rows]),
            np.minimum(window_ends, offsets[boundary_rows + 1]),
            boundary_rows,
        )
        old_ids = ids[buffers.concat_ranges(starts, ends - starts)]
        new_ids, new_offsets = encoder.encode(
            encoder.spell(old_ids, buffers.lengths_to_offsets(ends - starts))
        )
        start_matches = (starts == offsets[rows]) | (
            new_ids[new_offsets[:-1]] == ids[starts]
        )
        end_matches = (ends == offsets[rows + 1]) | (
            new_ids[new_offsets[1:] - 1] == ids[ends - 1]
        )
        if (start_matches & end_matches).all():
            break
        window_radius *= 2

    # Interleave unchanged ranges with the re-encoded windows, whose ids are appended after ``ids``.
    range_starts = np.append(0, np.column_stack([len(ids) + new_offsets[:-1], ends]))
    range_ends = np.append(
        np.column_stack([starts, len(ids) + new_offsets[1:]]), len(ids)
    )
    offset_shifts = buffers.lengths_to_offsets(np.diff(new_offsets) - (ends - starts))
    repaired_ids = np.concatenate([ids, new_ids])[
        buffers.concat_ranges(range_starts, range_ends - range_starts)
    ]
    return (
        repaired_ids,
        offsets + offset_shifts[np.searchsorted(rows, np.arange(len(offsets)))],
    )


def _broadcast_lossless_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    encoder = Encoder(tokenizer_file)
    if not encoder.is_lossless:
        raise ValueError(f"{tokenizer_file} is not plain byte-level BPE")
    return broadcast_with_code(spark, encoder)


def _with_decoded_text(batch: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    ids, offsets = buffers.flatten_lists(batch["ids"])
    decoded_bytes = encoder.spell(ids.fill_null(-1).to_numpy(), offsets).to_pylist()
    texts = [text.decode(errors="replace") for text in decoded_bytes]
    return batch.append_column("text", pa.array(texts, pa.string()))


def _encode_shared_chunks(
    texts: DataFrame, chunk_refs: DataFrame, encoder: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Return the packed token ``ids`` of each shared ``chunk``."""

    def encode_source_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in buffers.split_batches_by_text_size(batches):
            data, offsets = buffers.flatten_texts(batch["text"])
            boundaries, hashes = split_content_defined_chunks(
                data, offsets, chunk_bytes
            )
            indices = np.unique(buffers.find_indices(batch["wanted"].flatten(), hashes))
            chunks = buffers.extract_byte_ranges(
                data, boundaries[indices], boundaries[indices + 1]
            )
            ids, id_offsets = encoder.value.encode(chunks)
            packed_ids = buffers.to_binary_array(
                ids.astype(id_type(encoder.value.id_count)), id_offsets
            )
            yield pa.record_batch({"chunk": hashes[indices], "ids": packed_ids})

    source_refs = chunk_refs.filter("is_source")
    chunks_by_source = source_refs.groupBy(*ROW_KEY).agg(
        collect_list("chunk").alias("wanted")
    )
    source_texts = sparse_join(
        texts.drop("doc_id"), chunks_by_source, ROW_KEY, "inner", source_refs
    )
    encoded = source_texts.mapInArrow(encode_source_chunks, "chunk long, ids binary")
    # Deduplicate, since each row that shares the source's id emits the chunk.
    return encoded.distinct()


def _assemble_token_ids(
    batch: pa.RecordBatch, encoder: Encoder, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and offsets, reusing pre-encoded chunks and encoding the remaining text."""
    cached_chunks = batch["reusable"].flatten()
    if len(cached_chunks) == 0:
        return encoder.encode(batch["text"])
    packed_ids, packed_offsets = buffers.flatten_texts(cached_chunks.field("ids"))
    id_dtype = id_type(encoder.id_count)
    cached_ids = packed_ids.view(id_dtype).astype("i4")
    cached_offsets = packed_offsets // id_dtype.itemsize

    data, offsets = buffers.flatten_texts(batch["text"])
    boundaries, hashes = split_content_defined_chunks(data, offsets, chunk_bytes)
    lookup_indices = buffers.find_indices(hashes, cached_chunks.field("chunk"))
    # Guard against hash collisions by reusing ids only if they decode to the chunk's bytes.
    decoded_bytes = encoder.spell(cached_ids, cached_offsets).take(
        pa.array(lookup_indices, mask=lookup_indices < 0)
    )
    is_cached = np.asarray(
        pc.equal(decoded_bytes, buffers.to_binary_array(data, boundaries)).fill_null(
            False
        )
    )

    run_keys = np.where(is_cached, np.arange(len(hashes)), -1)
    run_offsets = buffers.find_run_offsets(
        buffers.find_segment_ids(offsets, boundaries[:-1]), run_keys
    )
    boundaries = boundaries[run_offsets]
    lookup_indices = lookup_indices[run_offsets[:-1]]
    is_cached = is_cached[run_offsets[:-1]]
    newly_encoded = encoder.encode(
        buffers.to_binary_array(data, boundaries).filter(~is_cached)
    )
    lookup_indices[~is_cached] = len(cached_chunks) + np.arange(
        np.count_nonzero(~is_cached)
    )
    id_lists = pa.concat_arrays(
        [
            buffers.to_list_array(cached_ids, cached_offsets),
            buffers.to_list_array(*newly_encoded),
        ]
    )

    ids, segment_offsets = buffers.flatten_lists(id_lists.take(lookup_indices))
    text_offsets = segment_offsets[np.searchsorted(boundaries, offsets)]
    inner_boundaries = np.setdiff1d(segment_offsets, text_offsets)
    return repair_chunk_boundaries(
        ids.to_numpy(), text_offsets, inner_boundaries, encoder
    )

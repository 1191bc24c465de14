"""Store token ids in raw binary shards, indexed by a minimal perfect hash of document keys.

A store is a folder containing:

- ``payload/*.bin``: raw little-endian token ids. Concatenated in file name order, the shards hold
  the corpus in ascending ``doc_id`` order.
- ``index/*.mph``: the index, hash-partitioned by key. Each file holds two 64-bit counts, the three
  arrays of a ``PerfectHash``, and one ``INDEX_RECORD_DTYPE`` record per slot, whose fingerprint is
  used to reject missing keys.
- ``keys``: a Parquet table of all keys, since the index does not store them.
- ``store.json``: the store metadata. It is written last, so a store without it is incomplete.

A key consists of a ``doc_id`` and a ``copy`` number, which is 0 unless rows share the id. Tasks
access the files through PyArrow, so the folder must be on a shared file system that it supports.
"""

import json
import math
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from xxhash import xxh64_intdigest

from secondbite.cluster import checkpoint, get_shuffle_partitions
from secondbite.llm import buffers
from secondbite.llm.perfect_hash import PerfectHash, compute_fingerprints
from secondbite.llm.rows import (
    NULL_ID,
    ROW_KEY,
    broadcast_with_code,
    select_keyed_texts,
    non_null_id,
    materialize_to_parquet,
    valid_utf8_text,
)
from secondbite.llm.tokenizer import Encoder, id_type
from secondbite.operators.skew import lookup_join
from secondbite.sources.versions import qualify_path

WORD_BPE_FILE = "word_bpe_49k.json"

# ``offset`` is a document's token offset within its shard; ``start`` is its global token offset.
LOCATION_COLUMNS = ["shard", "offset", "start", "n_tokens"]
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), *[(name, "<i8") for name in LOCATION_COLUMNS]]
)

_IDS_PER_READ = 1 << 20


class TokenStore:
    """Reader for point lookups in a completed store, without Spark. See ``fetch_tokens`` for bulk reads."""

    def __init__(self, folder: str):
        """Open the store at ``folder``, a URI or an absolute local path."""
        self.folder = folder
        with _open_input_file(f"{folder}/store.json") as file:
            metadata = json.loads(file.read())
        self.id_type = np.dtype(metadata["id_type"])
        self.index_parts = metadata["index_parts"]
        self._hashes: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if the key is missing.

        Once the index partition's perfect hash is cached, a lookup takes two small reads.
        """
        key = np.array([[NULL_ID if doc_id is None else doc_id, copy]], "<i8")
        # Matches Spark's xxhash64 of the two key columns.
        key_hash = xxh64_intdigest(
            key[:, 1].tobytes(), xxh64_intdigest(key[:, 0].tobytes(), 42)
        )
        _, records = self.locate((key_hash >> 1) % self.index_parts, key)
        return self.payload(records) if len(records) else None

    def locate(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys in one index partition and return the matches' indices and records."""
        with _open_input_file(_get_index_path(self.folder, partition_id)) as file:
            if partition_id not in self._hashes:
                num_words, num_levels = struct.unpack("<qq", file.read(16))
                array_specs = [
                    (num_words, "<u8"),
                    (num_levels, "<i8"),
                    (num_words, "<i8"),
                ]
                arrays = [
                    np.frombuffer(file.read(8 * size), dtype)
                    for size, dtype in array_specs
                ]
                self._hashes[partition_id] = PerfectHash(*arrays), file.tell()
            perfect_hash, records_offset = self._hashes[partition_id]

            slots = perfect_hash.slots(keys)
            candidates = np.flatnonzero(slots >= 0)
            if len(candidates) == 0:
                return candidates, np.empty(0, INDEX_RECORD_DTYPE)
            start_slot = slots[candidates].min()
            end_slot = slots[candidates].max() + 1
            file.seek(records_offset + start_slot * INDEX_RECORD_DTYPE.itemsize)
            records = np.frombuffer(
                file.read((end_slot - start_slot) * INDEX_RECORD_DTYPE.itemsize),
                INDEX_RECORD_DTYPE,
            )
        records = records[slots[candidates] - start_slot]
        is_match = records["fingerprint"] == compute_fingerprints(keys[candidates])
        return candidates[is_match], records[is_match]

    def payload(self, locations: np.ndarray | dict[str, np.ndarray]) -> np.ndarray:
        """Read and concatenate the token ids at ``locations``, coalescing adjacent reads."""
        shards = locations["shard"]
        offsets = locations["offset"]
        output_offsets = buffers.lengths_to_offsets(locations["n_tokens"])
        chunks = []
        for start, end in pairwise(
            buffers.find_run_offsets(shards, offsets - output_offsets[:-1])
        ):
            with _open_input_file(_get_shard_path(self.folder, shards[start])) as file:
                file.seek(offsets[start] * self.id_type.itemsize)
                chunks.append(
                    file.read(
                        (output_offsets[end] - output_offsets[start])
                        * self.id_type.itemsize
                    )
                )
        ids = np.frombuffer(b"".join(chunks), self.id_type)
        if len(ids) != output_offsets[-1]:
            raise OSError(f"a shard of {self.folder} is shorter than its index says")
        return ids


def read_stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return the ``doc_id`` and ``copy`` of every stored document."""
    return spark.read.parquet(f"{store.folder}/keys")


def fetch_tokens(store: TokenStore, keys: DataFrame, packed: bool = False) -> DataFrame:
    """Return the key, ``start``, ``n_tokens`` and ``ids`` for each row of ``keys`` in the store.

    ``copy`` defaults to 0 if the column is missing. With ``packed``, token ids are returned as
    binary (little-endian 32-bit integers) instead of as an array.
    """
    copy_col = (
        (col("copy") if "copy" in keys.columns else lit(0)).cast("long").alias("copy")
    )
    lookup_keys = keys.select(
        col("doc_id").cast("long"), non_null_id(), copy_col
    ).dropna(subset="copy")
    num_partitions = get_shuffle_partitions(keys)

    def locate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                buffers.find_run_offsets(batch["part"].to_numpy())
            ):
                key_batch = batch[start:end]
                match_indices, records = store.locate(
                    key_batch["part"][0].as_py(), _extract_keys(key_batch)
                )
                columns = {
                    name: key_batch[name].take(match_indices)
                    for name in ("doc_id", "copy")
                }
                yield pa.record_batch(
                    columns | {name: records[name] for name in LOCATION_COLUMNS}
                )

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_arrow = buffers.to_binary_array if packed else buffers.to_list_array
        for batch in batches:
            offsets = buffers.lengths_to_offsets(batch["n_tokens"].to_numpy())
            for start, end in pairwise(
                buffers.find_run_offsets(offsets[:-1] // _IDS_PER_READ)
            ):
                rows = batch[start:end]
                ids = store.payload(
                    {name: rows[name].to_numpy() for name in LOCATION_COLUMNS}
                )
                ids_array = to_arrow(
                    ids.astype("<i4"), offsets[start : end + 1] - offsets[start]
                )
                yield rows.drop_columns(["shard", "offset"]).append_column(
                    "ids", ids_array
                )

    location_schema = ", ".join(f"{name} long" for name in LOCATION_COLUMNS)
    ids_sql_type = "binary" if packed else "array<int>"
    return (
        _with_index_partition(lookup_keys, store.index_parts)
        .repartition(num_partitions, "part")
        .sortWithinPartitions("part")
        .mapInArrow(locate_keys, f"doc_id long, copy long, {location_schema}")
        .repartition(num_partitions, floor(col("start") / _IDS_PER_READ))
        .sortWithinPartitions("start")
        .mapInArrow(
            read_tokens,
            f"doc_id long, copy long, start long, n_tokens long, ids {ids_sql_type}",
        )
    )


def write_token_store(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str = WORD_BPE_FILE,
    shard_bytes: int = 1 << 28,
    keys_per_index_part: int = 100_000,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write a store to a new ``folder``.

    A null or empty text is stored as just ``end_id``. Rows sharing a ``doc_id``, including exact
    duplicates, are all stored as copies 0, 1 and so on, ordered by text hash. A null ``doc_id``
    sorts last. Documents are never split, so a shard may exceed ``shard_bytes``. Other columns are
    ignored, and empty input produces an empty store.

    Task retries are idempotent, and each file becomes visible only once it is complete.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    file_system, path = _resolve_file_system(folder)
    if file_system.get_file_info(FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    encoder = Encoder(tokenizer_file)
    token_dtype = id_type(max(encoder.id_count, end_id + 1))

    broadcast_encoder = broadcast_with_code(spark, encoder)
    shard_locations = _write_shards(
        docs, folder, broadcast_encoder, token_dtype.type(end_id), shard_bytes
    )
    locations = materialize_to_parquet(
        _with_start_and_copy(shard_locations), "token-locations"
    )
    num_index_partitions = max(1, math.ceil(locations.count() / keys_per_index_part))
    _write_index(locations, folder, num_index_partitions)
    locations.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    with _create_file_atomically(f"{folder}/store.json") as file:
        metadata = {
            "id_type": token_dtype.str,
            "index_parts": num_index_partitions,
            "end_id": end_id,
        }
        file.write(json.dumps(metadata).encode())
    return TokenStore(folder)


def _write_shards(
    docs: DataFrame,
    folder: str,
    encoder: Broadcast,
    end_id: np.integer,
    shard_bytes: int,
) -> DataFrame:
    """Write the payload shards and return each document's location within its shard."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        bytes_written = 0
        for batch in buffers.split_batches_by_text_size(
            batches, min(shard_bytes, 2 * buffers.SLICE_BYTES)
        ):
            ids, offsets = encoder.value.encode(batch["text"])
            payload = np.insert(ids.astype(end_id.dtype), offsets[1:], end_id)
            shard_id = (
                TaskContext.get().partitionId() << 32 | bytes_written // shard_bytes
            )
            yield shard_id, batch.select(
                ["doc_id", "id"]
            ), payload, offsets + np.arange(len(offsets))
            bytes_written += payload.nbytes

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, chunks in groupby(
            encode_batches(batches), lambda chunk: chunk[0]
        ):
            row_count = token_count = 0
            with _create_file_atomically(_get_shard_path(folder, shard_id)) as file:
                for _, keys, payload, offsets in chunks:
                    file.write(payload)
                    locations = {
                        "shard": np.full(len(keys), shard_id),
                        "row": row_count + np.arange(len(keys)),
                        "offset": token_count + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        {"doc_id": keys["doc_id"], "id": keys["id"], **locations}
                    )
                    row_count, token_count = row_count + len(keys), token_count + len(
                        payload
                    )

    texts = select_keyed_texts(docs.select("doc_id", valid_utf8_text().alias("text")))
    # Use the input partition id as the last range key so even duplicate rows spread across tasks.
    texts = texts.withColumn("origin", spark_partition_id())
    partitioned = texts.repartitionByRange(
        get_shuffle_partitions(docs), *ROW_KEY, "origin"
    )
    schema = "doc_id long, id long, shard long, row long, offset long, n_tokens long"
    return materialize_to_parquet(
        partitioned.sortWithinPartitions(*ROW_KEY).mapInArrow(write_partition, schema),
        "token-shards",
    )


def _with_start_and_copy(shard_locations: DataFrame) -> DataFrame:
    """Add each document's global token offset (``start``) and ``copy`` number.

    The unpartitioned window for the running totals processes only one row per shard.
    """
    aggregations = [F.sum("n_tokens").alias("ids"), count("*").alias("rows")]
    shard_sizes = shard_locations.groupBy("shard").agg(*aggregations)
    window = Window.orderBy("shard")
    shard_offsets = {
        name: F.sum(name).over(window) - col(name) for name in ("ids", "rows")
    }
    numbered = lookup_join(
        shard_locations, checkpoint(shard_sizes.withColumns(shard_offsets)), "shard"
    ).withColumns(
        {"start": col("ids") + col("offset"), "row": col("rows") + col("row")}
    )
    row_bounds = numbered.groupBy("id").agg(
        F.min("row").alias("first"), F.max("row").alias("last")
    )
    joined = lookup_join(
        numbered, checkpoint(row_bounds.filter("first < last")), "id", "left"
    )
    copy_col = col("row") - coalesce("first", "row")
    return joined.select("doc_id", "id", copy_col.alias("copy"), *LOCATION_COLUMNS)


def _write_index(locations: DataFrame, folder: str, num_index_partitions: int) -> None:
    def write_partition(partition: pa.Table, rows: pa.Table) -> pa.Table:
        keys = _extract_keys(rows)
        perfect_hash = PerfectHash.build(keys)
        slots = perfect_hash.slots(keys)
        records = np.empty(len(keys), INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = compute_fingerprints(keys)
        for name in LOCATION_COLUMNS:
            records[name][slots] = rows[name].to_numpy()
        with _create_file_atomically(
            _get_index_path(folder, partition["part"][0].as_py())
        ) as file:
            file.write(
                struct.pack("<qq", len(perfect_hash.words), len(perfect_hash.levels))
            )
            for array in (*perfect_hash, records):
                file.write(array.tobytes())
        return partition

    num_partitions = get_shuffle_partitions(locations)
    # Cogroup with every partition id so that empty index partitions also get a file.
    partition_ids = (
        locations.sparkSession.range(num_index_partitions)
        .toDF("part")
        .repartition(num_partitions, "part")
    )
    rows = _with_index_partition(locations, num_index_partitions).repartition(
        num_partitions, "part"
    )
    written_partitions = (
        partition_ids.groupBy("part")
        .cogroup(rows.groupBy("part"))
        .applyInArrow(write_partition, "part long")
    )
    written_partitions.write.format("noop").mode("append").save()


def _with_index_partition(df: DataFrame, num_index_partitions: int) -> DataFrame:
    return df.withColumn(
        "part", shiftrightunsigned(xxhash64("id", "copy"), 1) % num_index_partitions
    )


def _extract_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([rows["id"].to_numpy(), rows["copy"].to_numpy()])


def _get_shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/payload/{shard_id:016x}.bin"


def _get_index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index/{partition_id:08d}.mph"


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(location.removeprefix("file:"))


def _open_input_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(location)
    return file_system.open_input_file(path)


@contextmanager
def _create_file_atomically(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file unique to this attempt and rename it to ``location`` on success."""
    file_system, path = _resolve_file_system(location)
    parent = path.rpartition("/")[0]
    file_system.create_dir(parent)
    temp_path = f"{parent}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        yield file
    file_system.move(temp_path, path)

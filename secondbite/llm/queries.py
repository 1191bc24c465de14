"""Queries that run each corpus operator on a data directory's full tables with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic) and ``embeddings`` (vec_id, embedding, label). Where an operator returns full texts or id
lists, its query reports their sizes and digests.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from secondbite.cluster import make_scratch_path
from secondbite.llm import chunked_bpe, neighbours
from secondbite.llm.embedding_dedup import find_embedding_components
from secondbite.llm.mixing import compute_mixing_decisions
from secondbite.llm.pii import pseudonymize_text
from secondbite.llm.rows import materialize_to_parquet
from secondbite.llm.simhash import find_simhash_components
from secondbite.llm.suffix_array_dedup import remove_repeated_bytes
from secondbite.llm.suffix_tree_dedup import remove_repeated_words
from secondbite.llm.token_store import fetch_tokens, read_stored_keys, write_token_store
from secondbite.llm.toxicity import fit_toxicity, score_toxicity
from secondbite.sources.tables import table_path

PSEUDONYM_SECRET_SETTING = "spark.secondbite.pseudonymSecret"

_log = logging.getLogger(__name__)

# Java's \s matches ASCII whitespace. Putting it first rejects any other character in one check.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s++|(?<! ))"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with one row per document."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, which cover a subset of the documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors and their class labels."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or a public default meant only for testing."""
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_SECRET_SETTING
        )
    return secret or "public trial secret"


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and component at Hamming distance <= 3."""
    components = find_simhash_components(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    return chunked_bpe.encode(read_documents(spark, data_dir), decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as binary token shards, and fetch every document back through the index."""
    store = write_token_store(
        read_documents(spark, data_dir), make_scratch_path(spark, "tokens"), end_id=2
    )
    fetched = fetch_tokens(store, read_stored_keys(spark, store), packed=True)
    return fetched.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and report per-document statistics."""
    return remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        _count_removed_units().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 20 by inner product, for each id divisible by 20."""
    vectors = embeddings(spark, data_dir)
    index = materialize_to_parquet(neighbours.build_index(vectors), "vector-index")
    return neighbours.search(index, vectors.filter(col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and decision.

    The sample targets half of the tokens, with smoothed source proportions.
    """
    return compute_mixing_decisions(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels for testing.

    ``predicted`` compares the score with 0.3, and ``rejected`` with the per-language threshold.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(docs, labels(spark, data_dir).filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and report per-document statistics."""
    normalized_text = trim(regexp_replace("kept", _IRREGULAR_WHITESPACE_PATTERN, " "))
    return remove_repeated_words(read_documents(spark, data_dir), min_words=20).select(
        "doc_id",
        "n_words",
        _count_removed_units().alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and component within its label, at cosine similarity >= 0.93."""
    return find_embedding_components(embeddings(spark, data_dir), min_cosine=0.93)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the kinds and count of replaced values."""
    result = pseudonymize_text(col("text"), get_pseudonym_secret(spark))
    pseudonymized = read_documents(spark, data_dir).select(
        "doc_id", inline(array(result))
    )
    return pseudonymized.withColumn("n_replaced", size("kinds"))


def _count_removed_units() -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )

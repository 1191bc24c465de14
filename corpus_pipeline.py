"""Corpus preprocessing pipeline: filter, deduplicate, pseudonymize, mix and tokenize documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns,
including extra columns of any name. Empty input yields empty output, and text is never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from secondbite.llm import chunked_bpe, mixing, pii, queries, simhash, toxicity
from secondbite.llm.rows import materialize_to_parquet


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string, and a null language uses the pooled threshold.
    Duplicate rows are kept or dropped together, and document IDs do not affect the result.
    """
    model = toxicity.fit_toxicity(
        queries.read_documents(spark, sf_dir), queries.labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents connected by a SimHash Hamming distance of at most 3.

    Uses 3-word shingles and keeps the smallest ID (nulls last) in each connected component.
    Duplicate rows collapse to one row, as do all documents with no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in every row, preserving nulls and text length (and thus ``n_chars``)."""
    return pii.pseudonymize(docs, queries.get_pseudonym_secret(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    A null source or language is its own category. Documents with no words are dropped, and
    duplicate rows are kept or dropped together.
    """
    return mixing.mix_to_targets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id`` and byte-level BPE token ``ids`` for each row; null text has no tokens."""
    return chunked_bpe.encode(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs

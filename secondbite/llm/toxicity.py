"""Detect toxic documents with a convolutional classifier and per-language thresholds.

The network is trained on a bounded sample of the labelled documents. One fifth of the labelled
documents is held out and scored in full by Spark to calibrate the thresholds. Scores depend only on
the text; the language only determines which threshold applies.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from secondbite.cluster import checkpoint, create_small_dataframe
from secondbite.llm import buffers
from secondbite.llm.rows import (
    ROW_KEY,
    broadcast_with_code,
    select_keyed_texts,
    materialize_to_parquet,
    valid_utf8_text,
    text_or_empty,
)
from secondbite.llm.text_cnn import TextCnnConfig, TextCnn, train
from secondbite.operators.skew import lookup_join

_CALIBRATION_MODULUS = 5
# Thresholds are multiples of 1 / _NUM_SCORE_BINS.
_NUM_SCORE_BINS = 100
# Minimum number of documents per class required to calibrate a threshold.
_MIN_CALIBRATION_SAMPLES = 20


class ToxicityModel(NamedTuple):
    """A trained network, a ``lang`` to ``threshold`` lookup table and a fallback threshold."""

    network: TextCnn
    thresholds: DataFrame
    pooled_threshold: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.3,
    sample_rows: int = 20_000,
    sample_bytes: int = 32 << 20,
    max_text_bytes: int = 1 << 19,
    settings: TextCnnConfig = TextCnnConfig(),
) -> ToxicityModel:
    """Fit a model on the documents that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The training sample has at most ``sample_rows`` distinct, untruncated texts and ``sample_bytes``
    in total, with each limit split evenly between the classes. It is sampled by hash from texts of
    up to ``max_text_bytes`` bytes. Each language gets the threshold with the highest F1 on its
    calibration documents, with ties going to the one closest to ``default_threshold``. Languages
    with too few calibration documents fall back to the pooled threshold, then to the default.

    Null ids and labels are ignored, and a document with conflicting labels counts as toxic. If the
    labels have fewer than two classes, every score is the fraction of documents labelled toxic.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    valid_labels = checkpoint(
        valid_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    # Split by text hash so that duplicates of training texts cannot leak into the calibration set.
    is_calibration = pmod(xxhash64(text_or_empty()), lit(_CALIBRATION_MODULUS)) == 0

    train_docs = docs.filter(
        ~is_calibration & (octet_length(text_or_empty()) <= max_text_bytes)
    )
    network = train(
        *_sample_training_data(
            select_keyed_texts(train_docs), valid_labels, sample_rows, sample_bytes
        ),
        settings,
    )

    score = _build_score_column(docs.sparkSession, network)
    score_bin = least(floor(score * _NUM_SCORE_BINS), lit(_NUM_SCORE_BINS - 1)).alias(
        "step"
    )
    scored = materialize_to_parquet(
        docs.filter(is_calibration).select("doc_id", "lang", score_bin), "calibration"
    )
    counts = (
        lookup_join(scored, valid_labels, "doc_id")
        .groupBy("lang", "step", "toxic")
        .count()
    )
    return ToxicityModel(
        network,
        *calibrate_thresholds(
            materialize_to_parquet(counts, "score-counts"), default_threshold
        ),
    )


def calibrate_thresholds(
    counts: DataFrame, default_threshold: float
) -> tuple[DataFrame, float]:
    """Return the per-language thresholds and the threshold pooled over all languages.

    ``counts`` has a ``count`` per ``lang``, ``step`` and ``toxic``, where ``step`` is the score bin:
    the score in hundredths, rounded down.
    """
    pooled = _select_best_thresholds(
        counts.withColumn("lang", lit("")), default_threshold
    ).collect()
    by_language = _select_best_thresholds(
        counts.filter("lang IS NOT NULL"), default_threshold
    )
    return materialize_to_parquet(by_language, "thresholds"), (
        pooled[0].threshold if pooled else default_threshold
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, language ``threshold`` and ``rejected`` flag.

    Scores range from 0 to 1 and cover the full text without truncation. A null text is scored as an
    empty string. Rows scoring at or above the threshold are rejected. Null or unknown languages use
    the pooled threshold. Every row is scored, including duplicates and rows with a null ``doc_id``.
    Other columns are ignored, and empty input produces an empty result.
    """
    return _with_toxicity_predictions(docs, model).select(
        "row.doc_id", "score", "threshold", "rejected"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` rejects, leaving all columns unchanged."""
    return (
        _with_toxicity_predictions(docs, model).filter("NOT rejected").select("row.*")
    )


def _with_toxicity_predictions(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    score = _build_score_column(docs.sparkSession, model.network)
    df = docs.select(struct("*").alias("row"), "lang")
    df = lookup_join(df, model.thresholds, "lang", "left").select("*", "row.text")
    threshold = coalesce("threshold", lit(model.pooled_threshold))
    scored = df.select("row", score.alias("score"), threshold.alias("threshold"))
    return scored.withColumn("rejected", col("score") >= col("threshold"))


def _build_score_column(spark: SparkSession, network: TextCnn) -> Column:
    """Build a column that scores ``text``. The training sample size bounds the broadcast size."""
    broadcast_network = broadcast_with_code(spark, network)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            broadcast_network.value.scores(texts[batch])
            for batch in buffers.iter_text_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    # Mark the UDF nondeterministic so that the optimizer does not duplicate the call in filters.
    return score.asNondeterministic()(valid_utf8_text())


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, float]:
    """Return a bounded sample of texts and labels, and the toxic rate of all distinct labelled texts."""
    sizes = texts.select("doc_id", *ROW_KEY, octet_length("text").alias("bytes"))
    deduplicated = lookup_join(sizes, labels, "doc_id").groupBy("text_hash")
    deduplicated = deduplicated.agg(
        *[F.max(name).alias(name) for name in ("id", "bytes", "toxic")]
    )
    deduplicated = materialize_to_parquet(deduplicated, "labelled-texts")

    class_window = Window.partitionBy("toxic").orderBy("text_hash")
    class_dfs = [deduplicated.filter(col("toxic") == label) for label in (0, 1)]
    class_samples = [df.orderBy("text_hash").limit(max_rows // 2) for df in class_dfs]
    candidates = (
        class_samples[0].union(class_samples[1]).filter(col("bytes") <= max_bytes // 2)
    )
    candidates = candidates.withColumn(
        "bytes", F.sum("bytes").over(class_window)
    ).filter(f"bytes <= {max_bytes // 2}")
    sample_keys = candidates.select(*ROW_KEY, "toxic")
    sample_keys = create_small_dataframe(
        texts.sparkSession, sample_keys.collect(), sample_keys.schema
    )

    sample = texts.join(broadcast(sample_keys), ROW_KEY).select(
        "text_hash", "text", "toxic"
    )
    table = sample.distinct().toArrow().sort_by("text_hash")
    sample_texts = table["text"].combine_chunks()
    sample_labels = table["toxic"].to_numpy()
    # Free the text copies left by sorting, which would otherwise add to memory use during training.
    del table
    pa.default_memory_pool().release_unused()
    return sample_texts, sample_labels, deduplicated.agg(avg("toxic")).first()[0] or 0.0


def _select_best_thresholds(counts: DataFrame, default_threshold: float) -> DataFrame:
    def count_docs(label: int, min_bin: Column | int = 0) -> Column:
        condition = (col("toxic") == label) & (col("step") >= min_bin)
        return F.sum(when(condition, col("count")).otherwise(0))

    cutoff = col("cut")
    f1 = try_divide(
        2 * count_docs(1, cutoff),
        count_docs(1, cutoff) + count_docs(0, cutoff) + count_docs(1),
    )
    candidates = (
        counts.withColumn("cut", explode(sequence(lit(1), lit(_NUM_SCORE_BINS - 1))))
        .groupBy("lang", "cut")
        .agg(f1.alias("f1"), least(count_docs(0), count_docs(1)).alias("fewest"))
        .filter(col("fewest") >= _MIN_CALIBRATION_SAMPLES)
    )
    ranking_key = struct(
        "f1", -F.abs(cutoff / _NUM_SCORE_BINS - default_threshold), "cut"
    )
    return candidates.groupBy("lang").agg(
        max_by(cutoff / _NUM_SCORE_BINS, ranking_key).alias("threshold")
    )

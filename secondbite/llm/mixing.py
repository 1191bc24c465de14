"""Resample a corpus to match target token proportions by source, language and topic.

Tokens are summed per *cell*, a combination of the three dimensions. Iterative proportional fitting,
or raking (Deming and Stephan, 1940), then scales the cell weights to match the source, language and
topic targets in turn, repeating until convergence. A cell's weight, capped at 1, is the sampling
probability of each of its documents. No text is shuffled.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    create_map,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from secondbite.cluster import create_small_dataframe
from secondbite.llm import buffers
from secondbite.llm.rows import row_key_columns, materialize_to_parquet, text_or_empty
from secondbite.operators.skew import fits_broadcast, lookup_join

DIMENSIONS = ["source", "lang", "topic"]

_log = logging.getLogger(__name__)

# Shorter words are mostly stop words, which say little about the topic.
_TOPIC_WORD_BYTES = 6
# Weights above 1 track excess demand for a fully sampled cell; this cap keeps them finite.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling ``keep_share`` of the tokens in the target proportions.

    ``targets`` maps each dimension's values to relative weights; omitted values get zero weight.
    A dimension without targets uses its own token proportions raised to ``1 / temperature``, which
    upweights rare values. Sampling is without replacement, so a value that cannot meet its target
    is kept in full and the others cover the shortfall. Nulls are treated as the empty string.

    ``topic_column`` names a column of topic labels. If unset, each text is assigned to one of
    ``topics`` buckets by hashing the most frequent stem (prefix) of its longer words.
    """

    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    keep_share: float = 0.5
    temperature: float = 2.0
    topic_column: str | None = None
    topics: int = 8
    seed: int = 0
    tolerance: float = 1e-6
    max_sweeps: int = 200

    def __post_init__(self) -> None:
        if not 0 < self.keep_share <= 1:
            raise ValueError("keep_share must be above 0 and at most 1")
        if not set(self.targets) <= set(DIMENSIONS):
            raise ValueError(f"targets can be set for {', '.join(DIMENSIONS)} only")
        if any(
            weight < 0
            for weights in self.targets.values()
            for weight in weights.values()
        ):
            raise ValueError("target weights must not be negative")


def compute_mixing_decisions(
    docs: DataFrame, mix: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, dimensions, ``n_tokens``, ``probability`` and ``kept`` flag.

    Tokens are counted by splitting the full text on ASCII whitespace. Null or blank texts have no
    tokens and probability 0. Sampling hashes the seed, ``doc_id`` and text, so it is deterministic
    across clusters and duplicate rows get the same decision. Rows with a null ``doc_id`` are
    sampled normally. Other columns are ignored, and empty input produces an empty result.
    """
    return _with_sampling_decisions(docs, mix).select(
        "row.doc_id", *DIMENSIONS, "n_tokens", "probability", "kept"
    )


def mix_to_targets(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows that ``compute_mixing_decisions`` keeps, with all columns unchanged."""
    return _with_sampling_decisions(docs, mix).filter("kept").select("row.*")


def rake_probabilities(cells: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute the sampling ``probability`` of each cell by raking.

    ``cells`` must have the dimension columns and positive ``tokens``, and is read several times.
    Small inputs are raked on the driver and large ones on the cluster, with the same result.
    Conflicting targets are approximated as closely as raking allows, with topic targets applied
    last. Logs a warning if the weights do not converge.
    """
    targets = _compute_token_targets(cells, mix)
    for dim in DIMENSIONS:
        dim_targets = targets.filter(col("dimension") == dim).select("value", "goal")
        cells = lookup_join(cells, dim_targets.toDF(dim, f"{dim}_goal"), dim)
    cells = materialize_to_parquet(cells, "mix-cells")
    raked, max_delta = (_rake_locally if fits_broadcast(cells) else _rake_distributed)(
        cells, mix
    )
    if max_delta > mix.tolerance:
        _log.warning(
            "probabilities still moved by %.2g in the last raking sweep", max_delta
        )
    return raked.select(*DIMENSIONS, least("weight", lit(1.0)).alias("probability"))


def _with_sampling_decisions(docs: DataFrame, mix: MixConfig) -> DataFrame:
    num_topics = mix.topics

    @arrow_udf("n_tokens long, topic long")
    def compute_stats(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_text_stats(texts[rows], num_topics)
                for rows in buffers.iter_text_slices(texts)
            ]
        )

    def normalize_dimension(column: Column, name: str) -> Column:
        return coalesce(column.cast("string"), lit("")).alias(name)

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters.
    text_stats = compute_stats.asNondeterministic()(text_or_empty()).alias("measured")
    topic = col("row")[mix.topic_column] if mix.topic_column else col("measured.topic")
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(mix.seed), "id", "text_hash"), 11) / 2.0**53
    )
    rows = docs.select(struct("*").alias("row"), *row_key_columns(), text_stats).select(
        "row",
        normalize_dimension(col("row.source"), "source"),
        normalize_dimension(col("row.lang"), "lang"),
        normalize_dimension(topic, "topic"),
        "measured.n_tokens",
        uniform_draw.alias("draw"),
    )
    cells = (
        rows.groupBy(*DIMENSIONS)
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )
    probabilities = rake_probabilities(
        materialize_to_parquet(cells, "token-counts"), mix
    )
    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    joined = lookup_join(rows, probabilities, DIMENSIONS, "left")
    return joined.withColumns(
        {"probability": probability, "kept": col("draw") < probability}
    )


def _compute_text_stats(texts: pa.Array, num_topics: int) -> pa.Array:
    """Return each text's word count and the topic bucket of its most frequent stem (0 if none)."""
    data, offsets = buffers.flatten_texts(pc.ascii_lower(texts))
    starts, ends, word_offsets = buffers.find_word_bounds(data, offsets)
    is_long = ends - starts >= _TOPIC_WORD_BYTES
    stems = buffers.mix64(buffers.pack_bytes(data, starts[is_long], _TOPIC_WORD_BYTES))
    row_stem_keys = np.sort(
        buffers.offsets_to_segment_ids(word_offsets)[is_long] << 32
        | stems.astype(np.uint32)
    )
    run_offsets = buffers.find_run_offsets(row_stem_keys)
    rows = row_stem_keys[run_offsets[:-1]] >> 32
    stems = row_stem_keys[run_offsets[:-1]] & 0xFFFFFFFF
    most_frequent = np.zeros(len(texts), np.int64)
    np.maximum.at(most_frequent, rows, np.diff(run_offsets) << 32 | stems)
    columns = [np.diff(word_offsets), (most_frequent & 0xFFFFFFFF) % num_topics]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "topic"])


def _compute_token_targets(cells: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute the token ``goal`` per ``dimension`` and ``value``, with equal totals per dimension."""
    spark = cells.sparkSession
    by_value = cells.unpivot("tokens", DIMENSIONS, "dimension", "value").groupBy(
        "dimension", "value"
    )
    target_rows = [
        (dim, *pair) for dim, weights in mix.targets.items() for pair in weights.items()
    ]
    target_weights = create_small_dataframe(
        spark, target_rows, "dimension string, value string, weight double"
    )
    weight = when(col("dimension").isin([*mix.targets]), coalesce("weight", lit(0.0)))
    marginals = materialize_to_parquet(
        by_value.agg(F.sum("tokens").alias("tokens"))
        .join(broadcast(target_weights), ["dimension", "value"], "left")
        .withColumn("weight", weight.otherwise(F.pow("tokens", 1 / mix.temperature))),
        "mix-margins",
    )

    # Increase each dimension's tokens per unit of weight until the budget is fully allocated.
    rates = dict.fromkeys(DIMENSIONS, 0.0)
    exhausted_tokens = None
    while True:
        rate_map = create_map(*[lit(part) for pair in rates.items() for part in pair])
        requested_tokens = rate_map[col("dimension")] * col("weight")
        is_exhausted = requested_tokens >= col("tokens")
        totals = marginals.groupBy("dimension").agg(
            F.sum("tokens").alias("total"),
            F.sum(when(col("weight") > 0, col("tokens")).otherwise(0)).alias("wanted"),
            F.sum(when(is_exhausted, col("tokens")).otherwise(0)).alias("exhausted"),
            F.sum(when(~is_exhausted, col("weight"))).alias("open_weight"),
        )
        totals = totals.collect()
        prev_exhausted_tokens = exhausted_tokens
        exhausted_tokens = sum(row.exhausted for row in totals)
        if exhausted_tokens == prev_exhausted_tokens:
            return marginals.withColumn("goal", least(requested_tokens, col("tokens")))
        for row in totals:
            budget = min(
                mix.keep_share * row.total, *(other.wanted for other in totals)
            )
            if row.open_weight:
                required_rate = (budget - row.exhausted) / row.open_weight
                rates[row.dimension] = max(rates[row.dimension], required_rate)


def _rake_locally(cells: DataFrame, mix: MixConfig) -> tuple[DataFrame, float]:
    """Rake on the driver; return the weighted cells and the last sweep's max probability change."""
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    codes_by_dim = {
        dim: table[dim].combine_chunks().dictionary_encode().indices
        for dim in DIMENSIONS
    }
    weights = np.full(len(tokens), mix.keep_share, float)
    max_delta = 0.0
    for _ in range(mix.max_sweeps):
        prev_probabilities = np.minimum(weights, 1)
        for dim, codes in codes_by_dim.items():
            expected_tokens = np.bincount(codes, tokens * np.minimum(weights, 1))[
                codes.to_numpy()
            ]
            ratio = table[f"{dim}_goal"].to_numpy() / np.where(
                expected_tokens > 0, expected_tokens, np.inf
            )
            weights = np.minimum(weights * ratio, _MAX_WEIGHT)
        max_delta = np.abs(np.minimum(weights, 1) - prev_probabilities).max(initial=0)
        if max_delta <= mix.tolerance:
            break
    raked = table.select(DIMENSIONS).append_column("weight", pa.array(weights))
    return cells.sparkSession.createDataFrame(raked.combine_chunks()), max_delta


def _rake_distributed(cells: DataFrame, mix: MixConfig) -> tuple[DataFrame, float]:
    """Rake like ``_rake_locally`` for any number of cells, using a few small jobs per sweep."""
    probability = least("weight", lit(1.0))
    cells = cells.withColumn("weight", lit(float(mix.keep_share)))
    max_delta = 0.0
    for _ in range(mix.max_sweeps):
        cells = cells.withColumn("before", probability)
        for dim in DIMENSIONS:
            expected_tokens = cells.groupBy(dim).agg(
                F.sum(col("tokens") * probability).alias("drawn")
            )
            ratio = coalesce(try_divide(f"{dim}_goal", "drawn"), lit(0.0))
            weight = least(col("weight") * ratio, lit(_MAX_WEIGHT))
            scaled = lookup_join(cells, expected_tokens, dim).withColumn(
                "weight", weight
            )
            cells = materialize_to_parquet(scaled.drop("drawn"), "mix-weights")
        max_delta = (
            cells.agg(F.max(F.abs(probability - col("before")))).first()[0] or 0.0
        )
        if max_delta <= mix.tolerance:
            break
    return cells, max_delta

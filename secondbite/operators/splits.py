"""Deterministic samples, splits and folds of exact size.

Customers are ordered by a seeded hash of their id, so results are independent of row order and
partitioning, and a retried task selects the same rows. Each function reads its input more than
once; pass a checkpointed DataFrame if it is expensive to compute.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from secondbite.cluster import checkpoint, collect_bounded, get_shuffle_partitions
from secondbite.operators.ranking import running_totals
from secondbite.schema import LABEL

SEED = 12
TEST_SHARE = Fraction(1, 5)
VALIDATION_SHARE = Fraction(1, 10)
FOLDS = 5

_MAX_STRATA = 500


def with_shuffle_position(
    df: DataFrame, by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add ``shuffle_position``, a pseudorandom 1-based customer rank within each ``by`` group."""
    id_hash = _customer_hash(col("customer_id"), seed)
    hash_bucket = floor(id_hash * (get_shuffle_partitions(df) / 2**64))
    ranked = running_totals(
        df,
        by,
        [id_hash, "customer_id"],
        {"shuffle_position": lit(1)},
        slices=hash_bucket,
    )
    return ranked.select(*df.columns, "shuffle_position")


def sample_customers(df: DataFrame, fraction: Fraction, seed: int = SEED) -> DataFrame:
    """Shuffle the customers and flag the first ``fraction`` of them, rounded, as ``in_sample``."""
    sample_size = round(fraction * df.count())
    return with_shuffle_position(df, seed=seed).withColumn(
        "in_sample", col("shuffle_position") <= sample_size
    )


def stratified_split(
    df: DataFrame,
    fractions: Mapping[str, Fraction],
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset``: the name of the row's assigned split, or ``train`` for the remainder.

    Each split in turn takes its fraction of the remaining rows, rounded up, and preserves class
    proportions as closely as whole rows allow. Each ``by`` group is split independently.
    """
    boundaries = {
        (*group, label): split_ends
        for group, sizes in _class_sizes(df, by).items()
        for label, split_ends in _split_boundaries(sizes, fractions).items()
    }
    return df.withColumn("subset", _subset_column(df, [*by, LABEL], boundaries, seed))


def train_validation_test_split(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``subset``: 20% for ``test``, 10% of the remainder for ``validation`` (72/8/20)."""
    return stratified_split(
        df, {"test": TEST_SHARE, "validation": VALIDATION_SHARE}, seed=seed
    )


def hold_out(
    df: DataFrame, fraction: Fraction, by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, true for ``fraction`` of the rows, stratified by class."""
    split = stratified_split(df, {"test": fraction}, by, seed)
    return split.withColumn("held_out", col("subset") == "test").drop("subset")


def hold_out_customers(
    df: DataFrame, fraction: Fraction, seed: int = SEED
) -> DataFrame:
    """Add ``held_out``, true for all rows of ``fraction`` of the customers and false otherwise."""
    customers = checkpoint(df.select("customer_id").distinct())
    boundaries = {(): {"test": math.ceil(fraction * customers.count())}}
    return df.withColumn(
        "held_out", _subset_column(customers, [], boundaries, seed) == "test"
    )


def stratified_folds(
    df: DataFrame, n_folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold``; fold sizes differ by at most one, overall and within each class."""
    # Assign rows round-robin, with each class continuing where the previous one stopped.
    sizes = class_sizes(df)
    class_offsets = {
        label: sum(size for other, size in sizes.items() if other < label)
        for label in sizes
    }
    row_index = _lookup_by_class(class_offsets) + col("shuffle_position") - 1
    return with_shuffle_position(df, [LABEL], seed).select(
        *df.columns, (row_index % n_folds).cast("int").alias("fold")
    )


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each class present in ``df``."""
    return _class_sizes(df, ())[()]


def balanced_weight(train_df: DataFrame) -> Column:
    """Return row weights that give each class in ``train_df`` the total weight of the largest."""
    sizes = class_sizes(train_df)
    weights = {label: max(sizes.values()) / size for label, size in sizes.items()}
    return _lookup_by_class(weights).cast("double")


def _customer_hash(customer_id: Column, seed: int) -> Column:
    return xxhash64(lit(seed), customer_id)


def _shuffle_key(customer_id: Column, seed: int) -> Column:
    """Return the (hash, id) sort key used to shuffle customers, or null if the id is null."""
    key = struct(
        _customer_hash(customer_id, seed).alias("lot"), customer_id.alias("customer_id")
    )
    return when(customer_id.isNotNull(), key)


def _subset_column(
    df: DataFrame,
    strata: Sequence[str],
    boundaries: Mapping[tuple, Mapping[str, int]],
    seed: int,
) -> Column:
    """Return each row's split name, given the last shuffle position of each split per stratum.

    Only ids are ranked, to find each split's last customer. Rows are then compared with that
    cutoff, which avoids shuffling the full, potentially wide rows.
    """
    positions = sorted(
        {end for split_ends in boundaries.values() for end in split_ends.values()}
    )
    stratum_name = concat_ws("/", *strata)
    boundary_rows = (
        with_shuffle_position(df.select(*strata, "customer_id"), strata, seed)
        .filter(col("shuffle_position").isin(positions))
        .withColumn("stratum_name", stratum_name)
    )
    cutoffs = {split: [] for split_ends in boundaries.values() for split in split_ends}
    for *stratum, customer_id, position, name in boundary_rows.collect():
        for split, end in boundaries[tuple(stratum)].items():
            if end == position:
                cutoffs[split] += [lit(name), lit(customer_id)]

    sort_key = _shuffle_key(col("customer_id"), seed)
    cases = [
        when(sort_key <= _shuffle_key(create_map(*entries)[stratum_name], seed), split)
        for split, entries in cutoffs.items()
        if entries
    ]
    return coalesce(*cases, lit("train"))


def _lookup_by_class(values: Mapping[int, float]) -> Column:
    cases = [when(col(LABEL) == label, value) for label, value in values.items()]
    return coalesce(*cases, lit(None))


def _class_sizes(df: DataFrame, by: Sequence[str]) -> dict[tuple, dict[int, int]]:
    sizes = defaultdict(dict)
    for *group, label, size in collect_bounded(
        df.groupBy(*by, LABEL).count(), _MAX_STRATA, "strata"
    ):
        sizes[tuple(group)][label] = size
    return sizes


def _split_boundaries(
    sizes: Mapping[int, int], fractions: Mapping[str, Fraction]
) -> dict[int, dict[str, int]]:
    """Return the last shuffle position of each split, per class."""
    remaining = dict(sizes)
    boundaries = {label: {} for label in sizes}
    for split, fraction in fractions.items():
        for label, quota in _allocate_class_quotas(remaining, fraction).items():
            remaining[label] -= quota
            boundaries[label][split] = sizes[label] - remaining[label]
    return boundaries


def _allocate_class_quotas(
    sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, int]:
    """Allocate a split's rows to classes proportionally, using the largest remainder method."""
    total = sum(sizes.values())
    split_size = math.ceil(fraction * total)
    exact = {
        label: Fraction(size * split_size, total or 1) for label, size in sizes.items()
    }
    quotas = {label: math.floor(quota) for label, quota in exact.items()}
    by_remainder = sorted(
        exact, key=lambda label: (quotas[label] - exact[label], label)
    )
    for label in by_remainder[: split_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas

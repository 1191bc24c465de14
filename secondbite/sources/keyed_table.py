"""A merge-on-read table with one row per key that supports upserts without a full rewrite."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from secondbite.cluster import create_small_dataframe
from secondbite.operators.skew import fits_broadcast, salted_join
from secondbite.sources.versions import (
    Version,
    finished_versions,
    has_version,
    new_version,
)

# Maximum number of lookup keys to push down to the scan, which can then skip non-matching pages.
_MAX_PUSHDOWN_KEYS = 2000


@dataclass(frozen=True)
class KeyedTable:
    """A table where each upsert writes only the changed rows and reads merge them by key.

    ``merge`` maps each value column to the aggregate that combines a key's rows. Aggregates may
    reference the ``version`` column, which increases with each upsert. After ``compact_every``
    upserts, the table is compacted into a new generation folder and older ones are no longer read.

    ``details`` columns form a composite key with ``key``; rows are then range-partitioned and
    sorted by key for efficient point lookups. If ``merge`` is empty, all rows are retained,
    including duplicates, and each file is sorted by key.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    merge: Mapping[str, Column]
    compact_every: int = 32
    details: Sequence[str] = ()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``keys``.

        ``keys`` must be distinct and may be evaluated multiple times.
        """
        df = self._load(self._versions(self._generation()))
        if keys is not None:
            key_values = [row[self.key] for row in keys.take(_MAX_PUSHDOWN_KEYS + 1)]
            if len(key_values) <= _MAX_PUSHDOWN_KEYS:
                df = df.filter(col(self.key).isin(key_values))
            elif fits_broadcast(keys):
                df = df.join(broadcast(keys), self.key, "left_semi")
            else:
                # Use a shuffle hash join to avoid sorting the much larger table.
                df = salted_join(df, keys.hint("shuffle_hash"), [self.key], "left_semi")
        if not self.merge:
            return df.drop("version")
        agg_exprs = [expr.alias(name) for name, expr in self.merge.items()]
        return df.groupBy(self.key, *self.details).agg(*agg_exprs)

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Atomically upsert ``changes``, which holds one row per key."""
        generation = self._generation()
        if self._store(changes, generation, label).number > self.compact_every:
            self._store(self.read(), generation + 1, label)

    def last_upsert(self) -> str | None:
        """Return the label of the latest committed upsert, so a restarted job can resume."""
        latest_version = next(
            finished_versions(self.spark, self._folder(self._generation())), None
        )
        return latest_version.label if latest_version else None

    def _store(self, df: DataFrame, generation: int, label: str) -> Version:
        key_columns = [self.key, *self.details]
        if not self.merge:
            df = df.sortWithinPartitions(self.key)
        elif self.details:
            df = df.repartitionByRange(*key_columns).sortWithinPartitions(*key_columns)
        with new_version(self.spark, self._folder(generation), label) as version:
            version_column = (
                lit(generation << 32 | version.number).cast("long").alias("version")
            )
            df.select(*key_columns, *self.merge, version_column).write.parquet(
                version.folder
            )
        return version

    def _load(self, versions: Sequence[Version]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not versions:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[version.folder for version in versions]
        )

    def _generation(self) -> int:
        """Find the latest generation by binary search to avoid listing all generations."""

        def is_missing(generation: int) -> bool:
            return not has_version(self.spark, self._folder(generation))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _versions(self, generation: int) -> list[Version]:
        return list(finished_versions(self.spark, self._folder(generation)))

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation:06d}"

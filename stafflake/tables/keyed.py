"""A table with one row per key, updated by streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stafflake.errors import LakeError
from stafflake.operators.dedupe import dedupe_by_key
from stafflake.operators.joins import attach, semi_join
from stafflake.schemas import INT, record
from stafflake.tables.versioned import VERSION, VersionedTable

_WHOLE, _CHANGES = "whole", "changes"
_BEFORE_FIRST_BATCH = -1
_BUCKET, _BUCKETS = "key_bucket", 4096


class KeyedTable:
    """A merge-on-read table: batches write only changed rows, and readers take the latest per key.

    Write cost therefore scales with the changes rather than the table size. Every ``fold_every``
    batches, the table is compacted into a full snapshot, which bounds the versions to merge.
    Files are sorted by a hash bucket of the key, so lookups skip the pages of other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_every: int = 20,
    ) -> None:
        self._log = VersionedTable(spark, path, record(*schema, **{_BUCKET: INT}))
        self._columns = schema.names
        self._keys = list(keys)
        self._fold_every = fold_every

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the latest row for each key, optionally restricted to the keys in ``among``."""
        versions = self._versions_in_force()
        df = self._log.read_versions(versions)
        if among is not None:
            df = semi_join(df.filter(self._in_buckets_of(among)), among, self._keys)
        if len(versions) > 1:
            # Each key has at most one row per version, so there is no skew. Repartition first:
            # map-side deduplication would sort every input split only to drop a few rows.
            df = dedupe_by_key(
                df.repartition(*self._keys), self._keys, [F.desc(VERSION)]
            )
        return df.drop(VERSION, _BUCKET)

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows before the first batch, unless the table already has a version."""
        if self._log.latest() is None:
            self.upsert(df, _BEFORE_FIRST_BATCH)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows, which must be unique by key. Replaying the last batch is a no-op."""
        latest_version = self._log.latest()
        if latest_version is not None:
            last_batch_id = int(latest_version.tag.partition(".")[2])
            if batch_id == last_batch_id:
                return
            if batch_id < last_batch_id:
                raise LakeError(
                    f"{self._log.path} is ahead of the stream's saved progress"
                )

        df = df.select(*self._columns)
        version_type = _CHANGES if latest_version else _WHOLE
        if len(self._versions_in_force()) >= self._fold_every:
            unchanged_df = attach(
                self.read(), df.select(*self._keys), self._keys, "left_anti"
            )
            df = unchanged_df.unionByName(df)
            version_type = _WHOLE
        bucketed_df = df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(
            _BUCKET
        )
        self._log.replace(bucketed_df, f"{version_type}.{batch_id}")

    def _bucket(self) -> Column:
        key_columns = (
            F.col(key).cast(self._log.schema[key].dataType) for key in self._keys
        )
        return F.pmod(F.hash(*key_columns), F.lit(_BUCKETS))

    def _in_buckets_of(self, df: DataFrame) -> Column:
        """Build a predicate matching the key buckets in ``df`` and rows stored without a bucket."""
        (buckets,) = df.agg(F.collect_set(self._bucket())).first()
        return F.expr(
            f"{_BUCKET} IS NULL OR {_BUCKET} IN ({', '.join(map(str, buckets or [-1]))})"
        )

    def _versions_in_force(self) -> list[int]:
        version_numbers = []
        for version in self._log.history():
            version_numbers.append(version.number)
            if version.tag.startswith(_WHOLE):
                break
        return version_numbers

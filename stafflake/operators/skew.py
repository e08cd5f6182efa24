"""Key salting to spread hot keys, such as a large source or duplicate group, across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.frames import create_small_df
from stafflake.operators.joins import attach
from stafflake.schemas import LONG, record

SALT_COLUMN = "_salt"

_SALT_COUNT_COLUMN = "_pieces"
_MIN_ROWS_PER_SALT = 100


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets for each.

    With P shuffle partitions there are at most P hot keys and 2P buckets, so the table is safe to
    broadcast. No bucket or unsalted key holds more than about 1/P of all rows.
    """

    keys: Sequence[str]
    pieces: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by counting the rows per key."""
        return cls.from_counts(df.groupBy(*keys).count(), keys)

    @classmethod
    def from_counts(cls, counts: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a DataFrame with one row per key and a ``count`` column."""
        spark = counts.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Group low-count keys under a single null key, so they contribute only to the total.
        candidate_key = F.when(
            F.col("count") > _MIN_ROWS_PER_SALT, F.struct(*keys)
        ).alias("key")
        sizes = counts.groupBy(candidate_key).agg(F.sum("count").alias("rows"))
        top_keys = sizes.orderBy(F.desc("rows"), "key").take(num_partitions + 1)
        bucket_size = max(
            _MIN_ROWS_PER_SALT, sum(size for _, size in top_keys) / num_partitions
        )
        hot_keys = [
            (*key, math.ceil(size / bucket_size))
            for key, size in top_keys
            if key and size > bucket_size
        ]
        # Keep the table non-empty, so the query plan is the same with and without hot keys.
        placeholder_row = (*[None] * len(keys), 1)
        schema = record(
            **{key: counts.schema[key].dataType for key in keys},
            **{_SALT_COUNT_COLUMN: LONG}
        )
        return cls(keys, create_small_df(spark, hot_keys or [placeholder_row], schema))

    def only(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a hot key."""
        hot_keys = self.pieces.filter(F.col(_SALT_COUNT_COLUMN) > 1)
        return attach(df, F.broadcast(hot_keys), self.keys, "left_semi")

    def scatter(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add ``SALT_COLUMN``: a hash bucket of the ``by`` columns for hot keys, otherwise 0."""
        salt = F.pmod(F.xxhash64(*by), F.coalesce(_SALT_COUNT_COLUMN, F.lit(1)))
        return (
            self._with_pieces(df).withColumn(SALT_COLUMN, salt).drop(_SALT_COUNT_COLUMN)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row for every ``SALT_COLUMN`` value ``scatter`` can assign to its key."""
        all_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(_SALT_COUNT_COLUMN, F.lit(1)) - 1)
        )
        return (
            self._with_pieces(lookup)
            .withColumn(SALT_COLUMN, all_salts)
            .drop(_SALT_COUNT_COLUMN)
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Perform a salted, null-safe sort-merge join against a lookup with one row per key."""
        replicated = self.replicate(lookup).hint("merge")
        return attach(
            self.scatter(df, by), replicated, [*self.keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        return attach(df, F.broadcast(self.pieces), self.keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup of any size, salting hot keys with a hash of the ``by`` columns.

    ``df`` is evaluated twice, so it should be materialized or cheap to recompute.
    """
    return HotKeys.of(df, keys).join(df, lookup, by, how)

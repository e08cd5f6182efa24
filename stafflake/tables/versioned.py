"""A table that retains each overwrite as a numbered version."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stafflake import files
from stafflake.errors import MissingDataError
from stafflake.frames import create_empty_df
from stafflake.sinks.parquet import overwrite_table
from stafflake.sources.parquet import extend_schema_from_files

VERSION = "table_version"
_COMMITTED = "_COMMITTED."


class Version(NamedTuple):
    """A committed table version and the tag assigned by its writer."""

    number: int
    tag: str


@dataclass(frozen=True)
class VersionedTable:
    """A table with one directory per version, each visible only once its commit marker exists.

    Commits are therefore atomic, and a job can derive the next version from the current one. With
    ``keep_extra``, columns outside the declared schema are also read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keep_extra: bool = False

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        version_numbers = map(
            int, files.list_names(self.spark, self.path, f"{VERSION}=")
        )
        for version_number in sorted(version_numbers, reverse=True):
            for tag in self._tags(version_number):
                yield Version(version_number, tag)

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.history(), None)

    def folder(self, version: int | None = None) -> str:
        """Return the path of a committed version, by default the latest. Raise if it is missing."""
        if version is None:
            latest_version = self.latest()
            if latest_version is None:
                raise MissingDataError(f"{self.path} has not been written yet")
            version = latest_version.number
        elif not self._tags(version):
            raise MissingDataError(f"{self.path} has no version {version}")
        return self._folder(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a committed version, by default the latest. Raise if it is missing."""
        return self._scan(self.folder(version))

    def read_or_empty(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none has been committed."""
        return (
            self.read() if self.latest() else create_empty_df(self.spark, self.schema)
        )

    def read_versions(self, versions: list[int]) -> DataFrame:
        """Read multiple versions in a single scan, identified by the ``table_version`` column."""
        schema = StructType(list(self.schema)).add(VERSION, "integer")
        if not versions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, versions))

    def replace(
        self,
        df: DataFrame,
        tag: str = "",
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Write ``df`` as the next version and return its version number.

        ``verify`` is called with the written rows before the commit. It can raise to abort the
        commit and keep the current version active.
        """
        latest_version = self.latest()
        version_number = latest_version.number + 1 if latest_version else 1
        version_path = self._folder(version_number)
        overwrite_table(df, version_path)
        if verify is not None:
            verify(self._scan(version_path))
        files.create_marker(self.spark, f"{version_path}/{_COMMITTED}{tag}")
        return version_number

    def rewrite(self, version: Version, df: DataFrame) -> None:
        """Overwrite a version in place.

        The version is unavailable during the write, so ``df`` must be materialized elsewhere.
        """
        version_path = self._folder(version.number)
        overwrite_table(df, version_path)
        files.create_marker(self.spark, f"{version_path}/{_COMMITTED}{version.tag}")

    def restore(self, version: int) -> int:
        """Restore an earlier version by committing its rows as a new version."""
        return self.replace(self.read(version), self._tags(version)[0])

    def _folder(self, version_number: int) -> str:
        return f"{self.path}/{VERSION}={version_number}"

    def _tags(self, version_number: int) -> list[str]:
        return files.list_names(self.spark, self._folder(version_number), _COMMITTED)

    def _scan(self, version_path: str) -> DataFrame:
        schema = (
            extend_schema_from_files(self.spark, version_path, self.schema)
            if self.keep_extra
            else self.schema
        )
        return self.spark.read.schema(schema).parquet(version_path)

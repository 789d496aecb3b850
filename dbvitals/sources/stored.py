"""Parquet tables with atomic, idempotent writes.

A table is plain Parquet under <path>/<version>/<label>/. Each append commits one labelled
directory, and an overwrite commits a new version. An update writes only the changed rows to
<version>/_updates/, and these are merged on read. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dbvitals.operators.sets import apply_upserts
from dbvitals.sources.folders import (
    VersionedFolder,
    list_visible_entries,
    exists,
    publishing,
    read_text_file,
    write_text_file,
)
from dbvitals.sources.schemas import TableSpec

FIRST_WRITE = "base"
# Compact the table after this many updates to keep reads cheap.
MAX_UPDATES = 16


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets Spark's optimiser recognise it as empty."""
    return spark.createDataFrame([], schema).limit(0)


class StoredTable:
    """A versioned Parquet table that supports reads, appends, overwrites and upserts by `key`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str] = ()
    ):
        self.spark = spark
        self.schema = schema
        self._key = key
        self._versions = VersionedFolder(spark, path)

    @classmethod
    def of(cls, spark: SparkSession, folder: str, spec: TableSpec) -> Self:
        """Return the table defined by `spec` at its default path under `folder`."""
        return cls(spark, f"{folder}/{spec.stored_name}", spec.schema, spec.key)

    @property
    def location(self) -> str:
        """The current version's directory. Data files, excluding updates, are one level below."""
        return self._versions.current()

    @property
    def state(self) -> str:
        """A state token that changes with every write."""
        version = self.location.rpartition("/")[2]
        return (
            f"{version}, {len(self.labels())} write(s), {len(self.updates())} update(s)"
        )

    def labels(self) -> list[str]:
        """Return the labels of the writes in the current version."""
        return list_visible_entries(self.spark, self.location)

    def updates(self) -> list[str]:
        """Return the update directories committed since the last rewrite, oldest first."""
        return self._update_folders().all()

    def _update_folders(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.location}/_updates")

    def has(self, label: str) -> bool:
        """Return whether a write with this label was committed in any version."""
        return any(
            exists(self.spark, f"{version}/{label}") for version in self._versions.all()
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the result."""
        location = self.location
        if not exists(self.spark, location):
            return empty_dataframe(self.spark, self.schema)
        return apply_upserts(
            self._read(location), list(map(self._read, self.updates())), self._key
        )

    def read_writes(self, labels: Sequence[str]) -> DataFrame:
        """Read only the rows appended under `labels` since the last overwrite."""
        location = self.location
        return self._read(*(f"{location}/{label}" for label in labels))

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def start_with(self, rows: DataFrame) -> None:
        """Seed the table with `rows`. Do nothing if it has already been written to."""
        if not self.labels():
            self.append(rows, FIRST_WRITE)

    def append(
        self, rows: DataFrame, label: str | None = None, greatest_id: int | None = None
    ) -> str:
        """Append `rows` and return the label. Committed labels are skipped, so retries are safe.

        Pass `greatest_id`, if known, to record the table's maximum ID after this append.
        """
        if label and self.has(label):
            return label
        label = label or uuid4().hex
        with publishing(self.spark, f"{self.location}/{label}") as staging_dir:
            rows.write.parquet(staging_dir, mode="append")
            if greatest_id is not None:
                write_count = len(self.labels()) + 1
                write_text_file(
                    self.spark,
                    f"{staging_dir}/_greatest_id_of_{write_count}",
                    str(greatest_id),
                )
        return label

    def recorded_greatest_id(self) -> int | None:
        """Return the `greatest_id` recorded by the latest append, if any."""
        recorded_id = read_text_file(
            self.spark, self.location, f"*/_greatest_id_of_{len(self.labels())}"
        )
        return None if recorded_id is None else int(recorded_id)

    def update(self, rows: DataFrame) -> None:
        """Upsert `rows`, which must be unique by key, writing only those rows."""
        with publishing(self.spark, self._update_folders().next()) as staging_dir:
            rows.write.parquet(staging_dir, mode="append")
        if len(self.updates()) >= MAX_UPDATES:
            self.compact()

    def compact(self) -> None:
        """Merge pending updates, if any, into a new table version."""
        if self.updates():
            self.replace(self.read())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        with publishing(self.spark, self._versions.next()) as staging_dir:
            rows.write.parquet(f"{staging_dir}/{FIRST_WRITE}")

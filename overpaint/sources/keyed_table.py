"""A Parquet table with one row per key that supports upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from overpaint.operators.ranking import Order, first_per_group
from overpaint.sources import storage


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert adds a versioned directory, and reads deduplicate committed rows by key.

    For each key, the first row in ``precedence`` order is kept, with ties broken by the latest version. Upserts are
    idempotent, their cost depends only on the incoming rows, and incomplete writes are never visible. After
    ``compact_after`` upserts, the table is compacted into a new full snapshot and earlier directories are no longer
    read. Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str
    schema: StructType
    key: Sequence[str]
    precedence: Order = ()
    compact_after: int = 16

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._live_folders())

    def version(self) -> int:
        """Return the current version, which increases with every committed write, or -1 if there is none."""
        return self._version(self._live_folders())

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table does not exist."""
        folders = self._live_folders()
        snapshot_df = self._scan(folders[:1])
        if len(folders) <= 1:
            return snapshot_df.drop("_version")
        changes_df = self._scan(folders[1:])
        unchanged_df = self._filter_by(
            snapshot_df, changes_df, self.key, "left_anti"
        ).drop("_version")
        matched_df = self._filter_by(snapshot_df, changes_df, self.key, "left_semi")
        return unchanged_df.unionByName(
            self._winners(matched_df.unionByName(changes_df))
        )

    def read_matching(
        self, other_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``other_df`` on the table key, or on the key columns given in ``on``."""
        return self._winners(
            self._filter_by(
                self._scan(self._live_folders()), other_df, on or self.key, "left_semi"
            )
        )

    def upsert(self, df: DataFrame, keep_existing: bool = True) -> None:
        """Insert or replace rows by key, creating the table if needed. Without ``precedence``, keys must be unique.

        If ``keep_existing`` is false, the table is overwritten with these rows.
        """
        if self.precedence:
            df = first_per_group(df, self.key, self.precedence)
        folders = self._live_folders()
        version = self._version(folders) + 1
        self._write(df, version, "changes" if folders and keep_existing else "full")
        if keep_existing and len(folders) >= self.compact_after:
            self._write(self.read(), version + 1, "full")

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        versioned_df = df.selectExpr(*self.schema.names, f"{version}L as _version")
        writer = versioned_df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(f"{self.location}/{version:010d}-{commit_type}")

    def _live_folders(self) -> list[str]:
        """Return the directory names of the latest committed snapshot and the changes committed after it."""
        names = [
            marker.split("/")[-2]
            for marker in storage.glob_locations(
                self.spark, f"{self.location}/[0-9]*-*/_SUCCESS"
            )
        ]
        snapshot_indices = [
            index for index, name in enumerate(names) if name.endswith("-full")
        ]
        return names[snapshot_indices[-1] :] if snapshot_indices else []

    def _scan(self, folders: list[str]) -> DataFrame:
        versioned_schema = StructType(
            [*self.schema, StructField("_version", LongType())]
        )
        return self.spark.read.schema(versioned_schema).parquet(
            *(f"{self.location}/{name}" for name in folders)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_group(
            df, self.key, [*self.precedence, F.desc("_version")]
        ).drop("_version")

    @staticmethod
    def _version(folders: list[str]) -> int:
        return int(folders[-1].split("-")[0]) if folders else -1

    @staticmethod
    def _filter_by(
        df: DataFrame, other_df: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        keys_df = other_df.selectExpr(
            *(f"{name} as _other_{name}" for name in on)
        ).distinct()
        return df.join(
            keys_df,
            F.expr(" and ".join(f"{name} <=> _other_{name}" for name in on)),
            how,
        )

"""A Parquet table that supports replacing and upserting rows by key."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afluente import storage
from afluente.operators.ordered import get_latest_records
from afluente.stages import is_saved, save_table


class KeyedTable:
    """A merge-on-read table: a base snapshot plus numbered deltas that replace earlier rows by key.

    A delta writes only its own rows, regardless of table size, and becomes visible only once the write
    is committed; an interrupted write leaves the previous version readable. Reads drop superseded rows
    with an anti join against the changed keys. After ``max_changes`` deltas, the table is compacted
    into a new base snapshot. Concurrent writers to the same folder are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        self.spark = spark
        self.folder = storage.qualify(folder)
        self.keys = list(keys)
        self._max_changes = max_changes
        self._schema = None

    def exists(self) -> bool:
        return bool(self._versions())

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the result."""
        if not self.exists():
            raise FileNotFoundError(f"nothing was stored in {self.folder} yet")
        base_dir, *delta_dirs = (f"{self.folder}/{name}" for name in self._versions())
        self._schema = (
            self._schema or self.spark.read.parquet(f"{base_dir}/rows").schema
        )
        df = self.spark.read.schema(self._schema).parquet(
            *(f"{version_dir}/rows" for version_dir in (base_dir, *delta_dirs))
        )
        if delta_dirs:
            key_paths = [
                (
                    f"{delta_dir}/keys"
                    if is_saved(f"{delta_dir}/keys")
                    else f"{delta_dir}/rows"
                )
                for delta_dir in delta_dirs
            ]
            changed_keys_df = (
                self.spark.read.schema(self._schema)
                .parquet(*key_paths)
                .select(*self.keys, "_version")
            )
            is_superseded = self._same_key() & F.expr("other._version > own._version")
            df = df.alias("own").join(
                changed_keys_df.alias("other"), is_superseded, "left_anti"
            )
        return df.drop("_version")

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.exists():
            return df
        return df.alias("own").join(
            self.read().alias("other"), self._same_key(), "left_anti"
        )

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Atomically replace all stored rows for the keys in ``df``.

        Pass the distinct ``keys`` when a key has many rows, or to delete keys that have no rows in ``df``.
        """
        self._write("change" if self.exists() else "base", df, keys)
        if len(self._versions()) > self._max_changes:
            self._write("base", self.read(), None)

    def upsert(self, df: DataFrame, version: str) -> None:
        """Insert rows with new keys, and update existing rows only if the incoming ``version`` is newer."""
        latest_df = get_latest_records(df, self.keys, version)
        if self.exists():
            is_stale = self._same_key() & F.expr(f"own.{version} <= other.{version}")
            latest_df = latest_df.alias("own").join(
                self.read().alias("other"), is_stale, "left_anti"
            )
        self.replace(latest_df)

    def _same_key(self) -> Column:
        return F.expr(" AND ".join(f"own.{key} <=> other.{key}" for key in self.keys))

    def _write(self, kind: str, df: DataFrame, keys: DataFrame | None) -> None:
        next_version = (
            max(
                (
                    int(name.partition("-")[0])
                    for name in storage.list_names(self.folder)
                ),
                default=0,
            )
            + 1
        )
        version_dir = f"{self.folder}/{next_version:08d}-{kind}"
        if keys is not None and kind == "change":
            save_table(
                keys.select(*self.keys, F.lit(next_version).alias("_version")),
                f"{version_dir}/keys",
            )
        self._schema = save_table(
            df.withColumn("_version", F.lit(next_version)), f"{version_dir}/rows"
        ).schema

    def _versions(self) -> list[str]:
        """List the latest committed base snapshot and the committed deltas after it, oldest first."""
        versions = []
        for name in reversed(storage.list_names(self.folder)):
            if is_saved(f"{self.folder}/{name}/rows"):
                versions.insert(0, name)
                if name.endswith("-base"):
                    break
        return versions

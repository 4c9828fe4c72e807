"""Parquet table storage with atomic multi-table commits.

Parquet files cannot be updated in place, so a job stages its output in new folders, then commits
a small manifest listing the folders of every table. A job that stops before committing leaves the
tables unchanged, and files that readers may be using are never overwritten or deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, month, struct, when, year
from pyspark.sql.types import IntegerType, StructField, StructType

from reelspark.session import run_concurrently, create_literal_df
from reelspark.sources.folders import Folder
from reelspark.sources.parquet_files import write_parquet
from reelspark.sources.scratch import materialize

# Maximum patches per table. Exceeding it triggers a full rewrite that merges the patches.
MOST_PATCHES = 16
# Holds the 1-based batch number of patch rows. Missing or null for base rows.
BATCH_COLUMN = "_batch"
# Matches the folders that compaction skips.
_COMPACTED_FOLDER_PATTERN = re.compile("(compacted|_month)=")


@dataclass(frozen=True)
class TableFiles:
    """The schema and folders of a written dataset, with paths relative to the warehouse root.

    If patch `batches` were appended, the row with the highest `BATCH_COLUMN` per `key` is current.
    """

    schema: StructType
    folders: tuple[str, ...]
    key: str | None = None
    batches: int = 0

    def select(self, *columns: str) -> TableFiles:
        """Return a copy with the schema projected to the given columns."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))


@dataclass(frozen=True)
class Changes:
    """Replacements and appends, keyed by table name. Combine instances with `|`.

    Columns missing from appended rows are read as null.
    """

    replace: Mapping[str, DataFrame | TableFiles] = field(default_factory=dict)
    append: Mapping[str, DataFrame | TableFiles] = field(default_factory=dict)

    def __or__(self, other: Changes) -> Changes:
        return Changes(
            {**self.replace, **other.replace}, {**self.append, **other.append}
        )


class Partitioning(NamedTuple):
    """A partition spec: the partition column's name and the expression for its numeric value."""

    name: str
    number: Column


def partition_by_month(time_column: str) -> Partitioning:
    return Partitioning(
        f"{time_column}_month", year(time_column) * 100 + month(time_column)
    )


def _typed_columns(files: TableFiles) -> set[tuple[str, str]]:
    return {(column.name, column.dataType.simpleString()) for column in files.schema}


def _with_all_row_versions(files: TableFiles) -> TableFiles:
    """Return a copy that exposes all row versions, with the batch column if there are patches."""
    batch_fields = [StructField(BATCH_COLUMN, IntegerType())] if files.batches else []
    return TableFiles(StructType([*files.schema, *batch_fields]), files.folders)


def _get_latest_records(df: DataFrame, key: str) -> DataFrame:
    """Return the latest record per key by batch. Only patch rows are grouped, as they are few."""
    columns = df.drop(BATCH_COLUMN).columns
    patch_df = df.where(col(BATCH_COLUMN).isNotNull())
    latest_df = patch_df.groupBy(key).agg(
        max_by(struct(*columns), BATCH_COLUMN).alias("row")
    )
    unchanged_df = df.where(col(BATCH_COLUMN).isNull()).join(
        patch_df.select(key), key, "left_anti"
    )
    return unchanged_df.select(columns).union(latest_df.select("row.*"))


class Warehouse:
    """Manages the tables under `root`. Supports a single writer at a time.

    `initial` provides read-only fallback data for tables that have not been committed yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._initial = dict(initial or {})
        self._manifests = Folder(spark, f"{root}/manifests")
        self._version = 0
        # The number of full reloads, and the run that made the latest commit.
        self.reloads = 0
        self.last_run: str | None = None
        self._tables: dict[str, TableFiles] = {}
        self._runs: list[str] = []
        if manifest_names := self._manifests.names():
            manifest = json.loads(self._manifests.read_text(manifest_names[-1]))
            self._version = manifest["version"]
            self._runs = manifest["runs"]
            self.reloads = manifest.get("reloads", 0)
            self.last_run = manifest.get("last_run")
            for name, table in manifest["tables"].items():
                if table.get("patches"):
                    raise ValueError(
                        f"{name} in {root} has changed rows without batch numbers"
                    )
                schema = StructType.fromJson(table["schema"])
                folders = tuple(table["folders"])
                batches = table.get("batches", 0)
                self._tables[name] = TableFiles(
                    schema, folders, table.get("key"), batches
                )

    def has(self, name: str) -> bool:
        return name in self._tables or name in self._initial

    def has_run(self, run: str) -> bool:
        """Return whether changes were committed under this run name."""
        return run in self._runs

    def folders(self) -> dict[str, list[str]]:
        """Return each committed table's folders. Any other folder under `data` is obsolete."""
        return {name: self._paths(t.folders) for name, t in self._tables.items()}

    def read(self, table: str | TableFiles) -> DataFrame:
        """Read a table's current snapshot or staged files. Later commits do not affect it."""
        if isinstance(table, str):
            if not self.has(table):
                raise LookupError(f"no table {table!r} in {self.root}")
            return (
                self.read(self._tables[table])
                if table in self._tables
                else self._initial[table]
            )
        if table.batches:
            return _get_latest_records(
                self.read(_with_all_row_versions(table)), table.key
            )
        if not table.folders:
            return create_literal_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(*self._paths(table.folders))

    def stage(
        self, df: DataFrame, partitioning: Partitioning | None = None
    ) -> TableFiles:
        """Write a DataFrame to a new folder, which is not part of any table until committed."""
        folder = f"data/{uuid4().hex}"
        path = f"{self.root}/{folder}"
        if partitioning is None:
            write_parquet(df, path)
            return TableFiles(df.schema.toNullable(), (folder,))
        write_parquet(df.withColumn(*partitioning), path, partitioning.name)
        partitions = Folder(self.spark, path).names()
        return TableFiles(
            df.schema.toNullable(), tuple(f"{folder}/{part}" for part in partitions)
        )

    def stage_split(
        self, df: DataFrame, condition: Column
    ) -> tuple[TableFiles, TableFiles]:
        """Stage the rows matching `condition` and the remaining rows separately, in one pass."""
        staged = self.stage(df, Partitioning("side", when(condition, 1).otherwise(2)))
        matching = tuple(folder for folder in staged.folders if folder.endswith("=1"))
        non_matching = tuple(
            folder for folder in staged.folders if folder.endswith("=2")
        )
        return TableFiles(staged.schema, matching), TableFiles(
            staged.schema, non_matching
        )

    def stage_upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning,
        deleted: DataFrame | None = None,
    ) -> TableFiles:
        """Stage a copy-on-write upsert of `df` on `keys`, dropping existing rows in `deleted`.

        Only affected partitions are rewritten, so a key must always map to the same partition.
        `deleted` must contain the key columns and the partition source column. Commit the result
        as a replacement.
        """
        unchanged_folders: tuple[str, ...] = ()
        if self.has(name):
            df = materialize(df)
            keys_df = df.select(*keys, partitioning.number.alias("_partition"))
            if deleted is not None:
                keys_df = keys_df.union(deleted.select(*keys, partitioning.number))
            affected_df, unchanged_folders = self._divide(
                name, partitioning, keys_df.select("_partition")
            )
            df = (
                affected_df.join(keys_df, list(keys), "left_anti")
                .select(df.columns)
                .union(df)
            )
        staged = self.stage(df, partitioning)
        return TableFiles(staged.schema, unchanged_folders + staged.folders)

    def stage_patch(self, name: str, df: DataFrame, key: str) -> TableFiles:
        """Stage a merge-on-read upsert by appending `df` with a `BATCH_COLUMN` value.

        Use this instead of `stage_upsert` when changes are spread across the whole table.
        """
        existing = self._tables.get(name)
        if existing and existing.key in (None, key) and existing.batches < MOST_PATCHES:
            batch = existing.batches + 1
            patch = self.stage(
                df.select(*existing.schema.names, lit(batch).alias(BATCH_COLUMN))
            )
            return TableFiles(
                existing.schema, existing.folders + patch.folders, key, batch
            )
        if self.has(name):
            df = materialize(df)
            df = self.read(name).join(df, key, "left_anti").select(df.columns).union(df)
        return self.stage(df)

    def stage_without(
        self, name: str, condition: Column, partitioning: Partitioning
    ) -> TableFiles:
        """Stage a delete of the rows matching `condition`, rewriting only affected partitions."""
        partitions_df = self.read(name).where(condition).select(partitioning.number)
        affected_df, unchanged_folders = self._divide(name, partitioning, partitions_df)
        staged = self.stage(
            affected_df.where(~condition.eqNullSafe(True)), partitioning
        )
        return TableFiles(staged.schema, unchanged_folders + staged.folders)

    def commit(
        self,
        changes: Changes,
        run: str | None = None,
        keep_tables: Collection[str] | None = None,
    ) -> None:
        """Stage any remaining DataFrames, then commit all changes atomically.

        Passing `keep_tables` makes this a full reload, which drops all other existing tables and
        the run history from the manifest.
        """
        pending = {**changes.replace, **changes.append}
        if len(pending) < len(changes.replace) + len(changes.append):
            raise ValueError("a commit cannot both replace a table and append to it")

        def stage_table(name: str) -> TableFiles:
            source = pending[name]
            staged = source if isinstance(source, TableFiles) else self.stage(source)
            if name in changes.replace or not self.has(name):
                return staged
            existing = self._tables.get(name) or self.stage(self._initial[name])
            if not _typed_columns(staged) <= _typed_columns(existing):
                raise ValueError(f"the rows to append do not fit the columns of {name}")
            return replace(existing, folders=existing.folders + staged.folders)

        is_reload = keep_tables is not None
        tables = {
            name: t
            for name, t in self._tables.items()
            if not is_reload or name in keep_tables
        }
        tables |= run_concurrently(self.spark, stage_table, pending)
        version = self._version + 1
        reloads = self.reloads + is_reload
        runs = ([] if is_reload else self._runs) + ([run] if run else [])
        metadata = {
            name: vars(t) | {"schema": t.schema.jsonValue()}
            for name, t in tables.items()
        }
        manifest = {
            "version": version,
            "reloads": reloads,
            "runs": runs,
            "last_run": run,
        }
        self._manifests.create_text(
            f"{version:012d}.json", json.dumps(manifest | {"tables": metadata})
        )
        self._version, self._runs, self._tables = version, runs, tables
        self.reloads, self.last_run = reloads, run

    def compact(self, name: str, min_folders: int) -> None:
        """Merge folders appended since the last compaction, if there are at least `min_folders`.

        This limits small files from streaming writes while rewriting each row at most once.
        """
        table = self._tables[name]
        skipped = tuple(
            folder
            for folder in table.folders
            if _COMPACTED_FOLDER_PATTERN.search(folder)
        )
        appended = tuple(folder for folder in table.folders if folder not in skipped)
        if len(appended) >= min_folders:
            appended_df = self.read(
                _with_all_row_versions(replace(table, folders=appended))
            )
            merged = self.stage(appended_df, Partitioning("compacted", lit(1)))
            self.commit(
                Changes(
                    replace={name: replace(table, folders=skipped + merged.folders)}
                )
            )

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.root}/{folder}" for folder in folders]

    def _divide(
        self, name: str, partitioning: Partitioning, partitions_df: DataFrame
    ) -> tuple[DataFrame, tuple[str, ...]]:
        """Return the rows that may be in the given partitions, and the unaffected folders."""
        table = self._tables.get(name)
        if table is None or table.batches:
            return self.read(name), ()
        # Collects only one value per partition, regardless of how many rows changed.
        changed_values = {str(value) for (value,) in partitions_df.distinct().collect()}
        affected, unchanged = [], []
        for folder in table.folders:
            _, same_spec, value = folder.partition(f"/{partitioning.name}=")
            (
                unchanged if same_spec and value not in changed_values else affected
            ).append(folder)
        return self.read(TableFiles(table.schema, tuple(affected))), tuple(unchanged)

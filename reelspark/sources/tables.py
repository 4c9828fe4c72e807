"""Batch and streaming readers for the service's Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelspark.schema import BASE_TABLES, TABLES
from reelspark.sources.folders import Folder
from reelspark.sources.warehouse import Warehouse


class DataFolder:
    """Reader for tables stored as plain `<name>.parquet` files or folders, or in a `Warehouse`.

    Plain tables are read with their declared schemas. Tables are also attributes: `data.movies`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._warehouse = Warehouse(spark, path)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(f"no table is called {name!r}")
        return self.table(name)

    def names(self) -> list[str]:
        """Return the sorted names of the available tables."""
        entries = Folder(self.spark, self.path).names()
        plain_tables = [name for name in TABLES if f"{name}.parquet" in entries]
        return sorted({*plain_tables, *self._warehouse.folders()})

    def locations(self, name: str) -> list[str]:
        return self._warehouse.folders().get(name, [f"{self.path}/{name}.parquet"])

    def table(self, name: str, as_stored: bool = False) -> DataFrame:
        """Read a table. With `as_stored`, use the file schema instead of the declared schema."""
        if self._warehouse.has(name):
            return self._warehouse.read(name)
        reader = (
            self.spark.read
            if as_stored
            else self.spark.read.schema(TABLES[name].schema)
        )
        return reader.parquet(*self.locations(name))

    def tables(self, names: Iterable[str] = tuple(BASE_TABLES)) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, defaulting to the five base tables."""
        return {name: self.table(name) for name in names}

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most `files_per_batch` files per micro-batch.

        Plain tables also pick up new files. Warehouse tables stream only files already committed.
        """
        reader = self.spark.readStream.schema(TABLES[name].schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a literal path to a single file but accepts a glob matching one.
        escaped_path = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(self.path))
        entries = [
            location.removeprefix(f"{self.path}/") for location in self.locations(name)
        ]
        return reader.parquet(
            f"{escaped_path}/{{{','.join(entries) or f'{name}.parquet'}}}"
        )

    def files(self, name: str) -> DataFrame:
        """Return the `path` and `length` of a table's data files without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(self.locations(name)).select("path", "length")

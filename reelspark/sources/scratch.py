"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelspark.sources.folders import TemporaryFolder
from reelspark.sources.parquet_files import write_parquet

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir`, for as long as the application or `scratch_scope`.

    Only a local session may leave the setting out. It then uses the folder that the environment
    variable REELSPARK_SCRATCH_DIR names, or else Spark's warehouse folder.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = os.getenv("REELSPARK_SCRATCH_DIR") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    folder = TemporaryFolder(spark, base_dir)
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch folders on exit so streaming jobs do not accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back.

    This truncates the lineage and pins nondeterministic values. Storing the result as Parquet also
    gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)

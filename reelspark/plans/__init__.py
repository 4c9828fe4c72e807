"""Named entry points for all reports and jobs, bound to a data directory and default parameters.

Each public function in these modules takes a SparkSession and the directory of Parquet tables, and
returns a DataFrame. Functions that write take a `target` directory for their `Warehouse`; if it is
omitted, they do a dry run in a scratch directory. The data directory is never modified.

Where a result can be expressed in plain SQL, `sql/<name>.sql` holds a straightforward DuckDB
reference query using the default parameters. The tests compare each function's output against it.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from importlib import resources

from pyspark.sql import SparkSession

from reelspark.sources.scratch import create_scratch_folder
from reelspark.sources.tables import DataFolder
from reelspark.sources.warehouse import Warehouse

# The default for `now`. Results depend on it, so it is a parameter and never the wall clock.
SNAPSHOT_TIME = datetime(2025, 2, 28)


def open_target_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    seed_tables: Iterable[str] = (),
) -> Warehouse:
    """Open the warehouse at `target`, initializing `seed_tables` from the data directory."""
    initial_tables = (
        DataFolder(spark, data_dir).tables(seed_tables) if seed_tables else {}
    )
    return Warehouse(spark, target or create_scratch_folder(spark), initial_tables)


def load_equivalent_sql() -> dict[str, str]:
    """Load the available DuckDB reference queries, keyed by plan name."""
    files = (resources.files(__name__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }

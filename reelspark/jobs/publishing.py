"""Publish reports as warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from reelspark.operators.aggregates import row_counts
from reelspark.reports import accounts, catalogue, engagement, inventory, popularity
from reelspark.schema import validate_plan
from reelspark.session import run_concurrently
from reelspark.sources.warehouse import Changes, TableFiles, Warehouse

# Report builders by name. Each takes the base tables and the subscription plan to filter on.
REPORTS: dict[str, Callable[[Mapping[str, DataFrame], str], DataFrame]] = {
    "avg_release_year": lambda tables, plan: catalogue.avg_release_year(
        tables["movies"]
    ),
    "users_statistic": lambda tables, plan: engagement.users_statistic(
        tables["users"],
        tables["viewing_history"],
        tables["devices"],
        tables["payment_methods"],
    ),
    "genre_analysis": lambda tables, plan: popularity.genre_analysis(
        tables["movies"], tables["viewing_history"]
    ),
    "schema_metadata": lambda tables, plan: inventory.schema_metadata(tables),
    "director_avg_rating": lambda tables, plan: catalogue.director_avg_rating(
        tables["movies"]
    ),
    "users_by_subscription": lambda tables, plan: accounts.users_by_subscription(
        tables["users"], plan
    ),
}


class ReportsFailed(RuntimeError):
    """Raised when one or more reports fail. `errors` maps report names to their exceptions."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(f"reports failed: {', '.join(errors)}")
        self.errors = dict(errors)


def snapshot(warehouse: Warehouse, name: str, report: DataFrame) -> DataFrame:
    """Create or overwrite table `name` with a report and return the stored rows."""
    warehouse.commit(Changes(replace={name: report}))
    return warehouse.read(name)


def publish_reports(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    names: Sequence[str],
    plan: str,
) -> DataFrame:
    """Run reports concurrently, write each to a table of the same name and return the row counts.

    Report names and the plan are validated before anything is written. If a report fails, its
    existing table is left unchanged, the others are published, and then `ReportsFailed` is raised.
    """
    if not names or not REPORTS.keys() >= set(names):
        raise ValueError(
            f"expected some of the reports {', '.join(REPORTS)}, not {list(names)}"
        )
    validate_plan(plan)

    def try_stage_report(name: str) -> TableFiles | Exception:
        try:
            return warehouse.stage(REPORTS[name](tables, plan))
        except Exception as error:
            return error

    results = run_concurrently(warehouse.spark, try_stage_report, dict.fromkeys(names))
    errors = {
        name: error for name, error in results.items() if isinstance(error, Exception)
    }
    warehouse.commit(
        Changes(replace={n: results[n] for n in results if n not in errors})
    )
    if errors:
        raise ReportsFailed(errors) from next(iter(errors.values()))
    report_counts = row_counts({name: warehouse.read(name) for name in results})
    return report_counts.withColumnRenamed("table_name", "report_name")

"""Orchestrate the full refresh as a sequence of steps that can be stopped and resumed."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import tables
from starmart.plans.audits.row_counts import (
    ROW_COUNTS,
    ROW_COUNTS_EXPORT,
    control_totals,
    store_row_counts,
)
from starmart.plans.energy import DEFAULT_LOAD_TIME
from starmart.plans.inputs import read_stored_star, read_extract
from starmart.plans.load import landing, staging
from starmart.plans.load.dimensions import store_dimensions
from starmart.plans.load.fact import store_fact
from starmart.plans.load.normalized import store_metrics, store_observations
from starmart.plans.reports.publishing import EXPORTS, REPORTS, write_reports
from starmart.plans.reports.summary import store_summary
from starmart.sources.deliveries import DeliveredFiles, Delivery
from starmart.sources.exports import Export, write_exports
from starmart.sources.warehouse import Load, Warehouse

# Actions within a step are independent and run concurrently.
Steps = dict[str, list[Callable[[Load], None]]]

REFRESHED_TABLES = (*tables.LOADED_LAYERS, tables.ANNUAL_SUMMARY, *REPORTS)


def build_star_steps(
    read_raw: Callable[[Load], DataFrame], loaded_at: datetime
) -> Steps:
    """Return the steps that load the star schema from a raw extract."""
    return {
        "staging": [lambda load: staging.write_staged(load, read_raw(load))],
        "screening": [
            lambda load: staging.store_country_years(load, load.read(tables.STAGED))
        ],
        "dimensions": [
            partial(store_dimensions, current_year=loaded_at.year),
            lambda load: staging.quarantine_conflicts(load, read_raw(load)),
        ],
        "fact": [partial(store_fact, loaded_at=loaded_at)],
    }


def build_warehouse_steps(
    read_raw: Callable[[Load], DataFrame], loaded_at: datetime
) -> Steps:
    """Return the steps that build every layer, report and audit from a raw extract."""
    steps = build_star_steps(read_raw, loaded_at)
    steps["screening"] += [store_metrics, store_observations]
    steps["reports"] = [
        lambda load: write_reports(load, read_stored_star(load)),
        lambda load: store_row_counts(load, read_raw(load)),
    ]
    return steps


def run_steps(
    load: Load,
    steps: Steps,
    stop_after: str | None = None,
    exports: Sequence[Export] = (),
) -> None:
    """Run the steps in order, publish their tables atomically, then overwrite the ``exports``.

    If the load has a run ID, steps completed by an earlier attempt are skipped, including the
    publish step.
    """
    steps = steps | {"publish": [Load.publish]}
    if exports:
        steps["exports"] = [lambda load: write_exports(load.warehouse, *exports)]
    if stop_after is not None and stop_after not in steps:
        raise ValueError(
            f"There is no step {stop_after!r}; the steps are {', '.join(steps)}"
        )
    if load.is_finished():
        return
    for name, actions in steps.items():
        load.step(name, *actions)
        if name == stop_after:
            return
    load.finish()


def refresh_star(
    warehouse: Warehouse,
    raw: DataFrame,
    loaded_at: datetime,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Rebuild staging, the star schema and its summary from a raw extract DataFrame."""
    steps = build_star_steps(lambda _: raw, loaded_at)
    steps["summary"] = [lambda load: store_summary(load, read_stored_star(load))]
    run_steps(warehouse.load(run_id), steps, stop_after)


def refresh_warehouse(
    warehouse: Warehouse,
    source: Delivery | DeliveredFiles | DataFrame,
    loaded_at: datetime,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Rebuild every layer, report, audit and export from delivered CSV files or a raw extract.

    Readers see the previous snapshot until the refresh is published. To resume an interrupted run,
    call this again with the same ``run_id``.
    """
    steps = {
        "landing": [partial(_write_raw, source=source)],
        **build_warehouse_steps(lambda load: load.read(tables.RAW), loaded_at),
    }
    run_steps(warehouse.load(run_id), steps, stop_after, (*EXPORTS, ROW_COUNTS_EXPORT))


def compute_refresh_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for a refreshed warehouse's layers, summary and reports."""
    snapshot = warehouse.snapshot()
    return control_totals({table: snapshot.read(table) for table in REFRESHED_TABLES})


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    runs: int = 2,
) -> DataFrame:
    """Run a full warehouse refresh from the delivered files and return its control totals.

    Runs twice by default, so the totals also show that the refresh is idempotent.
    """
    warehouse = Warehouse(spark, location)
    for _ in range(runs):
        refresh_warehouse(warehouse, landing.read_delivery(spark, data_dir), loaded_at)
    return compute_refresh_totals(warehouse)


def warehouse_restart(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    stop_after: str = "dimensions",
) -> DataFrame:
    """Simulate recovery: stop a refresh after the given step, resume it and return the summary."""
    raw = read_extract(spark, data_dir)
    run_id = f"rehearsal-{uuid4().hex}"
    warehouse = Warehouse(spark, location)
    refresh_star(warehouse, raw, loaded_at, run_id, stop_after)
    refresh_star(warehouse, raw, loaded_at, run_id)
    return warehouse.read(tables.ANNUAL_SUMMARY)


def audit_row_counts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Load the extract and count rows per layer to show where rows are dropped or fan out."""
    raw = read_extract(spark, data_dir)
    warehouse = Warehouse(spark, location)
    steps = build_star_steps(lambda _: raw, loaded_at)
    steps["screening"] += [store_metrics, store_observations]
    steps["row_counts"] = [partial(store_row_counts, raw=raw)]
    run_steps(warehouse.load(), steps, exports=[ROW_COUNTS_EXPORT])
    return warehouse.read(ROW_COUNTS)


def _write_raw(load: Load, source: Delivery | DeliveredFiles | DataFrame) -> None:
    if isinstance(source, DataFrame):
        load.write(tables.RAW, source)
    else:
        landing.write_raw_table(load, source)

"""Benchmarks of report query variants, measuring the speedup from the summary table."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, max_by, struct, when

from starmart.functions.numbers import positive_or_null
from starmart.operators.reshape import inline_table
from starmart.plans.inputs import read_stored_star, read_table
from starmart.plans.reports.generation import compute_latest_breakdown
from starmart.plans.reports.summary import read_latest_summary
from starmart.sources.exports import Export, write_exports
from starmart.sources.warehouse import TableReader, Table, Warehouse

TIMINGS = Table("analytics.performance_benchmark")

# Query names logged for the star schema and summary table variants.
FROM_STAR = "fact_original"
FROM_SUMMARY = "aggregated_table"

_LOG_COLUMNS = (
    "run_id BIGINT, benchmark_id BIGINT, query_name STRING, run_no INT, "
    "elapsed_ms DOUBLE, rows_returned BIGINT"
)


def benchmark_breakdowns(
    reader: TableReader, benchmark_id: int, num_runs: int
) -> DataFrame:
    """Time both latest-breakdown queries and return the run log. Run 0 of each is a warm-up."""
    variants = {
        FROM_STAR: lambda: compute_latest_breakdown(read_stored_star(reader)),
        FROM_SUMMARY: lambda: read_latest_summary(reader),
    }
    run_log = []
    for name, query in variants.items():
        for run_no in range(num_runs + 1):
            run_log.append(
                (len(run_log), benchmark_id, name, run_no, *_time_query(query))
            )
    return inline_table(reader.spark, run_log, _LOG_COLUMNS)


def summarize_timings(run_log: DataFrame, baseline: str = FROM_STAR) -> DataFrame:
    """Compute run count, best and mean time, and speedup over baseline per benchmark and query.

    Warm-ups and failed runs are excluded, and repeated log entries are deduplicated.
    """
    timed_runs = run_log.where((col("run_no") > 0) & isnotnull("elapsed_ms")).drop(
        "started_at"
    )
    query_stats = (
        timed_runs.distinct()
        .groupBy("benchmark_id", "query_name")
        .agg(
            count("*").alias("runs"),
            F.min("elapsed_ms").alias("best_ms"),
            avg("elapsed_ms").alias("avg_ms"),
            max_by("rows_returned", struct("run_no", "run_id")).alias("rows_returned"),
        )
    )
    avg_ms_if_baseline = when(col("query_name") == baseline, col("avg_ms"))
    baseline_ms = F.max(avg_ms_if_baseline).over(Window.partitionBy("benchmark_id"))
    return query_stats.withColumn(
        "speedup", baseline_ms / positive_or_null(col("avg_ms"))
    )


def publish_timings(warehouse: Warehouse, run_log: DataFrame) -> DataFrame:
    """Write and export the summary of a run log, and return the stored table."""
    summary = warehouse.replace(TIMINGS, summarize_timings(run_log))
    write_exports(warehouse, Export(TIMINGS, ("benchmark_id", "query_name")))
    return summary


def benchmark_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write and export the summary of logged report timings."""
    return publish_timings(
        Warehouse(spark, location), read_table(spark, data_dir, "query_runs")
    )


def _time_query(query: Callable[[], DataFrame]) -> tuple[float, int]:
    """Plan and run a query into the noop sink, returning elapsed milliseconds and row count."""
    metrics = Observation()
    start = time.perf_counter()
    query().observe(metrics, count("*").alias("rows")).write.format("noop").mode(
        "append"
    ).save()
    return 1000 * (time.perf_counter() - start), metrics.get["rows"]

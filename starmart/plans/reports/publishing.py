"""Write the standard reports and audits to the analytics layer and export them as CSV."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import NumericType

from starmart.operators.numbering import number_records
from starmart.operators.reshape import labeled_union
from starmart.operators.star import StarSchema
from starmart.parallel import run_concurrently
from starmart.plans import tables
from starmart.plans.audits import integrity
from starmart.plans.audits.row_counts import (
    ROW_COUNTS,
    ROW_COUNTS_EXPORT,
    refresh_star_row_counts,
)
from starmart.plans.inputs import read_star
from starmart.plans.reports import generation
from starmart.plans.reports.adoption import compute_solar_retention
from starmart.plans.reports.summary import read_latest_summary, store_summary
from starmart.scratch import materialize, scratch_scope
from starmart.sources.exports import Export, export_name, read_export, write_exports
from starmart.sources.warehouse import Load, Table, Warehouse

# Published tables; downstream consumers depend on these names. The last two hold the latest
# breakdown computed from the star schema and from the summary respectively, for comparison.
COUNTRY_TREND = Table("analytics.q1_brazil_renewable_evolution")
TOP_RENEWABLE_COUNTRIES = Table("analytics.q2_top10_renewable_latest_year")
BREAKDOWN = Table("analytics.q3_generation_by_group_country_latest_year")
RETENTION = Table("analytics.q4_solar_threshold_cohort_retention")
SHARES = Table("analytics.q5_renewable_share_kpi_country_year")
NULL_KEYS = Table("analytics.validation_fk_nulls")
ORPHANS = Table("analytics.validation_integrity")
SOURCE_TOTALS = Table("analytics.validation_generation_by_source")
FACT_PERFORMANCE_REFERENCE = Table("analytics.performance_reference_fact")
SUMMARY_PERFORMANCE_REFERENCE = Table("analytics.performance_reference_aggregated")

# Export settings per report. Reports that don't grow with the number of countries use one file.
EXPORTS = (
    Export(COUNTRY_TREND, ("year", "source_name"), single_file=True),
    Export(
        TOP_RENEWABLE_COUNTRIES, ("-renewable_twh", "country_name"), single_file=True
    ),
    Export(BREAKDOWN, ("country_name", "source_group")),
    Export(RETENTION, ("cohort_year", "years_since_threshold"), single_file=True),
    Export(SHARES, ("year", "country_name")),
    Export(NULL_KEYS, single_file=True),
    Export(ORPHANS, ("relationship_name",), single_file=True),
    Export(SOURCE_TOTALS, ("source_group", "source_name"), single_file=True),
    Export(FACT_PERFORMANCE_REFERENCE, ("country_name", "source_group")),
    Export(SUMMARY_PERFORMANCE_REFERENCE, ("country_name", "source_group")),
)
REPORTS = {export.table: export for export in EXPORTS}


def write_reports(
    load: Load,
    star: StarSchema,
    update_summary: Callable[[Load, StarSchema], None] = store_summary,
) -> None:
    """Refresh the annual summary and write all reports.

    Reports are derived from the summary or from another report where possible, and the audits
    share a single scan of the fact table.
    """

    def write_tables(reports: dict[Table, DataFrame]) -> None:
        run_concurrently(
            load.spark, *(partial(load.write, *report) for report in reports.items())
        )

    def write_latest_year_reports() -> None:
        load.write(BREAKDOWN, generation.compute_latest_breakdown(star))
        breakdown = load.read(BREAKDOWN)
        write_tables(
            {
                FACT_PERFORMANCE_REFERENCE: breakdown,
                TOP_RENEWABLE_COUNTRIES: generation.get_top_renewable_countries(
                    breakdown
                ),
            }
        )

    def write_summary_reports() -> None:
        update_summary(load, star)
        shares = generation.compute_renewable_shares(
            StarSchema(load.read(tables.ANNUAL_SUMMARY), dimensions=())
        )
        write_tables(
            {SHARES: shares, SUMMARY_PERFORMANCE_REFERENCE: read_latest_summary(load)}
        )

    def write_audits() -> None:
        preaggregated_star = star.with_fact(
            materialize(integrity.preaggregate_fact(star).fact)
        )
        write_tables(
            {
                NULL_KEYS: integrity.null_key_counts(preaggregated_star.fact),
                ORPHANS: integrity.orphan_counts(preaggregated_star),
                SOURCE_TOTALS: integrity.source_totals(preaggregated_star),
            }
        )

    with scratch_scope():
        run_concurrently(
            load.spark,
            write_summary_reports,
            write_latest_year_reports,
            write_audits,
            lambda: load.write(
                COUNTRY_TREND,
                generation.compute_country_trend(star).drop("country_name"),
            ),
            lambda: load.write(RETENTION, compute_solar_retention(star)),
        )


def publish_with_reports(
    load: Load,
    star: StarSchema,
    update_summary: Callable[[Load, StarSchema], None] = store_summary,
) -> None:
    """Publish a load together with the summary and reports, then overwrite their exports."""
    write_reports(load, star, update_summary)
    exports = EXPORTS
    if ROW_COUNTS in load:
        refresh_star_row_counts(load)
        exports += (ROW_COUNTS_EXPORT,)
    load.publish()
    write_exports(load.warehouse, *exports)


def compute_export_totals(warehouse: Warehouse) -> DataFrame:
    """Read each export back and return its ``records`` count and ``total`` per numeric column."""
    snapshot = warehouse.snapshot()

    def compute_column_totals(table: Table) -> DataFrame:
        schema = snapshot.schema(table)
        numeric_columns = [
            field.name for field in schema if isinstance(field.dataType, NumericType)
        ]
        sums = (F.sum(name).cast("double").alias(name) for name in numeric_columns)
        totals = read_export(snapshot, table, schema).agg(
            count("*").alias("records"), *sums
        )
        return totals.unpivot("records", numeric_columns, "column_name", "total")

    return labeled_union(
        {export_name(table): compute_column_totals(table) for table in REPORTS},
        "export_name",
    )


def build_export_inventory(warehouse: Warehouse) -> DataFrame:
    """Read each report's export back and return its name, header columns and row count."""

    def describe_export(table: Table) -> tuple[str, DataFrame]:
        records = read_export(warehouse, table)
        return table.name, records.agg(
            lit(export_name(table)).alias("export_name"),
            lit(",".join(sorted(records.columns))).alias("column_names"),
            count("*").alias("row_count"),
        )

    export_summaries = run_concurrently(
        warehouse.spark, *(partial(describe_export, table) for table in REPORTS)
    )
    return labeled_union(dict(export_summaries), "object_name")


def analytics_publish(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish and export all reports and audits, and return an inventory of the exported files."""
    warehouse = Warehouse(spark, location)
    publish_with_reports(warehouse.load(), read_star(spark, data_dir))
    return build_export_inventory(warehouse)


def ordered_report_export(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export the renewable share report as sorted CSV; return its rows numbered in file order."""
    warehouse = Warehouse(spark, location)
    # A global sort samples its input first, so write the report to avoid computing it twice.
    shares = warehouse.replace(
        SHARES, generation.compute_renewable_shares(read_star(spark, data_dir))
    )
    write_exports(warehouse, REPORTS[SHARES])
    records = read_export(warehouse, SHARES, shares.schema)
    numbered = number_records(records, "row_position", per_file=False)
    return numbered.select("row_position", *shares.columns)

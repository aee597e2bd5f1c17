"""Test that published tables and their exports match the report results."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from starmart.equivalent_sql import load_statements
from starmart.plans.maintenance.corrections import warehouse_apply_corrections
from starmart.plans.reports import publishing
from starmart.sources.exports import export_name, read_export
from tests.comparing import assert_same_rows, run_sql, tuples

STATEMENTS = load_statements()

STATEMENT_NAME_BY_TABLE = {
    publishing.COUNTRY_TREND: "renewable_evolution",
    publishing.TOP_RENEWABLE_COUNTRIES: "top_renewable_countries",
    publishing.BREAKDOWN: "generation_by_group",
    publishing.RETENTION: "solar_cohort_retention",
    publishing.SHARES: "renewable_share_kpi",
    publishing.NULL_KEYS: "audit_null_keys",
    publishing.ORPHANS: "audit_orphans",
    publishing.SOURCE_TOTALS: "audit_source_totals",
    publishing.FACT_PERFORMANCE_REFERENCE: "generation_by_group",
    publishing.SUMMARY_PERFORMANCE_REFERENCE: "summary_latest_year",
}


def test_publish_overwrites_all_tables_and_exports(
    spark, warehouse, odd_dir, empty_dir
):
    for data_dir in (odd_dir, empty_dir):
        manifest_df = publishing.analytics_publish(spark, data_dir, warehouse.location)
        expected = {
            table: run_sql(STATEMENTS[name], data_dir)
            for table, name in STATEMENT_NAME_BY_TABLE.items()
        }
        assert tuples(manifest_df) == sorted(
            (
                table.name,
                export_name(table),
                ",".join(sorted(rows.column_names)),
                rows.num_rows,
            )
            for table, rows in expected.items()
        )
        for table, rows in expected.items():
            stored_df = warehouse.read(table)
            assert_same_rows(stored_df, rows)
            assert tuples(read_export(warehouse, table, stored_df.schema)) == tuples(
                stored_df
            )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_export_row_positions_match_sort_order(shuffling_spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    shares = run_sql(STATEMENTS["renewable_share_kpi"], data_dir)
    sorted_shares = shares.sort_by(
        [("year", "ascending"), ("country_name", "ascending")]
    )
    positions = pa.array(range(1, shares.num_rows + 1), pa.int64())
    exported_df = publishing.ordered_report_export(shuffling_spark, data_dir)
    assert_same_rows(
        exported_df, sorted_shares.add_column(0, "row_position", positions)
    )


def test_exports_reflect_only_the_corrected_fact_after_corrections(
    spark, warehouse, odd_dir
):
    cte_prefix = f"WITH corrected AS ({STATEMENTS['fact_upsert']}) FROM "
    expected = {}
    for table, name in STATEMENT_NAME_BY_TABLE.items():
        subquery = f"(WITH fact_energy_generation AS (FROM corrected) FROM ({STATEMENTS[name]}))"
        before_and_after = [
            run_sql(sql, odd_dir) for sql in (STATEMENTS[name], cte_prefix + subquery)
        ]
        for column in (
            field.name
            for field in before_and_after[0].schema
            if field.type != pa.string()
        ):
            totals = [pc.sum(rows[column]).as_py() for rows in before_and_after]
            expected[export_name(table), column] = pytest.approx(
                [*map(len, before_and_after), *totals]
            )
    report_df = warehouse_apply_corrections(spark, odd_dir, warehouse.location)
    assert len(expected) == 24
    assert {
        (export, column): stats for export, column, *stats in report_df.collect()
    } == expected

"""Row counts of stored tables, to show where a load drops or duplicates rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starmart.operators.reshape import labeled_union
from starmart.plans import tables
from starmart.sources.exports import Export
from starmart.sources.warehouse import Load, Table

ROW_COUNTS = Table("analytics.validation_row_counts")
ROW_COUNTS_EXPORT = Export(ROW_COUNTS, ("object_name",), single_file=True)


def control_totals(table_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute each table's ``row_count``, and its ``total_twh`` if it has a generation column."""

    def compute_totals(df: DataFrame) -> DataFrame:
        generation = (
            col("electricity_twh") if "electricity_twh" in df.columns else lit(None)
        )
        return df.agg(
            count("*").alias("row_count"),
            F.sum(generation.cast("double")).alias("total_twh"),
        )

    totals_by_table = {
        table.name: compute_totals(df) for table, df in table_dfs.items()
    }
    return labeled_union(totals_by_table, "object_name")


def store_row_counts(load: Load, raw: DataFrame) -> None:
    """Write the row counts of the extract and of each layer loaded from it."""
    layers = {t: raw if t == tables.RAW else load.read(t) for t in tables.LOADED_LAYERS}
    load.write(ROW_COUNTS, control_totals(layers).drop("total_twh"))


def refresh_star_row_counts(load: Load) -> None:
    """Recompute and upsert the row counts of the star schema tables."""
    counts = control_totals({table: load.read(table) for table in tables.STAR}).drop(
        "total_twh"
    )
    is_star_table = col("object_name").isin([table.name for table in tables.STAR])
    load.write(
        ROW_COUNTS, load.read(ROW_COUNTS).where(~is_star_table).unionByName(counts)
    )

"""Ingest delivered CSV files into one raw string table and report on their data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, coalesce, count, lit

from starmart.functions.text import join_sorted
from starmart.parallel import run_concurrently
from starmart.plans import tables
from starmart.plans.energy import EXTRACT_COLUMNS, MISSING_TOKENS
from starmart.plans.inputs import read_table
from starmart.scratch import scratch_scope
from starmart.sources.deliveries import OTHER_COLUMNS, DeliveredFiles, Delivery
from starmart.sources.warehouse import Load, Warehouse


def read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read a delivery from the table of CSV lines in ``data_dir``."""
    return Delivery(read_table(spark, data_dir, "energy_csv_lines"), MISSING_TOKENS)


def parse_delivery(delivery: Delivery) -> DataFrame:
    """Parse the well-formed records of all files, matching extract columns by header name."""
    return delivery.read(EXTRACT_COLUMNS)


def write_raw_table(
    load: Load, delivery: Delivery | DeliveredFiles, *extra_columns: str
) -> None:
    """Write the well-formed records to the raw table and quarantine all other lines."""
    records, malformed = delivery.land((*EXTRACT_COLUMNS, *extra_columns))
    run_concurrently(
        load.spark,
        lambda: load.write(tables.RAW, records),
        lambda: load.write(tables.MALFORMED_LINES, malformed),
    )


def get_delivered_files(
    spark: SparkSession, path: str, delimiter: str = ",", multiline: bool = False
) -> DeliveredFiles:
    """Return the extract's CSV files at a file path, directory or glob. Expects header rows."""
    return DeliveredFiles(spark, path, MISSING_TOKENS, delimiter, multiline)


def land(
    warehouse: Warehouse, delivery: Delivery | DeliveredFiles, *extra_columns: str
) -> DataFrame:
    """Overwrite the raw and quarantine tables from a delivery, and return the raw table."""
    load = warehouse.load()
    with scratch_scope():
        write_raw_table(load, delivery, *extra_columns)
    load.publish()
    return load.read(tables.RAW)


def build_delivery_report(delivery: Delivery, malformed: DataFrame) -> DataFrame:
    """Report record counts, ``malformed`` lines and schema drift for each file with a header."""
    record_counts = (
        delivery.body().groupBy("file_name").agg(count("*").alias("records"))
    )
    malformed_stats = malformed.groupBy("file_name").agg(
        count("*").alias("malformed_records"),
        F.min("line_no").alias("first_malformed_line"),
    )
    header = coalesce("header", array())
    expected = lit(list(EXTRACT_COLUMNS))
    return (
        delivery.headers.join(record_counts, "file_name", "left")
        .join(malformed_stats, "file_name", "left")
        .fillna({"records": 0, "malformed_records": 0})
        .withColumn("missing_columns", join_sorted(array_except(expected, header)))
        .withColumn("extra_columns", join_sorted(array_except(header, expected)))
        .drop("header")
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Ingest the delivered files into the raw table and return its expected columns.

    Malformed records are skipped and missing-value tokens become null. The stored table also
    retains columns outside the expected schema.
    """
    records = parse_delivery(read_delivery(spark, data_dir))
    return Warehouse(spark, location).replace(tables.RAW, records).drop(OTHER_COLUMNS)


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every column of the delivered files with inferred types, to explore a new delivery."""
    return read_delivery(spark, data_dir).read_typed()


def csv_delivery_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Check each file for malformed records and schema drift, and quarantine malformed lines."""
    delivery = read_delivery(spark, data_dir)
    warehouse = Warehouse(spark, location)
    malformed = warehouse.replace(tables.MALFORMED_LINES, delivery.malformed_lines())
    return build_delivery_report(delivery, malformed)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all its records to reveal schema drift between files."""
    return read_delivery(spark, data_dir).column_types()

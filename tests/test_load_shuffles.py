"""Check that warehouse loads avoid shuffling unnecessary rows."""

from pyspark.sql import functions as F

from starmart.operators.star import Dimension, StarSchema
from starmart.plans import tables
from starmart.plans.load import staging
from starmart.plans.reports.generation import group_totals
from starmart.plans.reports.summary import store_summary
from starmart.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows
from tests.samples import make_df
from tests.shuffles import count_shuffled_rows


def test_deduplication_compares_only_duplicate_country_years(
    spark, warehouse, monkeypatch
):
    staged_df = spark.range(1010).selectExpr(
        "string(id % 1000) AS country_name",
        "'AAA' AS iso_code",
        "2020 AS year",
        "if(id < 1005, double(id % 1000), NULL) AS gdp",
    )
    input_counts = []

    def spy_collapse_copies(df, keys):
        input_counts.append(df.count())
        return staging.collapse_copies(df, keys)

    monkeypatch.setattr(
        "starmart.operators.duplicates.collapse_copies", spy_collapse_copies
    )
    load = warehouse.load()
    staging.store_country_years(load, staged_df)
    assert input_counts == [20]
    assert_same_rows(
        load.read(tables.COUNTRY_YEARS), staging.deduplicate_country_years(staged_df)
    )


def test_source_groups_are_shuffled_as_one_row_per_country_year(shuffling_spark):
    spark = shuffling_spark
    fact = spark.range(1, 3000, 1, 1).selectExpr(
        "0L AS date_key",
        "id DIV 3 AS country_key",
        "id % 3 AS source_key",
        "if(id % 7 = 0, NULL, double(id)) AS electricity_twh",
    )
    dates = make_df(spark, [(0, 2020)], "date_key BIGINT, year INT")
    sources = make_df(
        spark, list(enumerate(["a", "b", None])), "source_key INT, source_group STRING"
    )
    countries = spark.range(1000).selectExpr(
        "id AS country_key", "string(id) AS country_name"
    )
    dimensions = (
        Dimension("dim_date", dates, "date_key", fixed_size=True),
        Dimension("dim_energy_source", sources, "source_key", fixed_size=True),
        Dimension("dim_country", countries, "country_key"),
    )
    star = StarSchema(fact, dimensions)
    load = Warehouse(spark).load()
    assert 0 < count_shuffled_rows(spark, lambda: store_summary(load, star)) <= 5 * 1000
    assert_same_rows(load.read(tables.ANNUAL_SUMMARY), group_totals(star))

"""Audits of the raw extract: what a load would drop or convert to null, and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    isnull,
    posexplode,
    when,
    zeroifnull,
)

from starmart.functions.text import (
    nullify_tokens,
    parse_number,
    parse_year,
    join_sorted,
)
from starmart.operators.duplicates import collapse_copies, describe_duplicates
from starmart.operators.reshape import inline_table, labeled_union
from starmart.plans.energy import (
    COUNTRY_YEAR_COLUMNS,
    DEFAULT_LOAD_TIME,
    MISSING_TOKENS,
    NUMBER_COLUMNS,
    SOURCES,
)
from starmart.plans.inputs import read_extract
from starmart.plans.load import staging
from starmart.plans.load.dimensions import (
    build_country_versions,
    build_source_dimension,
)
from starmart.plans.load.fact import fact_rows
from starmart.scratch import materialize


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each numeric column: missing, parsed, unparseable and negative counts, and range."""
    names = ("year", *NUMBER_COLUMNS)
    text = col("text")
    value = col("value")
    is_year = col("index") == 0
    non_missing_count = F.count(nullify_tokens(text, MISSING_TOKENS))
    counts = {
        "missing_values": F.count("*") - non_missing_count,
        "readable_values": F.count(value),
        "unreadable_values": non_missing_count - F.count(value),
        "negative_values": count_if(value < 0),
    }
    profile = (
        raw.select(posexplode(array(*names)).alias("index", "text"))
        .withColumn("value", parse_number(text))
        .withColumn("value", when(is_year, parse_year(text)).otherwise(value))
        .groupBy("index")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    columns = inline_table(
        raw.sparkSession, [*enumerate(names)], "index INT, column_name STRING"
    )
    return columns.join(profile, "index", "left").fillna(0, list(counts)).drop("index")


def loss_funnel(raw: DataFrame) -> DataFrame:
    """Count extract rows by outcome: the first reason they are dropped, or 'loaded'."""
    copies = col("copies")
    rules = {
        "no_country": isnull("country_name"),
        "no_year": isnull("year"),
        "no_code": isnull("iso_code"),
        "bad_code": ~staging.has_country_code(),
        "conflict": col("conflicting"),
    }
    reject_reason = coalesce(
        *(when(condition, reason) for reason, condition in rules.items())
    )
    is_accepted = reject_reason.isNull()
    has_generation = coalesce(*(source.value_column for source in SOURCES)).isNotNull()
    counts_by_outcome = {
        **{reason: when(reject_reason == reason, copies) for reason in rules},
        "repeat": when(is_accepted, copies - 1),
        "no_generation": when(is_accepted & ~has_generation, 1),
        "loaded": when(is_accepted & has_generation, 1),
    }
    totals = collapse_copies(staging.cast_raw_columns(raw), COUNTRY_YEAR_COLUMNS).agg(
        *(
            zeroifnull(F.sum(count)).alias(outcome)
            for outcome, count in counts_by_outcome.items()
        )
    )
    return totals.unpivot([], list(counts_by_outcome), "outcome", "row_count")


def reconcile_totals(
    raw: DataFrame, country_years: DataFrame, fact_df: DataFrame, sources: DataFrame
) -> DataFrame:
    """Reconcile staged TWh per source with non-country, quarantined, duplicate and loaded TWh.

    Each total is summed independently rather than derived by subtraction, so they balance only if
    no data is lost.
    """
    staged = materialize(
        staging.standardize_extract(raw)
        .groupBy(staging.has_country_code().alias("is_country"))
        .agg(
            *(
                F.sum(source.value_column).alias(source.value_column)
                for source in SOURCES
            )
        )
    )
    duplicates = country_years.where(~col("conflicting") & (col("copies") > 1))
    loaded = fact_df.join(broadcast(sources), "source_key").groupBy("source_code")
    totals = {
        "staged_twh": _sum_by_source(staged),
        "non_country_twh": _sum_by_source(staged.where(~col("is_country"))),
        "quarantined_twh": _sum_by_source(
            staging.standardize_extract(
                staging.find_conflicting_rows(raw, country_years)
            )
        ),
        "repeated_twh": _sum_by_source(duplicates, times=col("copies") - 1),
        "loaded_twh": loaded.agg(F.sum("electricity_twh").alias("twh")),
    }
    pivoted = (
        labeled_union(totals, "part").groupBy("source_code").pivot("part", list(totals))
    )
    return pivoted.sum("twh").fillna(0.0)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extract, separating missing values from text that staging silently nullifies."""
    return column_profile(read_extract(spark, data_dir))


def load_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract rows that reach the fact table, and those dropped for each reason."""
    return loss_funnel(read_extract(spark, data_dir))


def duplicate_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate country-years and list the columns in which their rows differ."""
    countries = staging.filter_countries(staging.read_staged(spark, data_dir))
    return describe_duplicates(countries, COUNTRY_YEAR_COLUMNS).withColumns(
        {
            "differing_columns": join_sorted(col("differing_columns")),
            "resolution": when(col("distinct_rows") == 1, "merged").otherwise(
                "quarantined"
            ),
        }
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's total between the extract and the fact table built from it."""
    raw = read_extract(spark, data_dir)
    sources = build_source_dimension(spark)
    deduped_df = materialize(
        staging.deduplicate_country_years(staging.standardize_extract(raw))
    )
    fact_df = fact_rows(
        deduped_df, build_country_versions(deduped_df), sources, DEFAULT_LOAD_TIME
    )
    return reconcile_totals(raw, deduped_df, fact_df, sources)


def _sum_by_source(wide_df: DataFrame, times: Column | int = 1) -> DataFrame:
    sums = wide_df.agg(
        *(F.sum(col(s.value_column) * times).alias(s.code) for s in SOURCES)
    )
    return sums.unpivot([], sums.columns, "source_code", "twh")

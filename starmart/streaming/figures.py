"""Streams that maintain each figure's latest value and the aggregates derived from those values.

The state store holds each figure's latest revision, including withdrawals, so an older revision
that arrives late has no effect. Each micro-batch upserts the changed revisions into a table of
active figures, so write volume is roughly the batch size. Aggregates are recomputed for the affected
years or countries rather than adjusted by subtraction, so rounding error does not accumulate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, isnull
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.duplicates import get_latest_per_key
from starmart.plans.energy import (
    ADOPTION_THRESHOLD_PCT,
    FACT_NATURAL_KEY,
    REVISION_ORDER,
)
from starmart.plans.load.dimensions import build_source_dimension
from starmart.plans.maintenance.revisions import filter_complete_revisions
from starmart.scratch import materialize
from starmart.sources.warehouse import Load, Table, Warehouse
from starmart.streaming.runner import (
    start_foreach_batch_stream,
    get_or_init_stream_setting,
)

LATEST_FIGURES = Table("live.latest_figures")

GROUP_TOTALS = Table("live.group_totals")
_GROUP_FIGURES = Table("live.group_totals_figures", sort_by=("year",))

SOLAR_COHORTS = Table("live.solar_cohorts")
_SOLAR_FIGURES = Table("live.solar_cohorts_figures")


def track_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the latest revision of each figure, by event time rather than arrival time."""
    revisions = filter_complete_revisions(feed).select(
        *FACT_NATURAL_KEY, *REVISION_ORDER, "electricity_twh", "electricity_share_pct"
    )
    return get_latest_per_key(revisions, FACT_NATURAL_KEY, REVISION_ORDER).select(
        *FACT_NATURAL_KEY,
        "revision_id",
        "electricity_twh",
        "electricity_share_pct",
        "revised_at"
    )


def follow_latest_figures(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each figure's latest value and deletes withdrawn figures."""

    def upsert_figures(load: Load, latest_revisions: DataFrame) -> None:
        _upsert_latest_revisions(load, LATEST_FIGURES, latest_revisions)

    return start_foreach_batch_stream(
        track_latest_revisions(feed), warehouse, LATEST_FIGURES, upsert_figures, every
    )


def follow_group_totals(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    sources: DataFrame | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the count and sum of active figures by year and source group.

    Groups come from the ``sources`` dimension, which defaults to the nine modeled sources.
    """
    sources = build_source_dimension(warehouse.spark) if sources is None else sources
    source_groups = broadcast(sources.select("source_code", "source_group"))

    def update_totals(load: Load, latest_revisions: DataFrame) -> None:
        is_affected_year = col("year").isin(
            latest_revisions.select("year").distinct().toArrow()[0].to_pylist()
        )
        figures = _upsert_latest_revisions(
            load, _GROUP_FIGURES, latest_revisions
        ).where(is_affected_year)
        totals = (
            figures.join(source_groups, "source_code")
            .groupBy("year", "source_group")
            .agg(
                count("*").alias("figures"),
                F.sum("electricity_twh").alias("electricity_twh"),
            )
        )
        if GROUP_TOTALS in load:
            totals = totals.unionByName(
                load.read(GROUP_TOTALS).where(~is_affected_year)
            )
        load.write(GROUP_TOTALS, totals.hint("rebalance"))

    return start_foreach_batch_stream(
        track_latest_revisions(feed), warehouse, GROUP_TOTALS, update_totals, every
    )


def follow_solar_cohorts(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    threshold: float | None = None,
) -> StreamingQuery:
    """Maintain each country's first year and number of years at or above the solar threshold.

    A correction can move a country to an earlier or later cohort, or remove it. The threshold is
    fixed when the stream first starts.
    """
    threshold = get_or_init_stream_setting(
        warehouse, SOLAR_COHORTS, "threshold", threshold, default=ADOPTION_THRESHOLD_PCT
    )

    def update_cohorts(load: Load, latest_revisions: DataFrame) -> None:
        affected_countries = latest_revisions.select("country_name").distinct()
        cohorts = materialize(
            _upsert_latest_revisions(load, _SOLAR_FIGURES, latest_revisions)
            .where(col("electricity_share_pct") >= threshold)
            .join(affected_countries, "country_name", "left_semi")
            .groupBy("country_name")
            .agg(
                F.min("year").alias("cohort_year"),
                count_distinct("year").alias("passing_years"),
            )
        )
        removed_countries = affected_countries.join(
            cohorts, "country_name", "left_anti"
        )
        load.upsert(SOLAR_COHORTS, ["country_name"], cohorts, removed_countries)

    solar_revisions = track_latest_revisions(feed.where(col("source_code") == "solar"))
    return start_foreach_batch_stream(
        solar_revisions, warehouse, SOLAR_COHORTS, update_cohorts, every
    )


def _upsert_latest_revisions(load: Load, table: Table, winners: DataFrame) -> DataFrame:
    is_withdrawn = isnull("electricity_twh")
    load.upsert(
        table,
        FACT_NATURAL_KEY,
        winners.where(~is_withdrawn),
        winners.where(is_withdrawn),
    )
    return load.read(table)

"""Streams that process each revision in the corrections feed exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, spark_partition_id, to_date
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.star import StarSchema
from starmart.parallel import run_concurrently
from starmart.plans.inputs import SCHEMAS, read_stored_star
from starmart.plans.maintenance.corrections import RESOLVED, resolve_keys
from starmart.sources.warehouse import Load, Table, Warehouse
from starmart.streaming.runner import start_foreach_batch_stream, read_file_stream

KEYED_REVISIONS = Table("live.keyed_revisions")
REJECTED_REVISIONS = Table("quarantine.rejected_live_revisions")
DAILY_REVISIONS = Table("live.daily_revisions")

_LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
_NUM_BUCKETS = 256


def read_feed(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the corrections feed as a stream."""
    return read_file_stream(spark, inbox, SCHEMAS["observation_revisions"])


def deduplicate_revisions(df: DataFrame) -> DataFrame:
    """Deduplicate a stream by revision ID, emitting the first occurrence. State holds only the IDs.

    A revision can be redelivered months later, so there is no watermark. Rows are deduplicated
    within salted buckets first, so a heavily duplicated ID does not skew a single task.
    """
    salted_df = df.withColumn("_lane", spark_partition_id() % _NUM_BUCKETS)
    partially_deduped_df = salted_df.dropDuplicates(["revision_id", "_lane"]).drop(
        "_lane"
    )
    return partially_deduped_df.dropDuplicates(["revision_id"])


def follow_fact_keys(
    feed: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    star: StarSchema | None = None,
) -> StreamingQuery:
    """Start a stream that appends revisions with surrogate keys and quarantines unresolved ones.

    Keys are looked up in ``star`` if given, otherwise in the warehouse's star schema as of each
    micro-batch. The ``remarks`` column is dropped.
    """

    def route_revisions(load: Load, batch_df: DataFrame) -> None:
        keyed_df = resolve_keys(batch_df, star or read_stored_star(load))
        is_resolved = col("status") == RESOLVED
        run_concurrently(
            load.spark,
            lambda: load.append(KEYED_REVISIONS, keyed_df.where(is_resolved)),
            lambda: load.append(REJECTED_REVISIONS, keyed_df.where(~is_resolved)),
        )

    revisions = deduplicate_revisions(feed.drop("remarks"))
    return start_foreach_batch_stream(
        revisions, warehouse, KEYED_REVISIONS, route_revisions, every
    )


def follow_daily_revisions(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count revisions, withdrawals and late arrivals by source and revision date."""
    is_late = col("received_at") > col("revised_at") + expr(_LATENESS_THRESHOLD)
    metric_conditions = {
        "revisions": lit(True),
        "withdrawals": isnull("electricity_twh"),
        "late_revisions": is_late,
    }
    metrics_df = feed.select(
        "revision_id",
        to_date("revised_at").alias("revision_day"),
        "source_code",
        *(
            condition.cast("bigint").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )

    def update_counts(load: Load, batch_df: DataFrame) -> None:
        counts_df = batch_df.drop("revision_id")
        if DAILY_REVISIONS in load:
            counts_df = counts_df.unionByName(load.read(DAILY_REVISIONS))
        sums = (F.sum(name).alias(name) for name in metric_conditions)
        load.write(
            DAILY_REVISIONS, counts_df.groupBy("revision_day", "source_code").agg(*sums)
        )

    return start_foreach_batch_stream(
        deduplicate_revisions(metrics_df),
        warehouse,
        DAILY_REVISIONS,
        update_counts,
        every,
    )

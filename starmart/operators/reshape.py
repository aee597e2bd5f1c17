"""Reshaping operators, including unpivots, labeled unions and period spines."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import StructType


def inline_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from literal rows and a DDL schema, embedded in the query plan."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)


def labeled_union(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending the source table's name as ``label_col``."""
    labeled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def unpivot(
    df: DataFrame, id_cols: Sequence[str], projections: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Expand each row into one row per projection, in a single scan.

    Every projection maps the same output column names to expressions, so several measures can be
    unpivoted at once.
    """
    structs = (
        struct(*(expr.alias(name) for name, expr in p.items())) for p in projections
    )
    return df.select(*id_cols, inline(array(*structs)))


def trim_grid(
    cells: DataFrame, entity_col: str, axis_col: str, value_col: str
) -> DataFrame:
    """Drop the ``axis_col`` slices of each entity's dense grid in which every value is null."""
    window = Window.partitionBy(entity_col, axis_col)
    return (
        cells.withColumn("_kept", count(value_col).over(window) > 0)
        .where("_kept")
        .drop("_kept")
    )


def period_spine(df: DataFrame, period_col: str, through: int) -> DataFrame:
    """Generate every period from the first in ``df`` to the last, or to ``through`` if later.

    Each row has the last period in ``df`` as ``last_observed``. Empty input gives an empty spine.
    """
    bounds = df.agg(
        F.min(period_col).alias("first"), F.max(period_col).alias("last_observed")
    )
    periods = sequence("first", greatest("last_observed", lit(through)))
    return bounds.select(explode(periods).alias(period_col), "last_observed")

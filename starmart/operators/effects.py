"""Two-way fixed effects for an unbalanced panel of many entities over few periods."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, lit, map_from_arrays, struct

from starmart.scratch import materialize


def two_way_effects(
    panel: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Add the least-squares ``entity_effect``, ``period_effect`` and ``residual`` to each row.

    The panel has one row per entity and period. Period effects average to zero over the rows.

    Given the period effects, an entity's effect is the mean of its period-adjusted values.
    Substituting this into the normal equations leaves one equation per period, summed over
    entities in a single pass, so the fit is exact without iterating.
    """
    panel = materialize(panel)
    period_counts = panel.groupBy(period_col).count().toArrow().sort_by(period_col)
    periods = period_counts[period_col].to_numpy()
    weights = period_counts["count"].to_numpy()
    effects = np.zeros(0)
    if len(periods):
        equations = _build_normal_equations(
            panel, entity_col, period_col, value_col, periods
        )
        # The system is singular: the effects are only identified up to an additive constant.
        effects = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-13)[0]
        effects -= np.average(effects, weights=weights)

    effect_by_period = map_from_arrays(
        lit(periods.tolist()).cast("array<bigint>"),
        lit(effects.tolist()).cast("array<double>"),
    )
    adjusted_value = col(value_col) - col("period_effect")
    return (
        panel.withColumn("period_effect", effect_by_period[col(period_col)])
        .withColumn(
            "entity_effect", avg(adjusted_value).over(Window.partitionBy(entity_col))
        )
        .withColumn("residual", adjusted_value - col("entity_effect"))
    )


def _build_normal_equations(
    panel: DataFrame,
    entity_col: str,
    period_col: str,
    value_col: str,
    periods: np.ndarray,
) -> np.ndarray:
    """Return the normal equations for the period effects as an augmented matrix ``[A | b]``."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        equations = np.zeros((len(periods), len(periods) + 1))
        for batch in batches:
            lengths = batch["periods"].map(len).to_numpy()
            indices = (
                np.repeat(np.arange(len(batch)), lengths),
                np.searchsorted(periods, np.concatenate(batch["periods"].to_numpy())),
            )
            observed, values = np.zeros((2, len(batch), len(periods)))
            observed[indices], values[indices] = 1, np.concatenate(
                batch["values"].to_numpy()
            )
            mean_weights = (observed / lengths[:, None]).T
            equations[:, :-1] += np.diag(observed.sum(axis=0)) - mean_weights @ observed
            equations[:, -1] += values.sum(axis=0) - mean_weights @ values.sum(axis=1)
        yield pd.DataFrame(
            {"cell": np.arange(equations.size), "term": equations.ravel()}
        )

    series = panel.groupBy(entity_col).agg(
        collect_list(struct(period_col, value_col)).alias("points")
    )
    points = col("points")
    terms = (
        series.select(
            points[period_col].alias("periods"), points[value_col].alias("values")
        )
        .mapInPandas(compute_partial_sums, "cell BIGINT, term DOUBLE")
        .groupBy("cell")
        .agg(F.sum("term").alias("term"))
    )
    return terms.toArrow().sort_by("cell")["term"].to_numpy().reshape(len(periods), -1)

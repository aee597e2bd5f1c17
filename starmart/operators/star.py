"""Slicing, joining and aggregating a star schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit

from starmart.operators.joins import lookup_join
from starmart.operators.measures import Measure, row_count
from starmart.operators.reshape import unpivot
from starmart.operators.sizing import fits_broadcast, repartition_for_write
from starmart.scratch import materialize

_MAX_PUSHED_KEYS = 200


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose unique ``key`` column has the same name in the fact table.

    ``fixed_size`` marks a dimension that doesn't grow with the data, such as a calendar, and is
    always safe to broadcast. Other dimensions are broadcast only after a size check. If the
    dimension is known to have a single row (``only_row``), the join is skipped entirely.
    """

    name: str
    rows: DataFrame
    key: str
    fixed_size: bool = False
    only_row: Row | None = None

    def with_attributes(self, attributes: Sequence[str]) -> DataFrame:
        """Select the key and any of the ``attributes`` present in this dimension."""
        columns = [
            name
            for name in self.rows.columns
            if name in attributes and name != self.key
        ]
        return self.rows.select(self.key, *columns)

    def attach(self, fact_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        """Inner join the facts to this dimension, adding any of the ``attributes`` it has."""
        dim_df = self.with_attributes(attributes)
        if self.only_row:
            fields = (column for column in dim_df.schema if column.name != self.key)
            literals = {
                c.name: lit(self.only_row[c.name]).cast(c.dataType) for c in fields
            }
            return fact_df.where(col(self.key) == self.only_row[self.key]).withColumns(
                literals
            )
        if self.fixed_size:
            return fact_df.join(broadcast(dim_df), self.key)
        return lookup_join(fact_df, dim_df, [self.key])

    def unmatched_keys(self, fact_df: DataFrame) -> DataFrame:
        """Return the row ``count`` per foreign key that is null or missing from this dimension."""
        return fact_df.groupBy(self.key).count().join(self.rows, self.key, "left_anti")


@dataclass(frozen=True)
class StarSchema:
    """A fact table and its dimensions. Queries include only facts that match every dimension.

    ``known_keys`` maps a fact column to all of its values when storage metadata provides them, as
    it does for partition columns.
    """

    fact: DataFrame
    dimensions: tuple[Dimension, ...]
    known_keys: Mapping[str, Sequence[object]] = field(default_factory=dict)

    def dimension(self, name: str) -> DataFrame:
        """Return the named dimension's DataFrame."""
        return {dimension.name: dimension.rows for dimension in self.dimensions}[name]

    def with_fact(self, fact_df: DataFrame) -> StarSchema:
        """Return a star schema with the same dimensions and a different fact table."""
        return StarSchema(fact_df, self.dimensions)

    def with_dimension(self, name: str, dim_df: DataFrame) -> StarSchema:
        """Return a copy with the named dimension's rows replaced."""
        return self._with_changes(name, rows=dim_df, only_row=None)

    def using(self, *names: str) -> StarSchema:
        """Return a copy with only the named dimensions; facts need not match the others."""
        return replace(
            self, dimensions=tuple(d for d in self.dimensions if d.name in names)
        )

    def where(self, condition: Column) -> StarSchema:
        """Filter the fact table by a condition on its own columns."""
        return self.with_fact(self.fact.where(condition))

    def with_values(self, measure: str) -> StarSchema:
        """Filter to facts whose ``measure`` is not null."""
        return self.where(col(measure).isNotNull())

    def slice(self, **members: object) -> StarSchema:
        """Filter to facts whose dimension attributes equal a value, or one of a list of values.

        If only a few rows of a growing dimension match, their keys are also pushed down as a
        predicate on the fact table, so the scan can skip the row groups of other members.
        """
        star = self
        for attribute, selection in members.items():
            values = selection if isinstance(selection, list | tuple) else [selection]
            dim = star._owner(attribute)
            filtered_df = dim.rows.where(col(attribute).isin(*values))
            star = star.with_dimension(dim.name, filtered_df)
            if not dim.fixed_size:
                keys = [
                    key
                    for (key,) in filtered_df.select(dim.key).take(_MAX_PUSHED_KEYS + 1)
                ]
                if len(keys) <= _MAX_PUSHED_KEYS:
                    star = star.where(col(dim.key).isin(keys))
        return star

    def latest(self, period: str) -> StarSchema:
        """Slice to the latest ``period`` referenced by any fact, regardless of its other keys.

        The period is resolved eagerly. Its keys then filter the fact table as literals, which lets
        every later scan prune other periods' partitions and row groups.
        """
        calendar = self._owner(period)
        if not calendar.fixed_size:
            raise ValueError(f"{calendar.name} grows, so it is no calendar")
        referenced_rows = self._used_rows(calendar).where(isnotnull(period)).collect()
        max_period = max((row[period] for row in referenced_rows), default=None)
        latest = [row for row in referenced_rows if row[period] == max_period]
        keys = [row[calendar.key] for row in latest]
        in_range = col(calendar.key).between(
            min(keys, default=None), max(keys, default=None)
        )
        star = self.slice(**{period: max_period}).where(in_range)
        return star._with_changes(
            calendar.name, only_row=latest[0] if len(latest) == 1 else None
        )

    def flatten(self, *columns: str) -> DataFrame:
        """Denormalize to one row per fact, with the named fact columns and dimension attributes."""
        df = self.fact
        for dimension in sorted(self.dimensions, key=lambda dim: not dim.fixed_size):
            df = dimension.attach(df, columns)
        return df.select(*columns)

    def aggregate(self, by: Sequence[str], **measures: Measure) -> DataFrame:
        """Aggregate by any attributes. Measures may use fact and fixed-size dimension columns.

        Broadcastable dimensions are joined first, which leaves a single shuffle. For larger ones,
        the facts are pre-aggregated by join key to mitigate skew: a hot key covering a third of
        the fact table reaches the join as only a few rows.
        """
        df, large_dims = self.fact, {}
        for dimension in self.dimensions:
            if dimension.fixed_size:
                df = dimension.attach(df, dimension.rows.columns)
            elif fits_broadcast(dim_df := dimension.with_attributes(by)):
                df = df.join(broadcast(dim_df), dimension.key)
            else:
                large_dims[dimension.key] = dim_df
        if not large_dims:
            aggs = (
                measure.whole(measure.value).alias(name)
                for name, measure in measures.items()
            )
            return df.groupBy(*by).agg(*aggs)

        grain = [name for name in df.columns if name in by or name in large_dims]
        partial_aggs = (m.partial(m.value).alias(name) for name, m in measures.items())
        df = df.groupBy(*grain).agg(*partial_aggs)
        for key, dim_df in large_dims.items():
            df = df.join(dim_df, key)
        final_aggs = (m.merge(col(name)).alias(name) for name, m in measures.items())
        return df.groupBy(*by).agg(*final_aggs)

    def aggregate_across(
        self,
        attribute: str,
        by: Sequence[str],
        together: str | None = None,
        **measures: Measure,
    ) -> DataFrame:
        """Like ``aggregate``, with each group split by a fixed-size dimension's ``attribute``.

        Each group gets a row for every attribute value, with null measures where it has no facts.
        The values are pivoted into one wide row per group and unpivoted at the end, which cuts
        shuffle volume severalfold. If ``together`` names a column, the result is partitioned by
        it, so windows partitioned by that column need no further shuffle.
        """
        dim = self._owner(attribute)
        if not dim.fixed_size:
            raise ValueError(f"{dim.name} grows, so it cannot be spread over columns")
        members = dim.rows.select(attribute).toArrow()[0].unique().to_pylist()
        pivot_measures = {
            f"_{name}_{index}": measure.where(col(attribute) == member)
            for index, member in enumerate(members)
            for name, measure in measures.items()
        }
        if not pivot_measures:
            return self.aggregate([*by, attribute], **measures)
        wide_df = self.aggregate(by, **pivot_measures)
        projections = [
            {
                attribute: lit(member),
                **{name: col(f"_{name}_{index}") for name in measures},
            }
            for index, member in enumerate(members)
        ]
        return unpivot(
            wide_df.repartition(together) if together else wide_df, by, projections
        )

    def aggregate_for_storage(
        self, by: Sequence[str], attribute: str, partition_by: str, **measures: Measure
    ) -> DataFrame:
        """Aggregate on ``by`` and ``attribute``, repartitioned by ``partition_by`` for writing.

        The attribute must belong to a fixed-size dimension. Its values are pivoted into one wide
        row per group for all shuffles, including the repartition, and unpivoted at the end.
        """
        dim = self._owner(attribute)
        if not dim.fixed_size:
            raise ValueError(f"{dim.name} grows, so it cannot be spread over columns")
        members = dim.rows.select(attribute).toArrow()[0].unique().to_pylist() or [None]
        literals = [
            lit(member).cast(dim.rows.schema[attribute].dataType) for member in members
        ]
        all_measures = {**measures, "_facts": row_count()}
        pivot_measures = {
            f"_{name}_{index}": measure.where(col(attribute).eqNullSafe(literal))
            for index, literal in enumerate(literals)
            for name, measure in all_measures.items()
        }
        projections = [
            {
                attribute: literal,
                **{name: col(f"_{name}_{index}") for name in all_measures},
            }
            for index, literal in enumerate(literals)
        ]
        wide_df = repartition_for_write(
            self.aggregate(by, **pivot_measures), partition_by
        )
        return unpivot(wide_df, by, projections).where(col("_facts") > 0).drop("_facts")

    def flag_orphans(self) -> DataFrame:
        """Return every fact row with one flag per dimension, true where its key has no match.

        The flag columns are named after the dimensions. If a dimension is too large to broadcast,
        the facts are joined to their unmatched keys instead, which are usually few.
        """
        df = self.fact
        for dimension in self.dimensions:
            key = dimension.key
            match_flag = lit(True).alias("_found")
            keys_df = dimension.rows.select(key, match_flag)
            if dimension.fixed_size or fits_broadcast(keys_df):
                df = df.join(broadcast(keys_df), key, "left")
                is_orphan = isnull("_found")
            else:
                unmatched = materialize(
                    dimension.unmatched_keys(self.fact).select(key, match_flag)
                )
                df = lookup_join(df, unmatched, [key], "left")
                is_orphan = isnull(key) | isnotnull("_found")
            df = df.withColumn(dimension.name, is_orphan).drop("_found")
        return df

    def _with_changes(self, name: str, **changes: object) -> StarSchema:
        updated = (
            replace(dim, **changes) if dim.name == name else dim
            for dim in self.dimensions
        )
        return replace(self, dimensions=tuple(updated))

    def _used_rows(self, dimension: Dimension) -> DataFrame:
        """Return dimension rows referenced by any fact, using a union to avoid a broadcast job."""
        key, dim_df = dimension.key, dimension.rows
        if key in self.known_keys:
            return dim_df.where(col(key).isin(list(self.known_keys[key])))
        unioned = dim_df.unionByName(
            self.fact.select(key, lit(True).alias("_used")), allowMissingColumns=True
        )
        merged = unioned.groupBy(key).agg(
            *(F.max(c).alias(c) for c in unioned.columns if c != key)
        )
        return merged.where("_used").drop("_used")

    def _owner(self, attribute: str) -> Dimension:
        for dimension in self.dimensions:
            if attribute in dimension.rows.columns:
                return dimension
        raise ValueError(f"No dimension has the attribute {attribute!r}")

"""Not-null, unique and primary-key constraints, which Parquet storage doesn't enforce by itself."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnull,
    lit,
    shiftright,
    when,
)
from pyspark.sql.types import IntegralType

from starmart.operators.joins import lookup_join
from starmart.operators.reshape import unpivot

ALL_COLUMNS = "*"


@dataclass(frozen=True)
class Constraints:
    """The constraints on a table. ``ALL_COLUMNS`` in ``not_null`` forbids nulls in every column.

    Uniqueness is only checked for keys without nulls, so ``not_null`` must cover the primary key.
    """

    not_null: tuple[str, ...]
    primary_key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()

    def __post_init__(self) -> None:
        if ALL_COLUMNS not in self.not_null and not set(self.primary_key) <= set(
            self.not_null
        ):
            raise ValueError("The columns of a primary key must be declared not null")

    @property
    def keys(self) -> list[tuple[str, tuple[str, ...]]]:
        """Each key's constraint type and columns."""
        return [
            ("primary_key", self.primary_key),
            *(("unique", key) for key in self.unique),
        ]


class ConstraintViolation(ValueError):
    """Raised when the incoming rows, available as ``offered``, violate a table's constraints."""

    def __init__(
        self, table: str, df: DataFrame, constraints: Constraints, violating_rows: int
    ):
        super().__init__(
            f"Load of {table} refused: {violating_rows} rows break {constraints}"
        )
        self.offered = df
        self.constraints = constraints
        self.violating_rows = violating_rows

    def report(self) -> DataFrame:
        """Return each violated constraint with its number of violating rows."""
        return constraint_report(self.offered, self.constraints).where(
            col("violating_rows") > 0
        )


def constraint_report(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return one row per constraint with ``violating_rows`` and, for keys, ``repeated_keys``."""
    null_counts = df.agg(
        array(
            *(count_if(_has_null(df, [name])) for name in constraints.not_null)
        ).alias("n")
    )
    null_report = [
        {
            "constraint_type": lit("not_null"),
            "column_names": lit(name),
            "violating_rows": col("n")[index],
            "repeated_keys": lit(None).cast("bigint"),
        }
        for index, name in enumerate(constraints.not_null)
    ]
    key_reports = (
        _find_duplicate_keys(df, key).agg(
            lit(constraint_type).alias("constraint_type"),
            lit(",".join(key)).alias("column_names"),
            coalesce(F.sum("_rows"), lit(0)).alias("violating_rows"),
            count("*").alias("repeated_keys"),
        )
        for constraint_type, key in constraints.keys
    )
    return reduce(
        DataFrame.unionByName, key_reports, unpivot(null_counts, [], null_report)
    )


def enforce_constraints(table: str, df: DataFrame, constraints: Constraints) -> None:
    """Check all constraints in one pass and raise ``ConstraintViolation`` if any is violated."""
    if _passes_bitmap_check(df, constraints):
        return
    keys = [list(key) for _, key in constraints.keys]
    flagged = df.withColumn("_has_null", _has_null(df, constraints.not_null))
    key_cols = dict.fromkeys(chain.from_iterable(keys))
    groups = (
        flagged.groupingSets(keys, *key_cols)
        if len(keys) > 1
        else flagged.groupBy(*key_cols)
    )
    violations = when((count("*") > 1) | bool_or("_has_null"), count("*")).alias(
        "_faults"
    )
    violating_rows = groups.agg(violations).agg(F.sum("_faults")).first()[0]
    if violating_rows and constraints.unique:
        # Recount, because the aggregation above counts a row once for every key it violates.
        violating_rows = df.count() - filter_valid_rows(df, constraints).count()
    if violating_rows:
        raise ConstraintViolation(table, df, constraints, violating_rows)


def filter_valid_rows(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Return the rows that violate no constraint. All rows sharing a duplicate key are dropped."""
    value_cols = [name for name in df.columns if name not in constraints.primary_key]
    is_valid = (count("*") == 1) & ~bool_or(_has_null(df, constraints.not_null))
    valid_df = (
        df.groupBy(*constraints.primary_key)
        .agg(
            is_valid.alias("_conforms"),
            *(first(name).alias(name) for name in value_cols),
        )
        .where("_conforms")
    )
    for key in constraints.unique:
        valid_df = lookup_join(
            valid_df, _find_duplicate_keys(df, key).select(*key), key, "left_anti"
        )
    return valid_df.select(*df.columns)


def _passes_bitmap_check(df: DataFrame, constraints: Constraints) -> bool:
    """Return whether all rows are valid and the table's only key ends in an integer column.

    Keys that differ only in that integer's lowest six bits are shuffled as a single bitmap row,
    with one bit per key. A duplicate key results in fewer set bits than rows.
    """
    *prefix_cols, last_col = constraints.primary_key
    if constraints.unique or not isinstance(
        df.select(last_col).schema[0].dataType, IntegralType
    ):
        return False
    bit = expr(f"shiftleft(1L, CAST(`{last_col}` & 63 AS INT))")
    bitmap = bit_or(when(_has_null(df, constraints.not_null), 0).otherwise(bit))
    buckets = df.groupBy(*prefix_cols, shiftright(last_col, 6))
    invalid_buckets = buckets.agg(
        (bit_count(bitmap) < count("*")).alias("_faulty")
    ).where("_faulty")
    return invalid_buckets.count() == 0


def _has_null(df: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, df.columns if ALL_COLUMNS in columns else columns))


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    counts = df.where(~_has_null(df, key)).groupBy(*key).agg(count("*").alias("_rows"))
    return counts.where(col("_rows") > 1)

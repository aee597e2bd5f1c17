"""Tests for validating composite primary keys whose last column is an integer."""

import pytest

from starmart.operators.constraints import (
    Constraints,
    ConstraintViolation,
    enforce_constraints,
)
from tests.samples import make_df
from tests.shuffles import count_shuffled_rows

KEY_CONSTRAINTS = Constraints(
    not_null=("owner", "number", "value"), primary_key=("owner", "number")
)
DISTINCT_ROWS = [
    (1, number, 0) for number in (-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**63 - 1)
]
COLUMNS = "owner INT, number BIGINT, value INT"


def test_adjacent_keys_are_shuffled_as_one_row(spark):
    df = spark.range(9000).selectExpr(
        "id DIV 9 AS owner", "id % 9 AS number", "id AS value"
    )
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: enforce_constraints("test", df, KEY_CONSTRAINTS)
        )
        < 1100
    )


@pytest.mark.parametrize(
    ("extra", "violating"),
    [
        ((1, -1, 0), 2),
        ((1, 31, 0), 2),
        ((1, 63, 0), 2),
        ((1, None, 0), 1),
        ((1, 5, None), 1),
    ],
)
def test_rejects_single_duplicate_or_null_among_adjacent_keys(spark, extra, violating):
    with pytest.raises(ConstraintViolation) as exc_info:
        enforce_constraints(
            "test", make_df(spark, [*DISTINCT_ROWS, extra], COLUMNS), KEY_CONSTRAINTS
        )
    assert exc_info.value.violating_rows == violating

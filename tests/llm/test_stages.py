"""Tests for checkpointing pipeline stages and resuming after a failure."""

import pytest
from pyspark.sql.functions import assert_true, col

from starmart.llm.stages import run_stages
from starmart.scratch import materialize
from tests.comparing import tuples
from tests.llm.corpus import list_scratch_tables


def keep_even(spark, docs, data_dir):
    return materialize(docs.where("id % 2 = 0"))


def double(spark, docs, data_dir):
    return docs.withColumn("id", 2 * col("id"))


def fail_on_one_row(spark, docs, data_dir):
    return docs.where(assert_true(col("id") != 4, "stopped").isNull())


def never_run(spark, docs, data_dir):
    pytest.fail("A finished stage ran again")


def test_failed_run_resumes_after_completed_stages(spark, tmp_path):
    docs = spark.range(6)
    stages_dir = str(tmp_path)
    tables_before = list_scratch_tables(spark)
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            docs, [("even", keep_even), ("double", fail_on_one_row)], "data", stages_dir
        )
    resumed_df = run_stages(
        docs, [("even", never_run), ("double", double)], "data/", stages_dir
    )
    assert tuples(resumed_df) == [(0,), (4,), (8,)]
    assert list_scratch_tables(spark) == tables_before


def test_rejects_checkpoints_from_different_inputs(spark, tmp_path):
    docs, stages_dir = spark.range(0), str(tmp_path)
    assert run_stages(docs, [("double", double)], "data", stages_dir).isEmpty()
    with pytest.raises(ValueError, match="was made from"):
        run_stages(docs, [("double", double)], "other", stages_dir)
    with pytest.raises(ValueError, match="was made from"):
        run_stages(docs, [("even", keep_even), ("double", double)], "data", stages_dir)

"""Tests for the compression-based quality classifier on held-out text."""

import zlib
from random import Random

import pytest
from pyspark.sql.functions import col, crc32, when

from starmart.llm.quality_classifier import (
    classify,
    fit_quality_model,
    filter_by_quality_score,
)
from starmart.llm.queries import quality_scores, train_quality_model
from tests.comparing import tuples
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.samples import make_df

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


@pytest.fixture(scope="module")
def model(spark):
    random = Random(2)
    labels = [int(n % 4 > 0) for n in range(400)]
    texts = [
        (prose if label else junk)(random, random.randint(20, 200)) for label in labels
    ]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 1), (9999, 0)]
    return fit_quality_model(
        with_conflicting_columns(documents(spark, texts), "quality", "label", "data"),
        with_conflicting_columns(
            make_df(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA),
            "text",
            "key",
        ),
    )


def test_filter_keeps_unseen_prose_and_drops_unseen_junk(spark, model, random):
    texts = [
        generate(random, size)
        for generate in (prose, junk)
        for size in (*range(30, 70), 100_000)
    ]
    filtered_df = filter_by_quality_score(documents(spark, texts), model)
    assert tuples(filtered_df.select("doc_id")) == [(doc_id,) for doc_id in range(41)]


def test_detects_junk_at_start_or_end_of_text(spark, model, random):
    clean = prose(random, 5000)
    noisy = "$$$ ".join(prose(random, 50_000).split())
    scored_df = classify(documents(spark, [clean, clean + noisy, noisy + clean]), model)
    assert tuples(scored_df.select("doc_id", "predicted")) == [(0, 1), (1, 0), (2, 0)]


def test_handles_edge_case_rows_conflicting_columns_threshold_ties_and_empty_input(
    spark, model
):
    df = with_conflicting_columns(
        make_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2], COLUMNS), "score"
    )
    scored_rows = classify(df, model).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
    assert all(0 <= row.score == scores[row.text] <= 1 for row in scored_rows)
    assert tuples(
        filter_by_quality_score(df, model, threshold=min(scores.values()))
    ) == tuples(df)
    assert classify(df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.6, 1), (0, 0, 0.4)]
)
def test_scores_follow_class_prior_when_a_class_is_missing(spark, label, low, high):
    df = documents(spark, [*EDGE_CASE_TEXTS, *map(str, range(20))])
    fitted_model = fit_quality_model(
        df, make_df(spark, [(n, label) for n in range(29)], LABELS_SCHEMA)
    )
    assert all(low <= row.score <= high for row in classify(df, fitted_model).collect())


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium_dir):
    labels = read_column_by_key(medium_dir, "labels", "doc_id", "quality")
    rows = quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = [
        (row, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        sum(row.predicted == label for row, label in held_out) / len(held_out) >= 0.95
    )
    assert (
        sum((row.score - label) ** 2 for row, label in held_out) / len(held_out) <= 0.04
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert train_quality_model(spark, str(tmp_path)) == train_quality_model(
        spark, small_dir
    )

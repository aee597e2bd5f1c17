"""Compression-based text quality classifier.

One zstandard dictionary is trained on good text and another on bad text. The more bytes the good
dictionary saves over the bad one, the more likely a text is to be good. On long inputs a compressor
relies on the input's own history instead, so texts are compressed in short, independent segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exp,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from starmart.llm.expressions import null_to_empty
from starmart.parallel import run_concurrently
from starmart.scratch import materialize, scratch_scope

MIN_SCORE = 0.3

_SEGMENT_BYTES = 128
_COMPRESSION_LEVEL = 3
_RIDGE_PENALTY = 0.1


class DictionaryPair(NamedTuple):
    """Two zstandard dictionaries of about the same size."""

    good: bytes
    bad: bytes


@dataclass(frozen=True)
class QualityModel:
    """Dictionary pairs and the logistic regression coefficients that map features to a score."""

    dictionaries: tuple[DictionaryPair, ...]
    intercept: float = 0.0
    difference_weight: float = 0.0
    novelty_weight: float = 0.0

    def evidence(self, text: Column | str) -> Column:
        """Compute the ``difference`` and ``novelty`` features of a full text (0 and 1 if empty).

        ``difference`` is ``(bad - good) / (bad + good)``, using the compressed size under each
        dictionary. ``novelty`` is the ratio of unsegmented to segmented compressed size, and
        corrects for repetition that segments alone cannot detect. Both are averaged over the pairs.
        """
        dictionaries = list(map(tuple, self.dictionaries))

        @arrow_udf("difference DOUBLE, novelty DOUBLE")
        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = [list(map(_build_compressor, pair)) for pair in dictionaries]
            for texts in batches:
                features = [
                    _compression_features(data.as_py(), *pair)
                    for data in texts
                    for pair in pairs
                ]
                means = np.reshape(features, (-1, len(pairs), 2)).mean(axis=1)
                yield pa.StructArray.from_arrays(
                    list(means.T), ["difference", "novelty"]
                )

        return extract_features(null_to_empty(text).cast("binary"))

    def score(self, text: Column | str) -> Column:
        """Estimate the probability that a text is good."""
        features = self.evidence(text)
        logit = self.intercept + self.difference_weight * features["difference"]
        return 1 / (1 + exp(-(logit + self.novelty_weight * features["novelty"])))


@scratch_scope()
def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    sample_bytes: int = 4 << 20,
    dictionary_bytes: int = 32 << 10,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a model on up to ``max_examples`` hash-sampled documents labelled 1 (good) or 0 (bad).

    The examples are split into two folds with no text in common. Each fold trains a dictionary pair
    on at most ``sample_bytes`` of segments per label, sampled from across its texts. The score is
    then calibrated on each pair's out-of-fold features.

    Null keys and other labels are ignored. Duplicate keys are deduplicated to their minimum label
    and maximum text. With no examples every score is 0.5, and with a single class, scores are
    biased toward that class.
    """
    texts = documents.select(key, null_to_empty(text).cast("binary")).toDF(
        "key", "data"
    )
    valid_labels = (
        labels.where(col(label).isin(0, 1)).select(key, label).toDF("key", "label")
    )
    matched_labels = (
        valid_labels.groupBy("key")
        .agg(F.min("label").alias("label"))
        .join(texts, "key", "left_semi")
    )
    sampled_keys = broadcast(
        matched_labels.orderBy(xxhash64("key")).limit(max_examples)
    )
    examples = texts.join(sampled_keys, "key").groupBy("key", "label")
    sample = materialize(examples.agg(F.max("data").alias("data")))
    folds = [sample.where(pmod(F.hash("data"), 2) == fold) for fold in (0, 1)]

    def fit_fold(
        train_df: DataFrame, holdout_df: DataFrame
    ) -> tuple[DictionaryPair, list]:
        pair = _build_dictionary_pair(train_df, sample_bytes, dictionary_bytes)
        features = QualityModel((pair,)).evidence(col("data").cast("string"))
        return (
            pair,
            holdout_df.select(
                "label", features["difference"], features["novelty"]
            ).collect(),
        )

    fold_tasks = (partial(fit_fold, *split) for split in permutations(folds))
    pairs, holdout_rows = zip(
        *run_concurrently(documents.sparkSession, *fold_tasks), strict=True
    )
    calibration_data = np.array(sorted(chain(*holdout_rows)), float).reshape(-1, 3)
    return QualityModel(
        pairs, *_calibrate(calibration_data[:, 1:], calibration_data[:, 0])
    )


def classify(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Add each full text's ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null text is scored as empty. Rows are scored independently, including duplicates, and the new
    columns overwrite any existing columns with the same names.
    """
    scored = documents.withColumn("score", model.score(text))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    documents: DataFrame,
    model: QualityModel,
    threshold: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``classify`` predicts to be good, with their columns unchanged."""
    return documents.where(model.score(text) >= threshold)


def _build_dictionary_pair(
    sample: DataFrame, sample_bytes: int, dictionary_bytes: int
) -> DictionaryPair:
    class_segments = [
        _sample_segments(sample.where(col("label") == label), sample_bytes)
        for label in (1, 0)
    ]
    # Dictionaries of unequal size would favor the label with more text.
    size = min(
        dictionary_bytes, *(sum(map(len, segments)) // 2 for segments in class_segments)
    )
    return DictionaryPair(
        *(_build_dictionary(segments, size) for segments in class_segments)
    )


def _sample_segments(sample: DataFrame, total_bytes: int) -> list[bytes]:
    starts = sequence(lit(1), length("data"), lit(_SEGMENT_BYTES))
    segment_array = transform(
        starts, lambda start: substring("data", start, _SEGMENT_BYTES)
    )
    segments = (
        sample.where(length("data") > 0)
        .select(explode(segment_array).alias("segment"))
        .distinct()
    )
    sampled = segments.orderBy(xxhash64("segment")).limit(total_bytes // _SEGMENT_BYTES)
    return sampled.toArrow()["segment"].to_pylist()


def _build_dictionary(segments: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw text if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            size, list(segments), k=64, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(segments)[: 2 * size]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _compression_features(
    data: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor
) -> tuple[float, float]:
    segments = [
        data[i : i + _SEGMENT_BYTES] for i in range(0, len(data) or 1, _SEGMENT_BYTES)
    ]
    good_size, bad_size = (
        sum(map(len, map(compressor.compress, segments))) for compressor in (good, bad)
    )
    unsegmented_size = len((good if good_size <= bad_size else bad).compress(data))
    return (bad_size - good_size) / (bad_size + good_size), unsegmented_size / min(
        good_size, bad_size
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic curve to smoothed labels (Platt scaling) and return its intercept and weights.

    Each iteration minimizes a quadratic upper bound on the loss, so the fit always converges.
    """
    if not len(labels):
        return [0.0] * (1 + features.shape[1])
    n_good = labels.sum()
    n_bad = len(labels) - labels.sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    mean = features.mean(0)
    std = features.std(0) + 1e-6
    inputs = np.column_stack([np.ones(len(labels)), (features - mean) / std])
    ridge = np.diag([0, *[_RIDGE_PENALTY] * features.shape[1]])
    weights, delta = np.zeros(inputs.shape[1]), np.inf
    while delta > 1e-7:
        logits = np.maximum(np.abs(inputs @ weights), 1e-9)
        curvature = np.tanh(logits / 2) / (2 * logits)
        new_weights = np.linalg.solve(
            (inputs.T * curvature) @ inputs + ridge, inputs.T @ (targets - 0.5)
        )
        weights, delta = new_weights, np.abs(new_weights - weights).max()
    slopes = weights[1:] / std
    return [float(weights[0] - slopes @ mean), *slopes.tolist()]

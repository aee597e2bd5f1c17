"""Predict income bands from electricity generation for country versions with missing GDP."""

import logging
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, avg, col, count, lit, log, when

from starmart.operators.measures import max_measure, total
from starmart.operators.star import StarSchema
from starmart.parallel import run_concurrently
from starmart.plans.energy import INCOME_BANDS, SOURCES
from starmart.plans.inputs import read_star
from starmart.plans.models.mixes import source_fraction_columns
from starmart.plans.reports.generation import pivot_generation_by_source
from starmart.scratch import materialize
from starmart.sources.warehouse import Table, Warehouse

_log = logging.getLogger(__name__)

MODEL_NAME = "models.income_band_classifier"
ACCURACY = Table("models.income_band_accuracy")

FIRST_TEST_YEAR = 2021

_FRACTION_COLUMNS = [f"{source.code}_fraction" for source in SOURCES]
_FEATURE_COLUMNS = ["year", "log_population", "log_twh_per_person", *_FRACTION_COLUMNS]


def build_income_examples(
    star: StarSchema, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Build one example per country version and year, with features, ``stored_band`` and ``split``.

    The band is derived from GDP, so no feature uses GDP, which avoids target leakage. The latest
    years are held out for testing because the model is meant to predict unseen years.
    """
    filtered_star = star.where((col("electricity_twh") > 0) & (col("population") > 0))
    band = col("gdp_per_capita_band")
    split = (
        when(~band.isin(*INCOME_BANDS.labels), "unlabeled")
        .when(col("year") >= first_test_year, "test")
        .otherwise("train")
    )
    return pivot_generation_by_source(
        filtered_star,
        ["country_key", "year", "gdp_per_capita_band"],
        total_twh=total("electricity_twh"),
        people=max_measure("population"),
    ).select(
        "country_key",
        "year",
        split.alias("split"),
        band.alias("stored_band"),
        log("people").alias("log_population"),
        (log("total_twh") - log("people")).alias("log_twh_per_person"),
        *(
            fraction.alias(name)
            for name, fraction in zip(
                _FRACTION_COLUMNS, source_fraction_columns(), strict=True
            )
        ),
    )


def train_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a model that adds ``predicted_band``, using only the training split.

    If the training split is empty, return a constant model that predicts the middle band.
    """
    labels = list(INCOME_BANDS.labels)
    label_index = array_position(lit(labels), col("stored_band")) - 1
    train_df = examples.where(col("split") == "train").withColumn("label", label_index)
    if train_df.isEmpty():
        statement = (
            f"SELECT *, '{labels[len(labels) // 2]}' AS predicted_band FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=statement)])
    stages = [
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.005, maxIter=30, tol=1e-4),
        IndexToString(inputCol="prediction", outputCol="predicted_band", labels=labels),
    ]
    return Pipeline(stages=stages).fit(train_df)


def compute_accuracy_by_split(predictions: DataFrame) -> DataFrame:
    """Return the example count and accuracy for the training and test splits."""
    is_correct = col("predicted_band") == col("stored_band")
    return (
        predictions.where(col("split") != "unlabeled")
        .groupBy("split")
        .agg(
            count("*").alias("examples"),
            avg(is_correct.cast("double")).alias("accuracy"),
        )
    )


def income_band_classifier(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Train the classifier, save it with its accuracy, and predict a band for every example."""
    examples = materialize(build_income_examples(read_star(spark, data_dir)))
    model = train_classifier(examples)
    predictions = model.transform(examples).select(
        "country_key", "year", "split", "stored_band", "predicted_band"
    )
    load = Warehouse(spark, location).load()
    run_concurrently(
        spark,
        partial(load.save, MODEL_NAME, model.save),
        partial(load.write, ACCURACY, compute_accuracy_by_split(predictions)),
    )
    load.publish()
    _log.info("Held out: %s", load.read(ACCURACY).where(col("split") == "test").first())
    return predictions

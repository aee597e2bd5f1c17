"""Run the stages of a corpus job with checkpoints so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.scratch import scratch_scope
from starmart.sources.files import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def run_stages(
    docs: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Chain the stages, saving each result in ``checkpoint_dir``, and return the final result.

    Each stage attempt writes to its own subdirectory and is committed only once the ``<name>.json``
    manifest points to it. A rerun in the same directory reuses completed stages, and raises
    ``ValueError`` if they came from a different ``data_dir`` or different upstream stages. Files
    modified in place are not detected, so new data needs a new checkpoint directory. A stage's
    scratch tables are dropped when the stage ends.
    """
    spark = docs.sparkSession
    lineage = [data_dir.rstrip("/")]
    outputs = Folder(spark, checkpoint_dir)
    for name, stage in stages:
        manifest_path = f"{name}.json"
        if not outputs.exists(manifest_path):
            attempt_dir = outputs.claim(f"{name}-")
            with scratch_scope():
                result = stage(spark, docs, data_dir)
                result.write.parquet(outputs.url(attempt_dir))
            manifest = {
                "history": lineage,
                "path": attempt_dir,
                "schema": result.schema.jsonValue(),
            }
            if not outputs.create_json(manifest_path, manifest):
                outputs.remove(attempt_dir)
        manifest = outputs.read_json(manifest_path)
        if manifest["history"] != lineage:
            raise ValueError(
                f"{outputs.url(manifest_path)} was made from {manifest['history']}"
            )
        path = outputs.url(manifest["path"])
        _log.info("The result of %s is in %s", name, path)
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(path)
        lineage = [*lineage, manifest["path"]]
    return docs

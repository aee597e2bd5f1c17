"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import Folder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/starmart/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given.

    This truncates the lineage and freezes nondeterministic values. Unlike a checkpoint, the table
    supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    return _write_and_read_back(df, spark, _allocate_scratch_folder(spark))


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    path = _allocate_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(build_df(), spark, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in this context on exit. They must not be read afterwards."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitions and their row order."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = get_scratch_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def _write_and_read_back(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _allocate_scratch_folder(spark: SparkSession) -> str:
    if (scope := _scope.get()) is None:
        return new_scratch_path(spark, "scratch")
    scratch_root = Folder(spark, get_scratch_root(spark))
    path = scratch_root.claim("starmart/scratch-")
    scope.callback(scratch_root.remove, path)
    return scratch_root.url(path)

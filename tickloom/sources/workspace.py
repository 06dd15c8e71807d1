"""Working folders under ``spark.checkpoint.dir``, which is shared by all executors and survives executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import filesystem

log = logging.getLogger(__name__)
_scope: ContextVar[ExitStack | None] = ContextVar("temporary_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, which must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_root(spark)}/tickloom/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new unique path for the job's output."""
    folder = (
        str(output_dir).rstrip("/")
        if output_dir
        else _generate_unique_path(spark, job_name)
    )
    log.info("%s writes to %s", job_name, folder)
    return folder


@contextmanager
def temporary_scope() -> Iterator[None]:
    """Delete this scope's temporary folders on exit, so they do not accumulate in long-running streams."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def create_folder_with_cleanup(spark: SparkSession) -> tuple[str, Callable[[], None]]:
    """Create a shared temporary folder and return its path and a callback to delete it before application exit."""
    folder = _generate_unique_path(spark, "intermediate")
    return folder, filesystem.make_temporary_folder(spark, folder)


def create_scoped_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted when the enclosing ``temporary_scope`` (or else the application) exits."""
    folder, cleanup = create_folder_with_cleanup(spark)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(cleanup)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to temporary Parquet and reading it back."""
    path = f"{create_scoped_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def shuffles_released(rows: RDD) -> Iterator[RDD]:
    """Yield an RDD and clean up its shuffle dependencies on exit, back to the nearest cached ancestors.

    Otherwise, Spark keeps the shuffle files until garbage collection runs on the driver.
    """
    # The union stops later transformations from being pipelined with the last one, which would hide this RDD's lineage.
    rows = rows.context.union([rows])
    try:
        yield rows
    finally:
        rows.cleanShuffleDependencies(blocking=True)

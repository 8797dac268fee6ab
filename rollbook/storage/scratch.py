"""Materialize intermediate results in the cluster's shared checkpoint directory.

Results that are reused, or that must stay stable across task retries, are written as Parquet.
Unlike cached data, they survive executor loss, and downstream steps benefit from column pruning.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import RollbookError
from rollbook.session import preferring
from rollbook.storage.filesystem import TemporaryFolder, escape_glob

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when the enclosing scope or the application exits."""
    folder = TemporaryFolder(spark, _get_shared_root(spark), f"rollbook-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder.path


def materialize(
    df: DataFrame, spark: SparkSession | None = None, *, split_by: str | None = None
) -> DataFrame:
    """Write `df` to scratch storage and read it back in `spark`, by default its own session.

    `split_by` names a low-cardinality column to partition by, which enables partition pruning.
    """
    spark = spark or df.sparkSession
    folder = create_scratch_folder(spark, "table")
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(folder, mode="append", partitionBy=split_by)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this scope on exit. Results must be stored elsewhere.

    Use it as a context manager or as a job decorator.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def stores_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its other scratch folders."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_folders = _scoped_folders.get([])
        with scratch_scope():
            result = materialize(build(*args, **kwargs))
            outer_folders.append(_scoped_folders.get().pop())
        return result

    return wrapper


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RollbookError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()

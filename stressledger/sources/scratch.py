"""Intermediate tables in the cluster's shared checkpoint directory.

Reused DataFrames are written there instead of being cached, so that they survive executor
loss and the optimizer gets accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stressledger.sources.filesystem import StoragePath
from stressledger.sources.tables import write_table

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named in `spark.checkpoint.dir`. Only local mode may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stressledger-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession) -> str:
    folder = f"{get_checkpoint_dir(spark)}/stressledger-{uuid4().hex}"
    StoragePath(spark, folder).create_temporary()
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    if cache_key not in _application_folders:
        _application_folders[cache_key] = _create_folder(spark)
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is valid until the application or the `scratch_scope` ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch tables on exit, so long-running streams do not leak storage."""
    folder = _create_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        StoragePath(spark, folder).release_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, truncating its lineage."""
    return write_table(df, new_scratch_path(df.sparkSession))

"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from isobeat.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_roots: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="isobeat-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, cleaned up when the enclosing scratch scope or Spark exits."""
    return f"{_scope.get() or _session_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Scope this thread's intermediate results to the context, deleting them on exit."""
    with Location(spark, _session_root(spark)).passing_folder("scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return the result as a Parquet scan.

    The copy survives executor loss and truncates the lineage. Unlike a checkpoint, it also has a
    known size, so the optimizer plans joins from the actual size rather than an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _session_root(spark: SparkSession) -> str:
    with _roots_lock:
        shared_dir = get_shared_dir(spark)
        roots = _roots.setdefault(spark.sparkContext, {})
        if shared_dir not in roots:
            roots[shared_dir] = Location(spark, shared_dir).create_temporary_folder(
                "isobeat"
            )
        return roots[shared_dir]

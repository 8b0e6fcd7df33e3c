"""Materialize intermediate results to shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tieout.sources.paths import OwnFolder, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch: ContextVar[OwnFolder | None] = ContextVar(
    "scoped_scratch", default=None
)


def shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
        checkpoint_dir = sc.getCheckpointDir()
    return SharedPath(spark, checkpoint_dir)


def work_folder(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> SharedPath:
    """Return `output_dir` if given, or else a unique path for the job that is not cleaned up."""
    return (
        SharedPath(spark, output_dir)
        if output_dir
        else shared_folder(spark).unique_child(job)
    )


def save(df: DataFrame, folder: SharedPath) -> DataFrame:
    """Write `df` as Parquet to `folder`, which must not exist yet, and read it back."""
    df.write.parquet(str(folder))
    return folder.spark.read.schema(df.schema).parquet(folder.escaped)


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write `df` to temporary Parquet files and read it back, in another `session` if given.

    Like a checkpoint, this truncates the lineage; unlike one, it preserves column pruning and
    gives the planner accurate size statistics. The files are deleted when the application or the
    enclosing `scratch_scope` exits.
    """
    return save(df, scratch_folder(session or df.sparkSession))


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the named aggregates observed during the write."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get


def scratch_folder(spark: SparkSession) -> SharedPath:
    """Return a unique path, deleted when the application or enclosing `scratch_scope` exits."""
    scratch = (
        _scoped_scratch.get()
        or OwnFolder(shared_folder(spark), "scratch").remove_at_exit()
    )
    return SharedPath(spark, scratch.unique_child("rows"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete files materialized in the block on exit, so that streams don't accumulate them."""
    with OwnFolder(shared_folder(spark), "scratch") as scratch:
        token = _scoped_scratch.set(scratch)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def stores_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate `job` to materialize its result and delete its intermediate files."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_dir = scratch_folder(df.sparkSession)
        with scratch_scope(df.sparkSession):
            return save(job(df, *args, **kwargs), result_dir)

    return wrapper

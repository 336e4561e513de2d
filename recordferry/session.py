"""Session settings and the shared folder used for lineage cuts and staging."""

from __future__ import annotations

import contextlib
import contextvars
import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock semantics for the naive
# timestamps, adaptive execution for runtime join and skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "recordferry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Staging tables and streaming checkpoints live below it, so they survive
    the loss of any executor. The folder must be set by whoever runs the job.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # a single-machine session: a fresh local folder is shared by all tasks
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-recordferry-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that stage data")
    return root.rstrip("/")


# Settings for steps whose result is staged. Nothing reads their shuffles again;
# Spark would keep the files until its driver happens to collect garbage, so the
# disk of a long job would hold the shuffles of all its steps. Texts go to Python
# in small batches, as every task holds several copies of a batch.
STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

# Folders made by ``new_workspace`` inside the innermost open staging scope.
_SCOPE: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar(
    "recordferry_staging_scope", default=None)


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint folder."""
    path = f"{checkpoint_root(spark)}/recordferry/{name}-{uuid.uuid4().hex}"
    made = _SCOPE.get()
    if made is not None:
        made.append(path)
    return path


def _delete_folder(spark: SparkSession, path: str) -> None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(jvm_path)) if files.exists(jvm_path) else []


@contextlib.contextmanager
def staging_scope(spark: SparkSession):
    """Delete, when the block ends, every staging folder made inside it.

    For write jobs: their results are in the target once they return, so the
    staged copies they made are no longer read. Only folders made by
    ``new_workspace`` within the block are removed -- never a path passed in.
    A DataFrame that reads a staged folder must not outlive the block.
    """
    made: list[str] = []
    token = _SCOPE.set(made)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for path in made:
            _delete_folder(spark, path)


@contextlib.contextmanager
def tracked_staging():
    """Collect into the yielded list the staging folders made inside the
    block, for a caller that releases them itself with ``release_folders``
    once nothing reads them (the rounds of an iterative job). Folders it does
    not release belong to the enclosing staging scope, if one is open."""
    made: list[str] = []
    outer = _SCOPE.get()
    token = _SCOPE.set(made)
    try:
        yield made
    finally:
        _SCOPE.reset(token)
        if outer is not None:
            outer.extend(made)


def release_folders(spark: SparkSession, paths: list[str]) -> None:
    """Delete staging folders this run made and no longer reads."""
    outer = _SCOPE.get()
    for path in list(paths):
        _delete_folder(spark, path)
        if outer is not None and path in outer:
            outer.remove(path)
    paths.clear()


def releases_staging(job):
    """Run ``job`` in a staging scope; the session is its first argument, or
    the session of its first DataFrame argument (a ``foreachBatch`` handler)."""
    @functools.wraps(job)
    def run(*args, **kwargs):
        spark = next(a if isinstance(a, SparkSession) else a.sparkSession
                     for a in args if isinstance(a, (SparkSession, DataFrame)))
        with staging_scope(spark):
            return job(*args, **kwargs)
    return run


@contextlib.contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]):
    """Run the block with other session settings, then set the old ones again."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a staging table and read it back.

    Cuts the lineage where a result feeds several steps, or is read after the
    tables it was computed from have been appended to. The staging table is
    written under the shared checkpoint folder, so it survives executor loss;
    unlike an RDD checkpoint the plan runs once, and later steps still get
    column pruning and filter pushdown on the staged Parquet. Nothing reads the
    shuffles behind it again, so their files are deleted.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    with session_conf(spark, STAGING_CONF):
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

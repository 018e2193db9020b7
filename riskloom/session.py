"""Spark session helpers and the shared work folder.

Jobs that persist results (snapshots, appended history, extracts, streaming checkpoints)
write below the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; the library only invents a local folder when it is unset, which
is the case in local tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app_name: str = "riskloom", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UTC, no UI."""
    # One BLAS thread per Python worker: tasks already use every core.
    os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC dates, adaptive execution, importable package."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    When unset, a local session gets a fresh local folder. On a cluster each executor would write to its
    own disk, so that there it is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/riskloom/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path if os.path.isabs(path) else os.path.abspath(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` for work that is heavy for its few rows, such as fitting a model to each group.

    Adaptive execution would otherwise join small partitions, and fit all models in one task. There are more
    partitions than usual, so that few groups seldom share one.
    """
    return df.repartition(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers before a pandas UDF runs.

    On a local master the package is zipped below the checkpoint folder and added with
    ``addPyFile``; on a cluster it is expected to be installed on the executors (as a wheel
    or through ``spark.submit.pyFiles``).
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    root = local_path(checkpoint_root(spark))
    if root is None:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    os.makedirs(root, exist_ok=True)
    target = os.path.join(tempfile.mkdtemp(prefix="pkg-", dir=root), "riskloom.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)

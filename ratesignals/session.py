"""Session construction and shared scratch space.

Jobs never pick a machine-local folder on a cluster: intermediate tables and
stream checkpoints go under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ratesignals",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles, splits skewed join
    partitions and turns joins with a small runtime side into broadcasts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(shuffle_partitions or 8),
    }
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="ratesignals-")
    spark.conf.set(_CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    path = f"{root}{sep}{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(os.path.dirname(path) or ".", exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Python code that runs on executors (pandas UDFs, ``mapInPandas``,
    stateful stream functions) refers to helpers in this package.  The
    package is zipped once per application and added with ``addPyFile``,
    which Spark distributes to every executor.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        # The zip is served to executors by Spark itself, so a folder on the
        # driver is enough when the shared folder is not a local path.
        folder = tempfile.mkdtemp(prefix="ratesignals-pyfiles-")
    else:
        folder = fresh_dir(spark, "pyfiles").replace("file://", "").replace("file:", "")
        os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "ratesignals.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df, label: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where several branches of one job read the same expensive
    intermediate (for example the deduplicated observations): each branch
    then scans the written table instead of repeating the scan and shuffle
    that produced it, and the lineage is cut, so a lost executor recomputes
    nothing upstream of the write.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

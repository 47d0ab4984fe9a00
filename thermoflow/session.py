"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  UTC keeps timestamp rendering stable; the
# jobs themselves never depend on the session zone for epoch arithmetic.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "thermoflow", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage.  Only a local-mode
    session that has none gets a fresh folder of its own, which is also
    registered as the context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="thermoflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path for Python file functions."""
    return path[len("file:"):] if path.startswith("file:") else path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/thermoflow/{job}/{uuid.uuid4().hex}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: list[bool] = []


def ship_library(spark: SparkSession) -> None:
    """Make this package's functions usable in Spark's Python workers.

    User logic defined in the library would normally be pickled by
    reference, which needs ``thermoflow`` installed on every worker.
    Registering the package with cloudpickle pickles its functions and
    classes by value instead, so tasks and stream-source runners carry the
    code they run.  Done once per process.
    """
    if _SHIPPED:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["thermoflow"])
    _SHIPPED.append(True)

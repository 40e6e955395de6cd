"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "furlong",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, Arrow, no UI)."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job-written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when the session names
    none does this fall back to a folder in the session's warehouse, and
    it registers that folder as the checkpoint directory. On a cluster the
    warehouse must then be in shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = warehouse.rstrip("/") + "/_furlong_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in the Python workers (once per context).

    The package is zipped on the driver and handed to ``addPyFile``, which
    distributes it to every executor, so jobs with a Python step run the same
    code on a cluster as in a local session.
    """
    import os
    import tempfile
    import zipfile

    import furlong

    sc = spark.sparkContext
    marker = "_furlong_shipped"
    if getattr(sc, marker, False):
        return
    package_dir = os.path.dirname(os.path.abspath(furlong.__file__))
    zip_path = os.path.join(tempfile.mkdtemp(prefix="furlong-pkg-"), "furlong.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(zip_path)
    setattr(sc, marker, True)

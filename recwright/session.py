"""Session helpers: a sensible local session and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "recwright",
                  driver_memory: str = "8g") -> SparkSession:
    """A session tuned for these jobs: adaptive execution with skew-join splitting on."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  Only a
    local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="recwright-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its functions.

    The package is zipped once per application and added with ``addPyFile``,
    which Spark distributes to every executor.  Clusters that install the package
    on their nodes need nothing shipped, and the zip is simply unused there.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    base = root[len("file:"):] if root.startswith("file:") else tempfile.mkdtemp(prefix="recwright-lib-")
    target = os.path.join(base, f"recwright-{uuid.uuid4().hex}.zip")
    os.makedirs(base, exist_ok=True)
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(target)
    _SHIPPED.add(app)


def materialize(df, purpose: str = "stage"):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the data only
    once, and the copy survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)

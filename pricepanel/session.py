"""Session settings and the shared work folder.

Jobs that cut lineage or publish tables write below the folder the cluster
names in ``spark.checkpoint.dir``. When that setting is missing and Spark runs
in local mode (tests, a laptop), a fresh local folder is taken and registered
as the checkpoint folder; on a cluster a missing setting is an error, because
a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings a deployment is expected to use. AQE re-plans joins and coalesces
# shuffle partitions at run time and splits skewed join partitions; dynamic
# partition overwrite makes every partitioned write replace only the folders
# it writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Hash keys are text of 16 different digits; this codec halves them, the default one hardly shortens them.
TABLE_COMPRESSION = "zstd"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName("pricepanel")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Give executors this package, so Python functions that Spark sends them can import it.

    Safe to call before every job that runs Python on executors: the archive
    is made and added once per Spark application.
    """
    sc = spark.sparkContext
    if any(os.path.basename(f) == "pricepanel.zip" for f in sc.listFiles):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="pricepanel-code-"), "pricepanel.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(archive)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="pricepanel-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, below :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/pricepanel/{name}-{uuid.uuid4().hex[:12]}"

"""Session settings the library relies on.

All bar times are UTC. Spark binds the session time zone into timestamp
parsing and formatting when a plan is analysed, so every job pins the zone to
UTC before it builds its plan.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark import SparkContext
from pyspark.sql import SparkSession


CLUSTER_SETTINGS = {
    # All bar times are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones in joins, and turn a join into a broadcast only when a side
    # measures small once it has been computed.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Read splits sized for executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Arrow batches for the model tasks, bounded so a batch fits in memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "4096",
    # Stores are overwritten by date partition, never wholesale.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder, settings: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the settings the jobs are designed for to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_arrays_by_row(spark: SparkSession) -> SparkSession:
    """Let Parquet rows with arrays be read one at a time and reach Python a few at a time, and return the session.

    Spark's columnar reader holds up to 4,096 rows at once, and a batch for Python up to 10,000. With the weights of a model in
    each row they fill an executor, the more so the more models there are.
    """
    spark.conf.set("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below this folder, so
    that a lost executor never takes the only copy with it. The setting is read
    from the session; it is an error to run such a job without it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local-mode session runs every task on this machine, so a folder of
        # its own is shared by all of them; keep it for the rest of the application.
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="candlewick-checkpoints-")
            spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[app])
        root = _LOCAL_ROOTS[app]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


_RUN_FOLDERS: dict[str, str] = {}
_LOCK = threading.Lock()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job.

    All such folders of an application lie in one folder made for it, which the
    file system removes when the application ends.
    """
    root, app = checkpoint_root(spark), spark.sparkContext.applicationId
    with _LOCK:
        if app not in _RUN_FOLDERS:
            jvm = spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{root}/candlewick-{uuid.uuid4().hex}")
            files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
            files.mkdirs(path)
            files.deleteOnExit(path)
            _RUN_FOLDERS[app] = path.toString()
    return f"{_RUN_FOLDERS[app]}/{purpose}-{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`scratch_path` gave in this application; any other is an error."""
    if not path.startswith(f"{_RUN_FOLDERS.get(spark.sparkContext.applicationId)}/"):
        raise ValueError(f"{path} was not made by this application")
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of the session's application.

    Jobs that run Python on executors (model training and scoring) call this
    once per application: the package is zipped on the driver and added with
    ``addPyFile``, which Spark distributes to every executor. Clusters that
    install the package on executors, or pass it with ``--py-files``, lose
    nothing by it.
    """
    with _LOCK:
        if spark.sparkContext.applicationId not in _SHIPPED:
            _add_package(spark.sparkContext)
            _SHIPPED.add(spark.sparkContext.applicationId)


def _add_package(sc: SparkContext) -> None:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="candlewick-code-")
    archive = os.path.join(folder, "candlewick.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)

"""Session helpers: a configured SparkSession and the shared work folder.

Jobs that persist state (the ledger store, stream checkpoints, trained models)
keep it under the folder the cluster names in ``spark.checkpoint.dir``.  Only a
local session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import gc
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ventana") -> SparkSession:
    """A session tuned for these reports; on a cluster pass the cluster's master."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state (``spark.checkpoint.dir``).

    When the setting is absent and the session is local, a fresh private folder is
    made and registered as the checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="ventana-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_WORK_DIRS[key] = path
    return _LOCAL_WORK_DIRS[key]


def dataset_key(tables_dir: str) -> str:
    """A short stable name for a table folder, used to keep per-dataset state apart."""
    norm = os.path.abspath(tables_dir.rstrip("/")) if "://" not in tables_dir else tables_dir.rstrip("/")
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:16]


#: Format of the stored state.  Raise it when a change makes older state unreadable or wrong.
STATE_FORMAT = 3


def state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Per-job, per-dataset folder under the shared work folder.

    A rerun on the same tables resumes from this folder (stream
    checkpoints, committed ledger versions, the trained model)."""
    return f"{work_dir(spark)}/{job}/{dataset_key(tables_dir)}-v{STATE_FORMAT}"


def session_state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Like ``state_dir`` but private to this Spark application."""
    return f"{state_dir(spark, job, tables_dir)}/{spark.sparkContext.applicationId}"


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps whose results are checkpointed.

    Spark does so once nothing on the driver refers to them, which it learns from garbage
    collection only.  Jobs of many steps would otherwise fill the disks with what they no
    longer need.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (needed by pandas-backed steps).

    The package is zipped in memory, written once per SparkContext under the shared
    work folder and added with ``addPyFile``, which puts it on every worker's path.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    payload = buffer.getvalue()
    digest = hashlib.sha1(payload).hexdigest()[:16]
    target = f"{work_dir(spark)}/pylib/{digest}/ventana.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(payload))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))

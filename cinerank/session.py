"""Session construction and the shared work folder.

Jobs that must write durable intermediate tables (model factors, sinks, stream checkpoints)
write below the folder named by ``spark.checkpoint.dir``.  On a cluster that setting must name a
shared file system; only in local mode do we fall back to a fresh temporary folder.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: adaptive execution with skew-join splitting, UTC timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

JOBS_AT_ONCE = 4


def build_session(master: str | None = None, app_name: str = "cinerank",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="cinerank-")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure RDD checkpoints (used by ALS to cut lineage) have a home; return the root."""
    root = _checkpoint_root(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/rdd")
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of a job: ``<checkpoint root>/cinerank/<parts>/<run id>``."""
    root = ensure_checkpoint_dir(spark)
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]
    return "/".join([root, "cinerank", *parts, run])


def store_table(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back: it is computed once, however often it is used."""
    path = work_dir(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files and cached blocks of finished work.

    It does so once the driver's JVM has collected the handles to them.  A driver with free memory may not collect for half an
    hour, in which many fits or joins of large tables would fill the executors' disks.
    """
    spark.sparkContext._jvm.System.gc()


def in_parallel(job: Callable, inputs: Iterable, at_once: int = JOBS_AT_ONCE) -> list:
    """``job`` of each input, ``at_once`` at a time: small Spark jobs leave most of a cluster idle."""
    def run(one):
        result = job(one)
        if spark := SparkSession.getActiveSession():
            release_shuffles(spark)
        return result

    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(run, inputs))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def publish_path(spark: SparkSession, src: str, dst: str) -> None:
    """Publish a completely written folder by an atomic rename; raises if it did not take place.

    The parent folder is made first: some file systems refuse a rename into a missing one.
    """
    p, fs = _fs_path(spark, src)
    q, _ = _fs_path(spark, dst)
    fs.mkdirs(q.getParent())
    if not fs.rename(p, q):
        raise OSError(f"could not publish {src} as {dst}")


def write_manifest(spark: SparkSession, path: str, content: dict) -> None:
    """Make ``content`` visible as the JSON file ``path``, whole or not at all.

    A single small file is written under another name first.  Renaming it is atomic on file systems, and a copy of one
    object is on object stores, where renaming a folder is not.
    """
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    target, fs = _fs_path(spark, draft)
    out = fs.create(target, False)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    publish_path(spark, draft, path)


def read_manifest(spark: SparkSession, path: str) -> dict:
    source, fs = _fs_path(spark, path)
    stream = fs.open(source)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return json.loads(text)


def latest_manifest(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """The manifest below ``folder`` whose name starts with ``prefix`` and sorts last, or None."""
    names = [name for name in list_children(spark, folder) if name.startswith(prefix) and name.endswith(".json")]
    return f"{folder}/{max(names)}" if names else None


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


_SHIPPED: set[str] = set()
_SHIPPING = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session, once per application.

    Jobs that run Python code on executors (the vectorised scoring kernel) need the package
    there.  A zip of it is built in memory, written below the checkpoint root (a shared folder on
    a cluster) and added with ``addPyFile``; where the package is installed on the workers this
    is redundant but harmless.  Spark refuses a second file of the same name from another folder, so each zip has its own.
    """
    with _SHIPPING:  # jobs that run side by side must not add the file at the same time
        _ship_once(spark)


def _ship_once(spark: SparkSession) -> None:
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{work_dir(spark, 'lib')}/cinerank-{uuid.uuid4().hex}.zip"
    path, fs = _fs_path(spark, target)
    out = fs.create(path, True)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)

"""Session helpers: time zone, shipping the package to Python workers, shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[tuple[int, str]] = set()


def use_utc(spark: SparkSession) -> None:
    """Hour buckets and days are computed in the session zone; the jobs define them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def ship_package(spark: SparkSession, *modules) -> None:
    """Make ``lakemask`` (and any extra top-level packages) importable in Python workers.

    Functions passed to ``mapInArrow`` are pickled by reference, so workers must be able
    to import their module.  On a cluster the package is normally installed or passed
    with ``--py-files``; this helper zips the package on the driver and adds it with
    ``addPyFile`` once per SparkContext, which Spark then distributes to every executor.
    """
    import lakemask

    sc = spark.sparkContext
    for mod in (lakemask, *modules):
        root = os.path.dirname(os.path.abspath(mod.__file__))
        key = (id(sc._jsc), root)
        if key in _SHIPPED:
            continue
        name = os.path.basename(root)
        out_dir = tempfile.mkdtemp(prefix="lakemask-pyfiles-")
        zpath = os.path.join(out_dir, f"{name}.zip")
        with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
            for dirpath, dirnames, filenames in os.walk(root):
                dirnames[:] = [d for d in dirnames if d != "__pycache__"]
                for fn in filenames:
                    if fn.endswith(".py"):
                        full = os.path.join(dirpath, fn)
                        rel = os.path.relpath(full, os.path.dirname(root))
                        zf.write(full, rel)
        sc.addPyFile(zpath)
        _SHIPPED.add(key)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a staging copy), on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``), registering a local one only when unset."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if not conf_dir and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(conf_dir or tempfile.mkdtemp(prefix="run-"))
        base = sc.getCheckpointDir()
    return base


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder path under the cluster's shared checkpoint folder.

    Jobs that must cut lineage or stage intermediate tables write under the folder named
    by ``spark.checkpoint.dir`` because every executor can reach it.  The setting is read
    from the running context; only when it is unset (a local session, as in tests) is a
    new folder under the system temporary directory created and registered.
    """
    base = ensure_checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, *parts, uuid.uuid4().hex)

"""Session helpers: a local session for tests and tools, and shared scratch folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When the session names none,
    a folder under the warehouse directory is used, which on a cluster lives on
    shared storage like the tables themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_corvid_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame, cache: bool = True) -> DataFrame:
    """Materialize once and cut lineage with a reliable checkpoint.

    The rows are cached while the checkpoint is written, so that they are not
    computed a second time; the cache is released again.  Cached rows keep all shuffle
    partitions, however few they are.  Without ``cache`` the partitions go by size, and the
    step after the last shuffle runs twice.
    """
    checkpoint_root(df.sparkSession)
    if not cache:
        return df.checkpoint(eager=True)
    cached = df.persist()
    kept = cached.checkpoint(eager=True)
    cached.unpersist()
    return kept


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"corvid-{label}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``corvid`` importable in the Python workers of this session.

    Python UDFs and Arrow batch functions are pickled by reference to their
    module, so executors must be able to import the package.  It is zipped once
    per session and added with ``addPyFile``, which Spark copies to every
    executor.
    """
    import importlib.util
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="corvid-pkg-")
    archive = os.path.join(out_dir, "corvid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
    assert importlib.util.find_spec("corvid") is not None

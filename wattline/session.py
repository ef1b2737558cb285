"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe expressions are used throughout, time
# zone is pinned so that casts of wall-clock timestamps never shift, and AQE
# re-plans shuffles (coalescing small partitions, splitting skewed ones).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "wattline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system, and a missing setting is an
    error.  In a local session a fresh private folder is made and registered, so
    later calls in the same session agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="wattline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root.

    Each run writes to its own folder, so a rerun never overwrites or removes
    the output of another run.
    """
    return "/".join([checkpoint_root(spark).rstrip("/"), "wattline", job, uuid.uuid4().hex])


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs that run Python on executors (grouped pandas functions) call this
    first.  The package is zipped beside the driver, and ``addPyFile`` hands
    the file to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="wattline-package-"), "wattline.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


# Folders written by ``materialize`` inside each open ``temporary_tables`` block.
_TEMPORARY: ContextVar[tuple[list[str], ...]] = ContextVar("temporary tables", default=())


def materialize(df, job: str = "intermediate", keep: bool = False):
    """Cut a plan's lineage by writing the rows once to a new folder under
    the shared root and reading them back, so that a small intermediate
    table used by several branches is computed once (and survives the loss
    of an executor).  Unlike ``checkpoint``, the rows are computed one time.

    Inside a ``temporary_tables`` block the folder lasts until the block ends;
    one to ``keep`` lasts as long as the surrounding block, if any.
    """
    path = run_folder(df.sparkSession, job)
    blocks = _TEMPORARY.get()[:-1] if keep else _TEMPORARY.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Remove the tables that ``materialize`` writes inside the block when it
    ends.  Rows that leave the block must come from tables written with ``keep``."""
    folders: list[str] = []
    token = _TEMPORARY.set((*_TEMPORARY.get(), folders))
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

"""Session settings and the shared work folder.

`build_session` gives a session tuned for these jobs: adaptive execution with skew-join
splitting, a RocksDB state store for streaming state and Arrow batches for the few
pandas steps. Jobs that write intermediate tables or checkpoints put them under the
folder named by `spark.checkpoint.dir`, which on a cluster must be shared storage.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "encore", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or get a session configured for the recommender jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from `spark.checkpoint.dir` (or the context's checkpoint folder). A local-mode
    session without one gets a fresh temporary folder; a cluster session must name one,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running these jobs")
        root = tempfile.mkdtemp(prefix="encore-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def at_once(spark: SparkSession, jobs: list[Callable[[], Any]]) -> list[Any]:
    """Run independent Spark jobs side by side and return their results: a small one leaves most of the cluster idle."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()  # jobs that run side by side may all need the package first


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as `--py-files` would.

    Steps that run Python inside tasks need it; a cluster that installs the package on
    its executors can skip this. Done once per application.
    """
    import shutil

    sc = spark.sparkContext
    with _SHIPPING:
        if sc.applicationId in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out_dir = tempfile.mkdtemp(prefix="encore-pkg-")
        archive = shutil.make_archive(os.path.join(out_dir, "encore"), "zip", os.path.dirname(pkg_dir), "encore")
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)

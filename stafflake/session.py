"""Spark session configuration and the shared directory for intermediate job results."""

import re
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession

from stafflake.errors import LakeError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Choose broadcast joins from runtime statistics only, never from size estimates.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Reuse compiled code across loop iterations and streaming query restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    # Scaled down proportionally so each task still reads the same number of small files.
    "spark.sql.files.openCostInBytes": 256 << 10,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("stafflake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    scratch_dir: str, cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with Spark's working files under ``scratch_dir``."""
    java_options = [
        "-XX:+UseParallelGC",
        f"-Dderby.stream.error.file={scratch_dir}/derby.log",
    ]
    if sys.platform == "linux":
        # Without its native library, Hadoop spawns a process for each local file it creates.
        java_options.append("-Djdk.lang.Process.launchMechanism=VFORK")
    local_settings = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Scan files in splits of at most 8 MB, or one row group, inside a ``with`` block.

    Events take about twenty times their on-disk size in memory. With Spark's default 128 MB
    splits, a task that sorts or groups them before a shuffle would need gigabytes.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in _SMALL_SPLIT_SETTINGS.items()
    }
    return scoped_settings(spark, {key: str(size) for key, size in sizes.items()})


@contextmanager
def cancelled_after(spark: SparkSession, seconds: float | None) -> Iterator[Event]:
    """Cancel a ``with`` block's jobs on timeout. The yielded event is set if it timed out."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    finished, timed_out = Event(), Event()

    def cancel_on_timeout() -> None:
        # Keep cancelling: a query runs several jobs, and one cancellation may fall between them.
        while not finished.wait(1 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield timed_out
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, where tasks are threads in a single JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only local sessions fall back
    to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_session(spark):
        raise LakeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stafflake-"))
    return sc.getCheckpointDir()


def unique_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a path under the shared directory that is unique across jobs and runs."""
    return f"{shared_folder(spark)}/stafflake/{purpose}-{uuid.uuid4().hex}"

"""SparkSession setup and concurrent execution of independent Spark actions."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Isolated sessions cannot share generated classes or Python workers with their streaming queries.
    "spark.sql.artifact.isolation.enabled": "false",
    # Training runs hundreds of short Python stages, and loopback TCP stalls each for about 40 ms.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording a call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20

_ship_package_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("lotwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    archive_path = (
        Path(SparkFiles.getRootDirectory())
        / "outgoing"
        / f"{package_dir.name}-code.zip"
    )
    with _ship_package_lock:
        if archive_path.exists() or not package_dir.is_dir():
            return
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as zip_file:
            for module_path in package_dir.rglob("*.py"):
                zip_file.write(module_path, module_path.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive_path))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one. This does not affect results.

    Each batch is buffered several times off-heap, and large rows fill Spark's default batch size of 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run independent actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(at_most or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

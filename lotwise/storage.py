"""Checkpointing to durable shared storage, and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any, TypeVar

from pyspark import RDD, SparkContext, SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession

Data = TypeVar("Data", DataFrame, RDD)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session of one process may go without the setting. It then works in the scratch space that Spark
    keeps for it and removes when it stops.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = f"file://{SparkFiles.getRootDirectory()}/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/lotwise-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` in the checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up all upstream shuffle files. No running job may be reading those files.

    By default, Spark retains shuffle files until garbage collection. A shuffle that is needed again is recomputed.
    """
    checkpointed_df = checkpoint(rows)
    rows.rdd.cleanShuffleDependencies()
    return checkpointed_df


class TempCheckpoints:
    """Context manager for temporary checkpoints, which are all deleted on exit.

    Only directories written by this instance are deleted.
    """

    def __init__(self):
        self._written: dict[int, tuple[DataFrame | RDD, str]] = {}

    def __enter__(self) -> TempCheckpoints:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*self.kept)

    @property
    def kept(self) -> list:
        return [data for data, _ in self._written.values()]

    def keep(self, data: Data) -> Data:
        """Eagerly checkpoint ``data`` and clean up its upstream shuffle files."""
        if isinstance(data, RDD):
            checkpointed = data.mapPartitions(iter, preservesPartitioning=True).persist(
                StorageLevel.MEMORY_ONLY
            )
            checkpointed.checkpoint()
            checkpointed.count()
            data.cleanShuffleDependencies()
            checkpoint_path = checkpointed.getCheckpointFile()
        else:
            checkpointed = settle(data)
            checkpoint_path = (
                checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
            )
        self._written[id(checkpointed)] = checkpointed, checkpoint_path
        return checkpointed

    def drop(self, *checkpoints: DataFrame | RDD) -> None:
        """Delete checkpoints returned by ``keep``. Anything that depends on them can no longer be computed."""
        for data in checkpoints:
            _, checkpoint_path = self._written.pop(id(data))
            if is_cached := isinstance(data, RDD):
                data.unpersist()
            file_system, path = _locate(
                data.context if is_cached else data.sparkSession, checkpoint_path
            )
            file_system.delete(path, True)


class RollingCheckpoints:
    """Manage checkpoints of iterative state, where only the latest checkpoint is needed.

    Spark would otherwise retain them all until garbage collection, or indefinitely. Only directories written by
    this instance are deleted.
    """

    def __init__(self):
        self._states: list[RDD] = []

    def add(self, state: RDD) -> RDD:
        """Return a copy of ``state`` that is checkpointed lazily, on its first action."""
        checkpointed = state.mapPartitions(iter, preservesPartitioning=True)
        checkpointed.checkpoint()
        self._states.append(checkpointed)
        return checkpointed

    def drop_superseded(self) -> None:
        if len(self._states) > 1 and self._states[-1].isCheckpointed():
            self._keep_newest(1)

    def drop_all(self) -> None:
        self._keep_newest(0)

    def _keep_newest(self, count: int) -> None:
        while len(self._states) > count:
            state = self._states.pop(0)
            if checkpoint_path := state.getCheckpointFile():
                file_system, path = _locate(state.context, checkpoint_path)
                file_system.delete(path, True)


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at ``location`` and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without the URI scheme or host."""
    file_system, path = _locate(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the URI of each input file of a scan as ``address``, including empty files that Spark skips."""
    spark = scan_df.sparkSession
    file_uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        file_uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("address")


def fingerprint_files(spark: SparkSession, locations: Sequence[str]) -> int | None:
    """Hash the paths, sizes and modification times of all files under ``locations`` without opening them."""
    if not (
        existing_locations := [
            location for location in locations if exists(spark, location)
        ]
    ):
        return None
    files_df = spark.read.format("binaryFile").load(
        existing_locations, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    file_system, path = _locate(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(json.dumps(content).encode() + b"\n")
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    return json.loads(spark.read.text(location, wholetext=True).first().value)


def _locate(spark: SparkSession | SparkContext, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

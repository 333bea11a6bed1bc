"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from footfall.sources import files

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_to: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="footfall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when the application exits."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/footfall-{label}-{uuid.uuid4().hex}"
    )
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives the planner accurate size stats.
    """
    spark = rows.sparkSession
    path = f"{make_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints iterative state to shared storage, so earlier iterations are not recomputed after executor loss."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = make_scratch_folder(spark, label)
        self._round = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and read them back. The previous checkpoint is deleted and can no longer be read."""
        self._round += 1
        path = f"{self._folder}/round-{self._round}"
        rows.write.parquet(path)
        files.remove_scratch_folder(
            self._spark, f"{self._folder}/round-{self._round - 1}"
        )
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle cleanup within a ``with`` block: each query's shuffle files are deleted when it ends."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it even if it is only checked out on the driver."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{make_scratch_folder(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        files.write_new_file(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_to.add(sc)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

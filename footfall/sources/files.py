"""File and directory utilities for any Hadoop file system that Spark is configured to use."""

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

_STREAM_LOG = "_spark_metadata"
_VISIBLE = "[!_.]*"
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed batch write."""
    return exists(spark, f"{folder}/_SUCCESS")


def require_no_commit_log(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` has a Spark file sink commit log, since readers then see only the files it lists."""
    if exists(spark, f"{folder}/{_STREAM_LOG}"):
        raise ValueError(
            f"{folder} has a stream's commit log; readers would not see files added in another way"
        )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the non-hidden names directly under ``folder``, or an empty list if it does not exist."""
    return sorted(
        status.getPath().getName() for status in _list_children(spark, folder, _VISIBLE)
    )


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def require_safe_to_overwrite(spark: SparkSession, folder: str, prefix: str) -> None:
    """Raise unless all non-hidden entries in ``folder`` are previous output, identified by ``prefix``."""
    if len(_list_children(spark, folder, _VISIBLE)) != len(
        _list_children(spark, folder, f"{prefix}*")
    ):
        raise FileExistsError(
            f"{folder} holds files other than earlier output, so it is not replaced"
        )


def overwrite_table(rows: DataFrame, folder: str) -> None:
    """Overwrite a Parquet table, raising if ``folder`` contains files other than previous output."""
    require_safe_to_overwrite(rows.sparkSession, folder, "part-")
    rows.write.parquet(folder, mode="overwrite")


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder``, which must not exist yet, and register it for deletion on application exit."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"cannot create a new folder at {folder}")
    fs.deleteOnExit(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file to an unused path on the same file system, tolerating a concurrent job moving it first."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    with suppress(Py4JJavaError):
        if fs.mkdirs(target.getParent()) and fs.rename(source, target):
            return
    if not fs.exists(target):
        raise OSError(f"cannot move {path} to {new_path}")


def remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory created by this application, if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_new_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, which must not exist yet."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns from a Parquet table, or return an empty DataFrame if it does not exist."""
    if not exists(spark, folder):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(schema.names)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that limits micro-batch size and accepts files of any age."""
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def _list_children(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

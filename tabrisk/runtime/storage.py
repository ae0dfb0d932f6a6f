"""Shared storage for small files and for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_JOB_OUTPUT_PATTERN = re.compile(r"part-.*|\..*\.crc|_SUCCESS|_temporary")

_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(CHECKPOINT_SETTING, None)
            if not folder and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tabrisk-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return child(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is deleted on application exit and return an unused path inside it."""
    folder = new_shared_path(spark, purpose)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return child(folder, "data")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitions and row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a Parquet table in shared storage.

    Prefer this to :func:`checkpoint` for wide tables whose readers benefit from column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def child(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``. Works for any file system."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes, or 0 if the path does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if a folder exists and contains anything other than Spark output files.

    Overwriting empties the whole folder, so a mistyped path could otherwise delete unrelated files.
    """
    unexpected = [
        name
        for name in list_names(spark, folder)
        if not _JOB_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise ValueError(
            f"will not overwrite {folder}: it holds {unexpected[0]}, which no job wrote"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file without starting a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temporary file that readers ignore."""
    folder, name = path.rsplit("/", 1)
    temp_path = child(folder, f"_{name}.draft")
    write_text(spark, temp_path, text)
    move_marker(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file without starting a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_marker(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a marker file to record a state change."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {path} to {new_path}")


def remove_working_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working folder. Only use this on a folder the caller just wrote."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

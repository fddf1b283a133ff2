"""Where jobs write their tables, reports and checkpoints.

On a cluster every output must live on shared storage that all executors and a restarted driver
can see. Jobs take explicit paths; when a caller has none, ``fresh_output_dir`` makes a new folder
under the session's checkpoint directory (``spark.checkpoint.dir``), which the cluster points at
shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint directory, from the SparkContext or ``spark.checkpoint.dir``."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or call sparkContext.setCheckpointDir) to a path "
        "every executor can reach"
    )


def fresh_output_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared directory, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/feedlens/{label}-{uuid.uuid4().hex}"


def file_system(spark: SparkSession, path: str):
    """``path`` and its file system in Hadoop's API, which works for any scheme."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    hadoop_path, fs = file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    hadoop_path, fs = file_system(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    hadoop_path, fs = file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def move(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file or folder into ``folder``, which is created if need be."""
    source, fs = file_system(spark, path)
    target, _ = file_system(spark, folder)
    fs.mkdirs(target)
    if not fs.rename(source, target):
        raise OSError(f"can't move {path} to {folder}")


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (never replacing an existing one)."""
    hadoop_path, fs = file_system(spark, path)
    fs.create(hadoop_path, False).close()


def write_table(df, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None):
    """Write ``df`` as a Parquet table folder and return the table read back from it.

    The default mode refuses to write into an existing folder; reading back means callers get
    exactly what was stored, and later steps start from the written table rather than the lineage
    that produced it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def materialize(df):
    """Checkpoint ``df`` to the session's checkpoint directory and return the checkpointed copy.

    Eager, reliable checkpointing runs the plan once and writes it in a second job that reuses the
    first job's shuffle output, so only the last stage is recomputed; the result no longer depends
    on the lineage (or on executors that may be lost).
    """
    return df.checkpoint(eager=True)

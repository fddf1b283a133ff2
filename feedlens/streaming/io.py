"""Stream sources over folders of Parquet files and sinks with exactly-once results.

* ``stream_table`` reads a folder as a file stream; files arriving later are picked up by the next
  trigger, and the checkpoint remembers which files were consumed.
* ``ResultTable`` stores the output of a complete- or update-mode aggregation. Each micro-batch is
  written to a new ``epoch=<batch id>/attempt=<id>`` folder and committed with a marker file that
  names the attempt. A batch replayed after a failure writes another attempt of the same epoch
  instead of adding to the result, and nothing already written is deleted.
* Append-mode outputs use Spark's Parquet file sink, whose metadata log makes them exactly once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.sources.storage import is_folder, names_in, path_exists, write_marker


def stream_table(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``folder`` whose names match ``name_glob``.

    If ``name_glob`` is the name of a folder there, such as a table stored in several files, all files in it are read.
    """
    table = f"{folder.rstrip('/')}/{name_glob}"
    if is_folder(spark, table):
        folder, name_glob = table, "*"
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_text_lines(
    spark: SparkSession, folder: str, name_glob: str = "*", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of raw text lines from files landing in ``folder``: (file_name, line_no, value).

    Each new file is read once, whole, by the trigger that sees it; CR, LF and CRLF end lines and
    invalid UTF-8 becomes U+FFFD. A stream has no global line order, so ``line_no`` is NULL; jobs
    that need positions read the delivered line tables instead.
    """
    reader = spark.readStream.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.make_valid_utf8("value").alias("value"),
    )


def _committed_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed attempt per epoch: the first marker name in byte order, so readers agree."""
    out: dict[int, str] = {}
    for name in names_in(spark, root):
        if name.startswith("epoch="):
            markers = sorted(m.removeprefix("_COMMITTED_") for m in names_in(spark, f"{root}/{name}") if m.startswith("_COMMITTED_"))
            if markers:
                out[int(name.split("=", 1)[1])] = markers[0]
    return out


class ResultTable:
    """A table replaced (complete mode) or merged (update mode) once per micro-batch, idempotently."""

    def __init__(self, root: str, keys: list[str] | None = None, finish: Callable[[DataFrame], DataFrame] | None = None):
        self.root = root.rstrip("/")
        self.keys = keys
        self.finish = finish or (lambda df: df)

    def _epoch(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch:020d}"

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        attempts = _committed_attempts(spark, self.root)
        epochs = sorted(e for e in attempts if before is None or e < before)
        if not epochs:
            return None
        return spark.read.parquet(f"{self._epoch(epochs[-1])}/attempt={attempts[epochs[-1]]}")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: store the batch's result as a new attempt of epoch ``batch_id``."""
        spark = batch.sparkSession
        rows = batch
        if self.keys is not None:
            previous = self.latest(spark, before=batch_id)
            if previous is not None:
                rows = previous.join(batch.select(*self.keys), self.keys, "left_anti").unionByName(batch)
        attempt = uuid.uuid4().hex
        self.finish(rows).write.mode("errorifexists").parquet(f"{self._epoch(batch_id)}/attempt={attempt}")
        write_marker(spark, f"{self._epoch(batch_id)}/_COMMITTED_{attempt}")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        table = self.latest(spark)
        if table is None:
            return spark.createDataFrame([], schema)
        return table.select(*schema.fieldNames())


class AppendTable:
    """A table that grows by each micro-batch's new rows; rows whose ``keys`` are already stored are left out.

    ``group`` is one of the keys. Rows are stored on ``SHELVES`` partitions by a hash of it, and a batch reads only the
    keys on the shelves that its own rows go to. Batches are committed like those of ``ResultTable``, so a replay adds nothing.
    """

    SHELVES = 256

    def __init__(self, root: str, schema: T.StructType, keys: list[str], group: str):
        self.root, self.schema, self.keys, self.group = root.rstrip("/"), schema, keys, group

    def shelved(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Stored rows with their ``shelf``, of all batches or of those before one."""
        attempts = _committed_attempts(spark, self.root)
        paths = [f"{self.root}/epoch={e:020d}/attempt={a}" for e, a in sorted(attempts.items()) if before is None or e < before]
        shelved = T.StructType([*self.schema.fields, T.StructField("shelf", T.IntegerType())])
        if not paths:
            return spark.createDataFrame([], shelved)
        return spark.read.schema(shelved).option("basePath", self.root).parquet(*paths).select(*shelved.names)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.shelved(spark).drop("shelf")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: append what isn't stored yet."""
        spark = batch.sparkSession
        shelf = F.pmod(F.xxhash64(self.group), F.lit(self.SHELVES)).cast("int")
        new = batch.dropDuplicates(self.keys).withColumn("shelf", shelf)
        touched = [r.shelf for r in batch.select(shelf.alias("shelf")).distinct().collect()]
        stored = self.shelved(spark, before=batch_id).where(F.col("shelf").isin(touched))
        stored = stored.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
        known = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys])
        attempt = uuid.uuid4().hex
        folder = f"{self.root}/epoch={batch_id:020d}"
        rows = new.join(stored, known, "left_anti").hint("rebalance", "shelf")  # few files for each shelf
        rows.write.mode("errorifexists").partitionBy("shelf").parquet(f"{folder}/attempt={attempt}")
        write_marker(spark, f"{folder}/_COMMITTED_{attempt}")


def run_to_completion(query_builder, checkpoint: str) -> None:
    """Start a query with the ``availableNow`` trigger and wait until it has consumed all input."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def read_file_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a Parquet file sink (its metadata log hides files of failed batches)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)  # without rows there is no file to take a schema from

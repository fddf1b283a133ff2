"""Incremental loading of delivered sales files, resumable after a stop without loss or duplicates.

Files are taken in delivery order: a batch is every not-yet-loaded file delivered on one UTC day
(files missing from ``feed_files`` come last). Batch data is written into a new attempt folder,
and only then are the batch's files recorded in a ledger folder named for the batch and the
attempt (``ledger/batch=k/attempt=<id>``). Readers see the recorded attempt of each committed
batch only. A stop at any point therefore leaves either a committed batch or an unrecorded
attempt that readers ignore and the next run replaces with a fresh attempt; files recorded in
the ledger are never loaded again, and nothing already written is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.timeparts import utc_day
from feedlens.operators import sales as sales_ops
from feedlens.sources.storage import fresh_output_dir, materialize, path_exists
from feedlens.sources.tables import feed_files, sales_feed
from feedlens.sources.text_lines import LINES_COLUMNS

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("batch", T.LongType()),
    ]
)
UNDATED_DAY = "9999-12-31"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    """Files of committed batches (a batch's ledger folder is written after its data)."""
    path = f"{root}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def planned_files(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, max_batches: int | None) -> tuple[DataFrame, list[int]]:
    """The sales files to load now as (file_name, batch), and their batch numbers in order.

    Files not yet in the ledger are numbered by delivery day, undated ones last, after the last
    committed batch. ``max_batches`` keeps the first few batches.
    """
    done = _ledger(spark, root)
    committed = done.agg(F.max("batch")).first()[0]
    first = 0 if committed is None else committed + 1
    names = lines.select("file_name").distinct().join(done.select("file_name"), "file_name", "left_anti")
    delivered = files.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at"))
    day = F.coalesce(utc_day(F.col("delivered_at")), F.lit(UNDATED_DAY).cast("date"))
    pending = names.join(delivered, "file_name", "left").select("file_name", day.alias("day"))
    number = (F.dense_rank().over(Window.orderBy("day")) - 1 + F.lit(first)).cast("long")
    numbered = pending.select("day").distinct().select("day", number.alias("batch"))
    if max_batches is not None:
        numbered = numbered.where(F.col("batch") < first + max_batches)
    plan = materialize(pending.join(numbered, "day").select("file_name", "batch"))
    return plan, sorted(r.batch for r in plan.select("batch").distinct().collect())


def _record(spark: SparkSession, root: str, batch_files: DataFrame, batch: int, attempt: str) -> None:
    """Commit batch ``batch`` as written by ``attempt``.

    Each ledger write goes to its own ``batch=k/attempt=<id>`` folder, so a write interrupted by a
    crash (which leaves no committed files) never blocks the retry. The names go to a single file, so they
    appear all at once.
    """
    batch_files.select("file_name").coalesce(1).write.mode("errorifexists").parquet(f"{root}/ledger/batch={batch}/attempt={attempt}")


def _committed(spark: SparkSession, root: str) -> DataFrame:
    """(batch, attempt) of every committed batch."""
    return _ledger(spark, root).select("batch", "attempt").distinct()


INGEST_SCHEMA = T.StructType(
    sales_ops.SALES_SCHEMA.fields
    + [T.StructField("attempt", T.StringType()), T.StructField("batch", T.LongType())]
)


def ingested_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed sales rows of committed batches."""
    data = f"{root}/data"
    if not path_exists(spark, data):
        return spark.createDataFrame([], sales_ops.SALES_SCHEMA)
    rows = spark.read.schema(INGEST_SCHEMA).parquet(data)
    return rows.join(_committed(spark, root), ["batch", "attempt"], "left_semi").select(
        *sales_ops.SALES_SCHEMA.fieldNames()
    )


def ingest_sales_files(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, max_batches: int | None = None) -> DataFrame:
    """Load pending sales files into ``root`` as typed rows partitioned by batch and year.

    One pass per run over the lines of the files that it loads: they are parsed and written once into
    a new attempt folder partitioned by (batch, year), and the batches are then committed to the
    ledger in delivery order. ``max_batches`` loads only that many. Returns the table.
    """
    plan, batches = planned_files(spark, lines, files, root, max_batches)
    if batches:
        attempt = uuid.uuid4().hex
        typed = sales_ops.parse_sales(lines.join(plan, "file_name"), keep=("batch",))
        # Gathers a partition's rows in few tasks, and splits large partitions.
        gathered = typed.hint("rebalance", "batch", "year")
        gathered.write.mode("errorifexists").partitionBy("batch", "year").parquet(f"{root}/data/attempt={attempt}")
        for batch in batches:
            _record(spark, root, plan.where(F.col("batch") == batch), batch, attempt)
    return ingested_table(spark, root)


TOTALS_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("year", T.StringType()), T.StructField("total", T.DoubleType())]
)


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals table as of the latest committed batch."""
    committed = {r.batch: r.attempt for r in _committed(spark, root).collect()}
    if not committed:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    last = max(committed)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{root}/totals/batch={last}/attempt={committed[last]}")


def upsert_city_year_totals(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, max_batches: int | None = None) -> DataFrame:
    """Merge all pending batches of files into a stored (city, year) totals table.

    Lines of pending files are parsed and reduced to totals in one pass, and merged into the previous version (update
    existing keys, insert new ones). The result is written as one new version, and the files that it adds are committed
    together under the number of the last batch. So a run rewrites the totals once, however many days are pending.
    ``max_batches`` merges only that many. Returns the final stored table.
    """
    plan, batches = planned_files(spark, lines, files, root, max_batches)
    if batches:
        attempt, last = uuid.uuid4().hex, batches[-1]
        sales = sales_ops.parse_sales(lines.join(plan.select("file_name"), "file_name", "left_semi")).where(F.col("year").isNotNull())
        added = sales.groupBy("city", "year").agg(F.sum("price").alias("total"))
        merged = stored_totals(spark, root).unionByName(added).groupBy("city", "year").agg(F.sum("total").alias("total"))
        merged.write.mode("errorifexists").parquet(f"{root}/totals/batch={last}/attempt={attempt}")
        _record(spark, root, plan, last, attempt)
    return stored_totals(spark, root)


def sales_incremental_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load every delivered sales file into a typed table under ``root`` and return its contents."""
    root = root or fresh_output_dir(spark, "sales_ingest")
    lines = sales_feed(spark, folder).select(*LINES_COLUMNS)
    return ingest_sales_files(spark, lines, feed_files(spark, folder), root)


def sales_totals_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep a (city, year) totals table under ``root`` current with every delivered sales file."""
    root = root or fresh_output_dir(spark, "sales_totals")
    lines = sales_feed(spark, folder).select(*LINES_COLUMNS)
    return upsert_city_year_totals(spark, lines, feed_files(spark, folder), root)

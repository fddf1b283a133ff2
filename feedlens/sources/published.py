"""Table folders whose content a new run replaces, so that a plain read of the folder sees the newest rows only.

A run writes its rows to a hidden folder first. Then it moves the files that they replace into another hidden folder, and its own
into their place. Readers skip both, as their names begin with '_'. Nothing is deleted: whoever owns the folder can drop
``_replaced-...`` at any time. A run that fails while it writes changes nothing; one that fails while it moves is mended by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from feedlens.sources.storage import move, names_in


def publish(rows: DataFrame, path: str, partition: str | None = None) -> DataFrame:
    """Make ``rows`` the content of the table in ``path``, and return the table read back.

    With ``partition``, each of its values has a folder, and only those of values in ``rows`` are replaced.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    written, replaced = f"{path}/_written-{run}", f"{path}/_replaced-{run}"
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(partition) if partition else writer).parquet(written)
    kind = f"{partition}=" if partition else "part-"
    new = [name for name in names_in(spark, written) if name.startswith(kind)]
    old = [name for name in names_in(spark, path) if name.startswith(kind) and (name in new or not partition)]
    for names, source, target in ((old, path, replaced), (new, written, path)):
        for name in names:
            move(spark, f"{source}/{name}", target)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

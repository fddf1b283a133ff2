"""Output folders live under the session's checkpoint directory and are never written twice."""

from __future__ import annotations

import pytest

from feedlens.sources.storage import fresh_output_dir, path_exists, shared_dir, write_table


def test_fresh_folders_are_new_and_under_the_shared_directory(spark):
    base = shared_dir(spark)
    a, b = fresh_output_dir(spark, "x"), fresh_output_dir(spark, "x")
    assert a != b and a.startswith(base.rstrip("/")) and not path_exists(spark, a)


def test_write_table_refuses_an_existing_folder(spark):
    path = fresh_output_dir(spark, "table")
    df = spark.range(5).withColumnRenamed("id", "n")
    assert sorted(r.n for r in write_table(df, path).collect()) == [0, 1, 2, 3, 4]
    assert path_exists(spark, path)
    with pytest.raises(Exception):
        write_table(df, path)

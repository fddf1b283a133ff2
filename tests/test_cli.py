"""The command-line runner lists jobs and writes a job's result to a new folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from feedlens.__main__ import main
from feedlens.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_and_refuses_an_existing_folder(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="feedlens-cli-"), "by_city")
    assert main(["sales_by_city", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["sales_by_city"](spark, sf001).count()
    with pytest.raises(Exception):
        main(["sales_by_city", sf001, "--out", out])


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])

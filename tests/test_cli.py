"""The command-line runner shows a job's result or stores it."""

from __future__ import annotations

import os
import tempfile

import pytest

from vaultline.__main__ import main


def test_shows_result(spark, sf_small, capsys):
    main(["reports.oldest_groups", sf_small, "--rows", "3"])
    out = capsys.readouterr().out
    assert "cohort_rank" in out and "only showing top 3 rows" in out


def test_stores_result(spark, sf_small):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "out")
    main(["staging.staging_profile", sf_small, "--output", target])
    assert spark.read.parquet(target).count() == 1


def test_rejects_unknown_job(spark, sf_small):
    with pytest.raises(SystemExit):
        main(["nothing.here", sf_small])

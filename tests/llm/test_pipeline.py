"""The corpus pipeline: what each stage keeps, and a run that goes on after a failure."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def tables():
    return os.environ["TEST_DATA_DIR"] + "/sf0.001"


def test_a_failed_run_goes_on_behind_its_last_finished_stage(spark, tables, monkeypatch):
    calls, stop = [], [True]

    def keep(name):
        def stage(spark, docs, tables_dir):
            calls.append(name)
            if name == "decontamination" and stop.pop():
                raise RuntimeError("made-up failure")
            return docs.where(F.col("doc_id") % 7 != len(calls))
        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [keep(name) for name, _ in corpus_pipeline.STAGES])
    folder = tempfile.mkdtemp(prefix="corpus-")
    with pytest.raises(RuntimeError, match="made-up failure"):
        corpus_pipeline.run(spark, tables, folder)
    with pytest.raises(ValueError, match="not finished"):
        corpus_pipeline.stage_rows(spark, folder, "decontamination")
    stop.append(False)
    left = corpus_pipeline.run(spark, tables, folder).count()
    assert calls == ["toxicity", "near copies", "decontamination", "decontamination", "personal data", "packing"]
    assert 0 < left < corpus_pipeline.stage_rows(spark, folder, "toxicity").count()


def test_odd_rows_pass_the_stages_behind_the_model(spark, odd, empty, tables):
    for docs, left in ((odd, 5), (empty, 0)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[1:]:
            docs = stage(spark, docs, tables).checkpoint()
            assert docs.count() == left, name
            assert name == "packing" or set(columns) <= set(docs.columns)

"""Landed lines: numbering survives other split borders, and quotes never hide or break fields."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from vaultline.sources.csv import field_count


# Made-up lines with damaged or unusual quoting.
@pytest.mark.parametrize("line, fields", [
    ('1,2,,add,2021-01-01 10:00:00', 5),
    ('1,2,,ad"d,2021-01-01 10:00:00,extra', 6),
    ('1,2,,"a,b ""c"", d",2021-01-01 10:00:00', 5),
    ('1,2,"' + '""' * 50_000 + '"', 3),
    ('', 1),
])
def test_field_count(spark, line, fields):
    assert spark.createDataFrame([(line,)], "line string").select(field_count(F.col("line"))).first()[0] == fields

"""Invitation-graph jobs against plain-Python graph walks over the same log."""

from __future__ import annotations

import pytest

from tests import brute_graphs as B
from tests.conftest import bag
from vaultline.operators.graphs import connected_components
from vaultline.plans import graphs

CASES = ["sf_small", "odd_dir"]


@pytest.mark.parametrize("which", CASES)
def test_tree_depth(spark, request, which):
    d = request.getfixturevalue(which)
    inv = B.forest(B.log_rows(d))
    dep = B.depths(inv)
    want = [(g, u, inv[(g, u)], dep[(g, u)][0]) for (g, u) in inv]
    got = [tuple(r) for r in graphs.invite_tree_depth(spark, d).collect()]
    assert bag(got) == bag(want)


@pytest.mark.parametrize("which", CASES)
def test_cascades(spark, request, which):
    d = request.getfixturevalue(which)
    want = B.cascades(B.depths(B.forest(B.log_rows(d))))
    got = [tuple(r) for r in graphs.invite_cascade_size(spark, d).collect()]
    assert bag(got) == bag(want)


@pytest.mark.parametrize("which", CASES)
def test_components(spark, request, which):
    d = request.getfixturevalue(which)
    want = B.components(B.log_rows(d))
    got = [tuple(r) for r in graphs.invite_components(spark, d).collect()]
    assert bag(got) == bag(want)


def test_unfinished_components_raise(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        connected_components(chain, max_rounds=1)

"""Landed deliveries: staging switches whole deliveries, and a refresh changes its tables all at once or not at all."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest

from tests.conftest import bag
from tests.test_upkeep import Stopped, stop_at
from vaultline.operators import refresh, reports
from vaultline.operators.staging import RejectLimitExceeded

# Made-up deliveries: the second has only refused lines, the third is empty, the fourth never landed.
HEAD = "group_id,user_id,user_id_from,event,datetime\n"
FILES = {
    "a.csv": HEAD + "1,1,,create,2023-01-01 10:00:00\n1,2,1,add,2023-01-01 11:00:00\n,3,,add,2023-01-01 12:00:00\n",
    "b.csv": HEAD + "x,1,,add,2023-01-02 10:00:00\n1,,,add,2023-01-02 10:00:00\n",
    "c.csv": "",
    "e.csv": HEAD + "2,2,,add,2023-01-03 10:00:00\n1,2,1,add,2023-01-01 11:00:00\n1,2,,leave,\n9,9,,add,2023-01-03 10:00:00\n",
}


@pytest.fixture(scope="module")
def landed(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    for name, text in FILES.items():
        with open(os.path.join(root, name), "w") as f:
            f.write(text)
    rows = [(k, k, 1, dt.datetime(2023, 1, i + 1) if k != "d.csv" else None) for i, k in enumerate(["a.csv", "b.csv", "c.csv", "d.csv", "e.csv"])]
    return spark.createDataFrame(rows, "file_key string, file_name string, source_size long, landed_ts timestamp_ntz"), root


def test_refresh_restates_touched_groups(spark, landed, monkeypatch):
    manifest, root = landed
    hub = lambda name: spark.createDataFrame([(i, 10 * i) for i in range(1, 5)], f"{name}_id long, hk_{name}_id long")
    t = SimpleNamespace(h_users=hub("user"), h_groups=hub("group"),
                        l_groups_dialogs=spark.createDataFrame([(10, 1), (30, 2)], "hk_group_id long, hk_message_id long"),
                        l_user_message=spark.createDataFrame([(40, 1), (40, 2)], "hk_user_id long, hk_message_id long"))
    before = dt.datetime(2023, 1, 1, 11)
    staging = spark.createDataFrame([(1, 2, None, "add", before, before, "s3"), (3, 3, None, "add", before, before, "s3")], refresh.STAGING_SCHEMA)
    store = refresh.refresh_store(spark, tempfile.mkdtemp(prefix="refresh-"))
    refresh.first_load(store, staging, t, "2023-01-02 03:00:00")
    tables = lambda: {name: bag(store.read(name).collect()) for name in ("link", "satellite", "report", "rejects")}
    old = tables()
    with pytest.raises(RejectLimitExceeded):
        refresh.take_delivery(store, manifest, root, t, "2023-01-05 03:00:00", reject_max=2)
    with monkeypatch.context() as patch:
        stop_at(store, patch, 6)
        with pytest.raises(Stopped):
            refresh.take_delivery(store, manifest, root, t, "2023-01-05 03:00:00")
    assert tables() == old
    got = refresh.take_delivery(store, manifest, root, t, "2023-01-05 03:00:00")
    # Group 1 gains its creator; the repeated add of user 2 is stored already, the leave without a time is not.
    want = [(10, 4, 1, 2, 2, 1, 50.0), (20, 1, 1, 1, 1, 0, 0.0)]
    assert sorted(tuple(r) for r in got.collect()) == want
    assert sorted(tuple(r) for r in refresh.take_delivery(store, manifest, root, t, "2023-01-05 03:00:00").collect()) == want
    again = refresh.take_delivery(store, manifest, root, t, "2023-01-06 03:00:00")
    assert [r.new_members for r in again.collect()] == [0, 0]
    whole = reports.conversion_table(t.h_groups.select("hk_group_id"), reports.group_members(store.read("link")),
                                     reports.group_authors(t.l_groups_dialogs, t.l_user_message))
    assert bag(store.read("report").collect()) == bag(whole.select(*refresh.REPORT_COLUMNS).collect())

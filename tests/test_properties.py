"""Laws the jobs must keep whatever the input: cleaning, partitioning, and member counts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import bag
from vaultline.functions.text import clean_event
from vaultline.operators import vault
from vaultline.operators.staging import staged
from vaultline.plans import reports
from vaultline.plans.common import tables

WORDS = ["create", "add", "leave", "ban", "join", "adds"]
SPACES = [" ", "\t", "\r", "\n", "\xa0", "\u2003", "\u3000"]

example = st.tuples(
    st.sampled_from(WORDS),
    st.lists(st.booleans(), min_size=6, max_size=6),
    st.text(alphabet=SPACES, max_size=3),
    st.text(alphabet=SPACES, max_size=3),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(example, min_size=1, max_size=40))
def test_case_and_surrounding_space_do_not_matter(spark, examples):
    rows = []
    for word, upper, left, right in examples:
        cased = "".join(ch.upper() if u else ch for ch, u in zip(word, upper + [False] * len(word)))
        rows.append((left + cased + right, word if word in ("create", "add", "leave") else None))
        # An inner character always changes the word.
        rows.append((cased[:1] + " " + cased[1:], None))
    df = spark.createDataFrame([(r[0],) for r in rows], "e string")
    got = [r[0] for r in df.select(clean_event("e")).collect()]
    assert got == [r[1] for r in rows]


def test_link_and_satellite_do_not_depend_on_partitioning(spark, odd_dir):
    t = tables(spark, odd_dir)
    outs = []
    for n in (1, 7):
        s = staged(t.group_log.repartition(n))
        link = vault.link_delta(s, t.h_users.repartition(n), t.h_groups, None, "2024-03-02 03:00:00")
        sat = vault.satellite_delta(s, t.h_users, t.h_groups, link, None, "2024-03-02 03:00:00")
        outs.append((bag([tuple(r) for r in link.collect()]), bag([tuple(r) for r in sat.collect()])))
    assert outs[0] == outs[1]


def test_added_members_never_exceed_linked(spark, odd_dir):
    linked = {r[0]: r[1] for r in reports.oldest_groups_members(spark, odd_dir).collect()}
    added = {r[0]: r[1] for r in reports.oldest_groups_members_added(spark, odd_dir).collect()}
    assert linked.keys() == added.keys() and all(added[g] <= linked[g] for g in linked)


def test_conversion_may_exceed_100_but_never_negative(spark, sf_mid):
    rows = reports.group_conversion_all_groups(spark, sf_mid).collect()
    assert all(r.group_conversion >= 0 for r in rows)
    assert all(r.group_conversion == 0 for r in rows if r.cnt_added_users == 0)

"""Group suggestions where a contact is in very many groups."""

from __future__ import annotations

import datetime as dt
import random

from tests.conftest import bag
from vaultline.operators import membership as mem


def test_busy_contacts_count_like_all_others(spark):
    # Made-up log: users 1 and 2 are in most groups and invite most others.
    draw, at = random.Random(5), dt.datetime(2024, 1, 1)
    rows = [(g, u, None, "add", at) for u in (1, 2) for g in range(1, 40) if g % (u + 3)]
    rows += [(draw.randint(1, 40), u, draw.choice([1, 1, 2, 3 + u % 25]), draw.choice(["add", "add", "leave"]), at)
             for u in range(3, 60) for _ in range(4)]
    log = spark.createDataFrame(rows, "group_id long, user_id long, user_id_from long, event string, datetime timestamp_ntz")
    joined, members = {}, {}
    for r in mem.current_membership(log).where("is_member").collect():
        members.setdefault(r.user_id, set()).add(r.group_id)
    for g, u, _, event, _ in rows:
        if event == "add":
            joined.setdefault(u, set()).add(g)
    contacts = {(a, b) for _, u, v, _, _ in rows if v and u != v for a, b in ((u, v), (v, u))}
    want = []
    for u in {a for a, _ in contacts}:
        counts = {}
        for g in (g for a, b in contacts if a == u for g in members.get(b, ()) if g not in joined.get(u, ())):
            counts[g] = counts.get(g, 0) + 1
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5]
        want += [(u, rank, g, n) for rank, (g, n) in enumerate(best, 1)]
    for busy_groups in (10, 3, 1000):
        got = mem.suggest_groups(log, busy_groups=busy_groups)
        assert bag(tuple(r) for r in got.collect()) == bag(want)

"""Plain-Python statements of the invitation-graph results, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

VALID = ("create", "add", "leave")
WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def clean(e):
    if e is None:
        return None
    s = e.lower().strip(WS)
    return s if s in VALID else None


def log_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/group_log.parquet").to_pylist()


def forest(rows):
    pairs, best = set(), {}
    for r in rows:
        g, u, f, e, t = r["group_id"], r["user_id"], r["user_id_from"], clean(r["event"]), r["datetime"]
        if g is None or u is None:
            continue
        if e in ("add", "create"):
            pairs.add((g, u))
        if e == "add" and f is not None and f != u:
            key = (t is None, t or dt.datetime.min, f)
            if (g, u) not in best or key < best[(g, u)][0]:
                best[(g, u)] = (key, f)
    return {p: (best[p][1] if p in best else None) for p in pairs}


def depths(inv):
    out = {}
    for (g, u) in inv:
        seen, chain, cur, d = set(), [], (g, u), None
        while True:
            if cur in seen:
                break
            seen.add(cur)
            f = inv[cur]
            if f is None:
                d = 0
                root = cur[1]
                break
            if (g, f) not in inv:
                d = 1
                root = f
                break
            chain.append(cur)
            cur = (g, f)
        if d is None:
            out[(g, u)] = (None, None)
        else:
            out[(g, u)] = (d + len(chain), root)
    return out


def cascades(dep):
    agg = {}
    for (g, u), (d, root) in dep.items():
        if d is None or d == 0:
            continue
        n, m = agg.get((g, root), (0, 0))
        agg[(g, root)] = (n + 1, max(m, d))
    return [(g, r, n, m) for (g, r), (n, m) in agg.items()]


def components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        u, f = r["user_id"], r["user_id_from"]
        if u is None or f is None or u == f:
            continue
        for x in (u, f):
            parent.setdefault(x, x)
        a, b = find(u), find(f)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    out = []
    for members in groups.values():
        m = min(members)
        out += [(x, m, len(members)) for x in members]
    return out

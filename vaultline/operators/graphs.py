"""Invitation graphs: tree depth and cascades within groups, and communities across groups.

Both are iterative DataFrame jobs.  Each round is a join plus an
aggregation, and the state is checkpointed to the shared folder between
rounds so that lineage stays short and a lost executor recomputes one round
only.  The number of rounds is logarithmic: pointer jumping doubles the
distance covered per round, and the large-star/small-star algorithm for
connected components (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) converges in O(log^2 n) rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.staging import clean_events, has_keys

MAX_ROUNDS = 64


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def invitation_forest(log: DataFrame) -> DataFrame:
    """Pairs with a valid join and their inviter: ``group_id, user_id, inviter``.

    The inviter is the ``user_id_from`` of the pair's earliest add with an
    inviter other than the user (earliest by time, NULL times last, ties by
    smaller inviter); NULL when there is none.
    """
    ev = clean_events(log).where(has_keys())
    pairs = ev.where(F.col("event").isin("add", "create")).select("group_id", "user_id").distinct()
    invited = ev.where(
        (F.col("event") == "add") & F.col("user_id_from").isNotNull() & (F.col("user_id_from") != F.col("user_id"))
    )
    # Earliest by (time NULLs last, inviter): the minimum of a struct whose first field is "time is NULL".
    first = invited.groupBy("group_id", "user_id").agg(
        F.min(F.struct(F.col("datetime").isNull().alias("n"), "datetime", "user_id_from")).alias("_m")
    ).select("group_id", "user_id", F.col("_m.user_id_from").alias("inviter"))
    return pairs.join(first, ["group_id", "user_id"], "left")


def tree_depths(forest: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Depth and root of each pair in its group's invitation tree; NULL on or into a cycle.

    depth is 0 without an inviter, 1 when the inviter has no pair in the
    group, else 1 plus the inviter's depth.  ``root_user_id`` is the pair's own
    user at depth 0, else the first inviter up the chain without a pair.
    """
    nodes = forest.select("group_id", "user_id", "inviter")
    members = nodes.select("group_id", F.col("user_id").alias("inviter"), F.lit(True).alias("_has_pair"))
    state = nodes.join(members, ["group_id", "inviter"], "left")
    state = state.select(
        "group_id",
        "user_id",
        "inviter",
        # Resolved pairs carry their depth and root; the others an ancestor pointer and the hops to it.
        F.when(F.col("inviter").isNull(), 0).when(F.col("_has_pair").isNull(), 1).alias("depth"),
        F.when(F.col("inviter").isNull(), F.col("user_id")).when(F.col("_has_pair").isNull(), F.col("inviter"))
        .alias("root_user_id"),
        F.when(F.col("_has_pair").isNotNull(), F.col("inviter")).alias("anc"),
        F.lit(1).cast("long").alias("hops"),
    )
    state = _checkpoint(state)
    pending = state.where(F.col("depth").isNull()).count()
    for _ in range(max_rounds):
        if pending == 0:
            break
        look = state.select(
            "group_id", F.col("user_id").alias("anc"), F.col("depth").alias("a_depth"),
            F.col("root_user_id").alias("a_root"), F.col("anc").alias("a_anc"), F.col("hops").alias("a_hops"),
        )
        done = state.where(F.col("depth").isNotNull())
        todo = state.where(F.col("depth").isNull()).join(look, ["group_id", "anc"], "left")
        resolved = F.col("a_depth").isNotNull()
        todo = todo.select(
            "group_id", "user_id", "inviter",
            F.when(resolved, F.col("hops") + F.col("a_depth")).alias("depth"),
            F.when(resolved, F.col("a_root")).alias("root_user_id"),
            F.when(resolved, F.lit(None)).otherwise(F.col("a_anc")).alias("anc"),
            F.when(resolved, F.col("hops")).otherwise(F.col("hops") + F.col("a_hops")).alias("hops"),
        )
        state = _checkpoint(done.unionByName(todo))
        left = state.where(F.col("depth").isNull()).count()
        if left == pending:
            # No chain advanced to a resolved pair: the rest lie on or lead into cycles.
            break
        pending = left
    else:
        if pending:
            raise RuntimeError(f"{pending} pairs are unresolved after {max_rounds} rounds")
    return state.select("group_id", "user_id", "inviter", F.col("depth").cast("int").alias("depth"),
                        F.when(F.col("depth").isNotNull(), F.col("root_user_id")).alias("root_user_id"))


def cascades(depths: DataFrame) -> DataFrame:
    """Per (group, root): pairs reachable from the root through inviter links, and their largest depth."""
    below = depths.where(F.col("depth").isNotNull() & (F.col("depth") > 0))
    return below.groupBy("group_id", "root_user_id").agg(
        F.count(F.lit(1)).alias("descendants"), F.max("depth").cast("int").alias("max_depth")
    )


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = _undirected(edges)
    m = sym.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("_m"))
    out = sym.where(F.col("b") > F.col("a")).join(m, "a").select(F.col("b").alias("a"), F.col("_m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    sym = _undirected(edges)
    down = sym.where(F.col("b") < F.col("a"))
    m = down.groupBy("a").agg(F.min("b").alias("_m"))
    linked = down.join(m, "a")
    out = linked.select(F.col("b").alias("a"), F.col("_m").alias("b")).unionByName(
        m.select("a", F.col("_m").alias("b"))
    )
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component_id`` (smallest node of its component) of an undirected graph ``a, b``.

    Alternates large-star and small-star rounds until the edge set stops
    changing; the result is a star around each component's smallest node.
    """
    e = _checkpoint(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    for _ in range(max_rounds):
        nxt = _checkpoint(_small_star(_large_star(e)))
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"the components still change after {max_rounds} rounds")
    stars = _undirected(e).where(F.col("b") < F.col("a")).groupBy("a").agg(F.min("b").alias("component_id"))
    nodes = _undirected(edges).select(F.col("a").alias("node")).distinct()
    return nodes.join(stars.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("component_id", "node").alias("component_id")
    )


def invite_communities(log: DataFrame) -> DataFrame:
    """``user_id, component_id, component_size`` over invitation edges of any event."""
    edges = log.where(
        F.col("user_id").isNotNull() & F.col("user_id_from").isNotNull() & (F.col("user_id") != F.col("user_id_from"))
    ).select(F.col("user_id").alias("a"), F.col("user_id_from").alias("b"))
    comp = _checkpoint(connected_components(edges))
    # Sizes by aggregation and join rather than a window, so a giant component is counted by many tasks.
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component_id").select(F.col("node").alias("user_id"), "component_id", "component_size")

"""Membership history from the event log: current state, spells, running counts and anomalies.

A pair (group_id, user_id) is inside a spell after an add or create and
outside after a leave; a join inside a spell and a leave outside one change
nothing.  The state after any event is therefore "not a leave", so every
question here reduces to comparing an event with the previous one of its pair
(a window partitioned by the pair) - no per-row Python state machine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.reports import rounded_percent
from vaultline.operators.staging import clean_events, has_keys, ts_literal

PAIR = ["group_id", "user_id"]
JOINS = ("add", "create")


def event_rank(c: Column | str = "event") -> Column:
    """Order of events at one instant: create, then add, then leave."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "create", 0).when(c == "add", 1).when(c == "leave", 2)


def valid_events(log: DataFrame, need_time: bool = True) -> DataFrame:
    """Log rows with both ids, a valid cleaned event and (by default) a time."""
    df = clean_events(log).where(has_keys() & F.col("event").isNotNull())
    if need_time:
        df = df.where(F.col("datetime").isNotNull())
    return df


def distinct_rows(log: DataFrame, need_time: bool = True) -> DataFrame:
    """Distinct (group, user, inviter, cleaned event, time) rows with valid events."""
    return valid_events(log, need_time).select("group_id", "user_id", "user_id_from", "event", "datetime").distinct()


def current_membership(log: DataFrame) -> DataFrame:
    """Latest valid event per pair and whether the user is currently a member."""
    ev = valid_events(log)
    last = F.max(F.struct("datetime", event_rank().alias("rank"), "event"))
    return (
        ev.groupBy(*PAIR)
        .agg(last.alias("_last"))
        .select(
            *PAIR,
            F.col("_last.event").alias("last_event"),
            F.col("_last.datetime").alias("last_event_dt"),
            F.col("_last.event").isin(*JOINS).alias("is_member"),
        )
    )


def contacts(log: DataFrame) -> DataFrame:
    """Distinct ``user_id, contact`` pairs, both ways, of users that some event names together."""
    pairs = log.where(F.col("user_id") != F.col("user_id_from"))
    ways = F.array(*[F.struct(F.col(a).alias("user_id"), F.col(b).alias("contact"))
                     for a, b in (("user_id", "user_id_from"), ("user_id_from", "user_id"))])
    return pairs.select("user_id", "user_id_from").distinct().select(F.inline(ways)).distinct()


def suggest_groups(log: DataFrame, k: int = 5, busy_groups: int = 100) -> DataFrame:
    """The ``k`` groups with most of a user's contacts as current members, ties by smaller group.

    Groups that the user ever joined or created are left out.  A contact in more
    than ``busy_groups`` groups, such as a bot, would bring all of them to each of
    its own contacts.  Users with the same busy contacts share one ranking of those
    contacts' groups instead; each takes only as many of its first places as can matter.
    """
    members = current_membership(log).where("is_member").select("group_id", F.col("user_id").alias("contact"))
    joined = valid_events(log, need_time=False).where(F.col("event").isin(*JOINS)).select(*PAIR).distinct()
    links = contacts(log)
    busy = members.groupBy("contact").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_groups).select("contact")
    usual = links.join(members.join(busy, "contact", "left_anti"), "contact").groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"))

    circles = links.join(busy, "contact").groupBy("user_id").agg(F.array_sort(F.collect_set("contact")).alias("circle"))
    by_busy = Window.partitionBy("circle").orderBy(F.desc("busy"), "group_id")
    ranking = (
        circles.select("circle").distinct().select("circle", F.explode("circle").alias("contact")).join(members, "contact")
        .groupBy("circle", "group_id").agg(F.count(F.lit(1)).alias("busy"))
        .withColumn("place", F.row_number().over(by_busy))
    )
    both = usual.join(circles, "user_id").join(ranking, ["circle", "group_id"]).select(*PAIR, "busy")
    # Beyond these places, k groups are left even if the user's own groups and usual candidates hold all others.
    passed = usual.select("user_id").unionByName(joined.select("user_id")).join(circles, "user_id", "left_semi").groupBy(
        "user_id").agg(F.count(F.lit(1)).cast("int").alias("_passed"))
    places = F.sequence(F.lit(1), F.lit(k) + F.coalesce("_passed", F.lit(0)))
    first = circles.join(passed, "user_id", "left").select("user_id", "circle", F.explode(places).alias("place")).join(
        ranking, ["circle", "place"]).select(*PAIR, "busy")

    shared = (
        usual.withColumn("busy", F.lit(0).cast("long"))
        .unionByName(both.unionByName(first).withColumn("n", F.lit(0).cast("long")))
        .groupBy(*PAIR).agg((F.sum("n") + F.max("busy")).alias("member_contacts"))
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("member_contacts"), "group_id")
    return (
        shared.join(joined, PAIR, "left_anti")
        .withColumn("suggestion_rank", F.row_number().over(best))
        .where(F.col("suggestion_rank") <= k)
        .select("user_id", "suggestion_rank", "group_id", "member_contacts")
    )


def sequenced(events: DataFrame) -> DataFrame:
    """Events with the previous event of their pair (time order, create-add-leave at one instant)."""
    w = Window.partitionBy(*PAIR).orderBy("datetime", "_rank")
    return events.withColumn("_rank", event_rank()).withColumn("_prev", F.lag("event").over(w))


def duration_days(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)") / F.lit(86400.0 * 1e6)


def spells(log: DataFrame) -> DataFrame:
    """Membership spells: from a join while outside to the next leave (NULL while open)."""
    ev = valid_events(log).select(*PAIR, "event", "datetime").distinct()
    is_join = F.col("event").isin(*JOINS)
    starts = is_join & (F.col("_prev").isNull() | (F.col("_prev") == "leave"))
    ends = (F.col("event") == "leave") & F.col("_prev").isin(*JOINS)
    # Starts and ends of a pair alternate, so a start's next row is its end; both windows share one sort.
    w = Window.partitionBy(*PAIR).orderBy("datetime", "_rank")
    turns = sequenced(ev).where(starts | ends).withColumn("spell_end", F.lead("datetime").over(w))
    return turns.where(is_join).select(
        *PAIR, F.col("datetime").alias("spell_start"), "spell_end",
    ).withColumn("duration_days", duration_days("spell_start", "spell_end"))


def cumulative_members(spell_rows: DataFrame) -> DataFrame:
    """Current members per group at the end of each day a spell started or ended there.

    Pre-aggregates +1/-1 per (group, day), then a running sum per group.
    """
    deltas = spell_rows.select("group_id", F.to_date("spell_start").alias("day"), F.lit(1).alias("d")).unionByName(
        spell_rows.where(F.col("spell_end").isNotNull()).select(
            "group_id", F.to_date("spell_end").alias("day"), F.lit(-1).alias("d")
        )
    )
    per_day = deltas.groupBy("group_id", "day").agg(F.sum("d").alias("d"))
    w = Window.partitionBy("group_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("group_id", "day", F.sum("d").over(w).cast("long").alias("members"))


def cohort_churn(spell_rows: DataFrame, days: int = 30) -> DataFrame:
    """Per month of first joining: pairs, pairs whose first spell ended within ``days``, and the rate."""
    w = Window.partitionBy(*PAIR).orderBy("spell_start")
    first = spell_rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    left = F.col("duration_days") <= days
    return (
        first.groupBy(F.trunc("spell_start", "month").alias("join_month"))
        .agg(F.count(F.lit(1)).alias("joined"), F.count_if(left).alias("left_30d"))
        .withColumn("churn_rate", F.col("left_30d") / F.col("joined"))
    )


def sequence_anomalies(log: DataFrame) -> DataFrame:
    """Leaves outside a spell, joins inside one, and valid events without a time."""
    rows = distinct_rows(log, need_time=False)
    timed = sequenced(rows.where(F.col("datetime").isNotNull()))
    kind = (
        F.when((F.col("event") == "leave") & (F.col("_prev").isNull() | (F.col("_prev") == "leave")),
               "leave_without_join")
        .when(F.col("event").isin(*JOINS) & F.col("_prev").isin(*JOINS), "join_while_member")
    )
    seq = timed.select(*PAIR, kind.alias("anomaly"))
    missing = rows.where(F.col("datetime").isNull()).select(*PAIR, F.lit("missing_time").alias("anomaly"))
    return (
        seq.where(F.col("anomaly").isNotNull())
        .unionByName(missing)
        .groupBy("anomaly")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*PAIR).alias("pairs"))
    )


def daily_activity(log: DataFrame) -> DataFrame:
    """Per group and day: creates, adds, leaves and distinct users, over distinct rows."""
    rows = distinct_rows(log)
    e = F.col("event")
    return rows.groupBy("group_id", F.to_date("datetime").alias("event_date")).agg(
        F.count_if(e == "create").alias("creates"),
        F.count_if(e == "add").alias("adds"),
        F.count_if(e == "leave").alias("leaves"),
        F.count_distinct("user_id").alias("distinct_users"),
    )


def monthly_engagement(spell_rows: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """Per group and month: active members, posting members, joins, leaves and the posting share.

    A member is active in every month their spell overlaps (open spells run to
    ``as_of``); a posting member is an active member who wrote in the group that
    month (``messages``: ``group_id, user_id, message_ts``).  Months are written out
    only where they are counted, and messages are compared with whole spells, so
    what moves follows the spells and messages, not the months between.
    """
    first, last = F.trunc("spell_start", "month"), F.trunc(F.coalesce(F.col("spell_end"), ts_literal(as_of)), "month")
    earlier = F.lag("_last").over(Window.partitionBy(*PAIR).orderBy("spell_start"))
    ranges = spell_rows.select(*PAIR, "spell_start", first.alias("_first"), last.alias("_last"))
    # A member who left and came back in one month counts once in it.
    fresh = ranges.withColumn("_from", F.greatest("_first", F.add_months(earlier, 1))).where(F.col("_from") <= F.col("_last"))
    months = F.sequence("_from", "_last", F.expr("INTERVAL 1 MONTH"))
    posted = messages.select(*PAIR, F.trunc("message_ts", "month").alias("month")).distinct()
    posting = posted.join(fresh.select(*PAIR, "_from", "_last"), PAIR).where(F.col("month").between(F.col("_from"), F.col("_last")))
    parts = {
        "active_members": fresh.select("group_id", F.explode(months).alias("month")),
        "posting_members": posting.select("group_id", "month"),
        "joins": ranges.select("group_id", F.col("_first").alias("month")),
        "leaves": spell_rows.where(F.col("spell_end").isNotNull()).select("group_id", F.trunc("spell_end", "month").alias("month")),
    }
    rows = [df.select("*", *[F.lit(int(c == name)).alias(c) for c in parts]) for name, df in parts.items()]
    out = reduce(DataFrame.unionByName, rows).groupBy("group_id", "month").agg(*[F.sum(c).alias(c) for c in parts])
    return out.withColumn("posting_share", rounded_percent("posting_members", "active_members"))

"""The conversion report as it would have read at earlier dates, from only what had been loaded by then.

Every fact is reduced to the first load at which it was known: a group to its hub row's, a
member to the last of the join, the user and the group, an author to the first message
with both links.  A report then counts what was known before its date.  So all dates
together cost one pass over each table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators import vault
from vaultline.operators.reports import conversion_table
from vaultline.operators.skew import salted_lookup
from vaultline.operators.staging import staged

REPORT = ["report_date", "hk_group_id"]


def month_ends(log: DataFrame) -> DataFrame:
    """``report_date``: the first day after each calendar month in which something was loaded."""
    return log.select(F.add_months(F.trunc("load_dt", "month"), 1).alias("report_date")).distinct()


def cohorts(h_groups: DataFrame, dates: list, k: int = 10) -> DataFrame:
    """The ``k`` oldest groups known before each date: ``report_date, hk_group_id``."""
    known = h_groups.groupBy("hk_group_id", "group_id", "registration_dt").agg(F.min("load_dt").alias("_since"))
    all_dates = F.lit(dates).cast("array<date>")
    seen = known.withColumn("report_date", F.explode(F.filter(all_dates, lambda d: d.cast("timestamp_ntz") > F.col("_since"))))
    oldest = Window.partitionBy("report_date").orderBy(F.asc_nulls_last("registration_dt"), "hk_group_id")
    return seen.withColumn("_rank", F.row_number().over(oldest)).where(F.col("_rank") <= k).select(*REPORT)


def members_since(log: DataFrame, h_users: DataFrame, h_groups: DataFrame, groups: DataFrame) -> DataFrame:
    """``hk_group_id, hk_user_id, since`` for the members of some groups: the load that first had all it takes to link them."""
    hub = h_groups.join(F.broadcast(groups), "hk_group_id", "left_semi").groupBy("group_id", "hk_group_id").agg(F.min("load_dt").alias("_g"))
    users = h_users.groupBy("user_id", "hk_user_id").agg(F.min("load_dt").alias("_u"))
    joined = staged(log).where(F.col("event").isin(*vault.JOIN_EVENTS)).groupBy("group_id", "user_id").agg(F.min("load_dt").alias("_j"))
    known = salted_lookup(joined, hub, ["group_id"], ["user_id"]).join(users, "user_id")
    return known.groupBy("hk_group_id", "hk_user_id").agg(F.min(F.greatest("_j", "_u", "_g")).alias("since"))


def authors_since(dialogs: DataFrame, authors: DataFrame, groups: DataFrame) -> DataFrame:
    """``hk_group_id, hk_user_id, since`` for the authors in some groups: the load that first showed a message of theirs there."""
    d = dialogs.join(F.broadcast(groups), "hk_group_id", "left_semi").groupBy("hk_group_id", "hk_message_id").agg(F.min("load_dt").alias("_d"))
    a = authors.groupBy("hk_message_id", "hk_user_id").agg(F.min("load_dt").alias("_a"))
    return d.join(a, "hk_message_id").groupBy("hk_group_id", "hk_user_id").agg(F.min(F.greatest("_d", "_a")).alias("since"))


def known_before(cohort: DataFrame, facts: DataFrame, name: str) -> DataFrame:
    """Facts per cohort group known before each report date."""
    per_day = facts.groupBy("hk_group_id", F.to_date("since").alias("_day")).agg(F.count("*").alias("_n"))
    earlier: Column = F.col("_day") < F.col("report_date")
    return cohort.join(per_day, "hk_group_id").where(earlier).groupBy(*REPORT).agg(F.sum("_n").alias(name))


def conversion_history(log: DataFrame, h_users: DataFrame, h_groups: DataFrame, dialogs: DataFrame, authors: DataFrame,
                       k: int = 10) -> DataFrame:
    """One conversion report per month end: ``report_date`` and the columns of the flagship report.

    A row that is loaded later never changes an earlier report.
    """
    dates = [r.report_date for r in month_ends(log).orderBy("report_date").collect()]  # one per month
    cohort = cohorts(h_groups, dates, k).checkpoint()
    groups = cohort.select("hk_group_id").distinct()  # at most k a month
    members = known_before(cohort, members_since(log, h_users, h_groups, groups), "cnt_added_users")
    writers = known_before(cohort, authors_since(dialogs, authors, groups), "cnt_users_in_group_with_messages")
    return conversion_table(cohort, members, writers, key=REPORT).select(
        *REPORT, "cnt_added_users", "cnt_users_in_group_with_messages", "group_conversion")

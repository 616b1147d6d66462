"""Take in one delivery of landed files and restate the conversion report only for the groups that it touches.

The report is a stored table.  A group's members grow by its new link rows, its authors
are counted again, and no other group is read.  Staging, link, satellite,
rejects and report change together when the run is recorded (see ``sources.runs``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators import reports as rep
from vaultline.operators import vault
from vaultline.operators.publication import REJECT_SCHEMA
from vaultline.operators.staging import (
    LOG_COLUMNS,
    REJECT_MAX,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
    check_reject_limit,
    load_id,
    with_lineage,
)
from vaultline.session import ensure_checkpoint_dir
from vaultline.sources import csv as csvp
from vaultline.sources import landing as land
from vaultline.sources.runs import RunStore, StoredTable

log = logging.getLogger(__name__)

REPORT_COLUMNS = ["hk_group_id", "cnt_added_users", "cnt_users_in_group_with_messages", "group_conversion"]
REPORT_SCHEMA = "hk_group_id bigint, cnt_added_users bigint, cnt_users_in_group_with_messages bigint, group_conversion double"
DELIVERED_SCHEMA = "hk_group_id bigint, delivered_events bigint, new_members bigint, new_events bigint"


def refresh_store(spark: SparkSession, root: str) -> RunStore:
    return RunStore(spark, root, {
        "staging": StoredTable(STAGING_SCHEMA),
        "rejects": StoredTable(REJECT_SCHEMA),
        "link": StoredTable(vault.LINK_SCHEMA, vault.LINK_KEY),
        "satellite": StoredTable(vault.SATELLITE_SCHEMA, vault.LINK_KEY),
        "report": StoredTable(REPORT_SCHEMA, "hk_group_id"),
        "delivered": StoredTable(DELIVERED_SCHEMA),
    })


def _load_vault(store: RunStore, run: str, staging: DataFrame, t, load_dt) -> tuple[DataFrame, DataFrame]:
    """Write the run's new link rows, then its new satellite rows; returns both as stored."""
    link, satellite = store.read("link"), store.read("satellite")
    store.write(run, "link", vault.link_delta(staging, t.h_users, t.h_groups, link, load_dt))
    new_link = store.spark.read.schema(vault.LINK_SCHEMA).parquet(f"{store.root}/link/run={run}")
    store.write(run, "satellite", vault.satellite_delta(
        staging, t.h_users, t.h_groups, link.unionByName(new_link), satellite, load_dt))
    return new_link, store.spark.read.schema(vault.SATELLITE_SCHEMA).parquet(f"{store.root}/satellite/run={run}")


def first_load(store: RunStore, staging: DataFrame, t, load_dt) -> None:
    """Load link, satellite and the report of all groups from an empty store; ``t`` holds hubs and message links."""
    run = load_id(load_dt)
    link, _ = _load_vault(store, run, staging, t, load_dt)
    groups = t.h_groups.select("hk_group_id").distinct()
    report = rep.conversion_table(groups, rep.group_members(link), rep.group_authors(t.l_groups_dialogs, t.l_user_message))
    store.write(run, "report", report.select(*REPORT_COLUMNS))
    store.record(run, ["link", "satellite", "report"])


def check_arrivals(manifest: DataFrame, listing: DataFrame) -> int:
    """Warn of missing, empty and size-mismatched files; returns how many there are."""
    sizes = land.reconcile_sizes(manifest, listing).select("file_key", F.col("status").alias("size_status"))
    odd = land.audit_files(manifest, listing).join(sizes, "file_key").where("status <> 'ok' or size_status = 'mismatch'")
    counts = odd.groupBy("status", "size_status").agg(F.count("*").alias("files"), F.min("file_key").alias("first")).collect()
    for r in counts:  # at most one row per pair of states
        log.warning("%d files are %s with size %s, the first is %s", r.files, r.status, r.size_status, r.first)
    return sum(r.files for r in counts)


def take_delivery(store: RunStore, manifest: DataFrame, landing_root: str, t, load_dt, load_src: str = "s3",
                  reject_max: int = REJECT_MAX) -> DataFrame:
    """Check, stage and load the landed files; returns what each touched group gained and its restated conversion.

    Raises ``RejectLimitExceeded`` before any table changes when a single file has ``reject_max``
    refused lines.  A delivery that is recorded already is not loaded again.
    """
    spark, run = store.spark, load_id(load_dt)
    if run not in {r.run for r in store.recorded()}:
        ensure_checkpoint_dir(spark)
        check_arrivals(manifest, land.list_files(manifest, landing_root))
        parsed = csvp.parse_log_lines(land.decoded_lines(land.raw_lines(spark, landing_root))).checkpoint()
        per_file = parsed.groupBy("file_key").agg(
            F.count_if(F.col("rejected_reason").isNotNull()).alias("refused"), F.count_if(F.col("rejected_reason").isNull()).alias("accepted"))
        worst, accepted = per_file.agg(F.coalesce(F.max("refused"), F.lit(0)), F.coalesce(F.sum("accepted"), F.lit(0))).first()
        check_reject_limit(worst, reject_max)
        store.write(run, "rejects", csvp.rejected_rows(parsed, run))
        rows = with_lineage(csvp.accepted_rows(parsed).select(*LOG_COLUMNS), load_dt, load_src).select(*STAGING_COLUMNS)
        written = store.write(run, "staging", rows)
        if written != accepted:
            raise RuntimeError(f"{accepted} lines accepted, {written} written")
        staging = spark.read.schema(STAGING_SCHEMA).parquet(f"{store.root}/staging/run={run}")
        link = store.read("link")
        new_link, new_history = _load_vault(store, run, staging, t, load_dt)
        _restate(store, run, staging, link, new_link, new_history, t)
        store.record(run, ["staging", "rejects", "link", "satellite", "report", "report_taken_back", "delivered"])
    delivered = spark.read.schema(DELIVERED_SCHEMA).parquet(f"{store.root}/delivered/run={run}")
    restated = spark.read.schema(REPORT_SCHEMA).parquet(f"{store.root}/report/run={run}")
    return delivered.join(restated, "hk_group_id")


def _restate(store: RunStore, run: str, staging: DataFrame, link: DataFrame, new_link: DataFrame, new_history: DataFrame, t) -> None:
    """Write the report rows of the groups in ``staging`` anew, and take the old ones back."""
    key = "hk_group_id"
    events = staging.groupBy("group_id").agg(F.count("*").alias("n")).join(vault.group_hub(t.h_groups), "group_id")
    joined = new_link.groupBy(key).agg(F.count("*").alias("new_members"))
    per_link = new_history.groupBy(vault.LINK_KEY).agg(F.count("*").alias("n"))
    pairs = link.unionByName(new_link).select(vault.LINK_KEY, key)
    appended = pairs.join(per_link, vault.LINK_KEY).groupBy(key).agg(F.sum("n").alias("new_events"))
    delivered = (
        events.groupBy(key).agg(F.sum("n").alias("delivered_events"))
        .join(joined, key, "left").join(appended, key, "left").fillna(0, ["new_members", "new_events"])
    )
    store.write(run, "delivered", delivered.select(key, "delivered_events", "new_members", "new_events"))
    touched = store.spark.read.schema(DELIVERED_SCHEMA).parquet(f"{store.root}/delivered/run={run}")
    before = store.read("report").select(key, F.col("cnt_added_users").alias("_before"))
    members = touched.join(before, key, "left").select(
        key, (F.coalesce("_before", F.lit(0)) + F.col("new_members")).alias("cnt_added_users"))
    dialogs = t.l_groups_dialogs.join(touched.select(key), key, "left_semi")
    report = rep.conversion_table(touched.select(key), members, rep.group_authors(dialogs, t.l_user_message))
    store.take_back(run, "report", touched.select(key))
    store.write(run, "report", report.select(*REPORT_COLUMNS))

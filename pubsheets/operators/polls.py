"""The poll log: what repeated refresh runs saw on each source's listing page.

``link_polls`` rows are (poll_id, source, observed_at, href, error). A poll
failed when ``error`` is set or ``href`` is NULL. Re-delivered copies share a
poll_id and all values; ties on time are broken by poll_id.

Identity of a published file is its name (the href after its last '/'): a
change is a poll whose name differs from the previous successful poll of the
same source, so A, A, B, A gives the changes A, B, A (a rollback is a change).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubsheets.functions.text import link_version
from pubsheets.operators.sequences import DEFAULT_BUCKET, fill_forward, max_before
from pubsheets.sources.tables import with_table_order



def failed():
    """A poll failed when it reports an error or found no link."""
    return F.col("error").isNotNull() | F.col("href").isNull()


def distinct_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id (copies are equal, so any copy represents it)."""
    return polls.dropDuplicates(["poll_id"])


def successful_polls(polls: DataFrame) -> DataFrame:
    ok = distinct_polls(polls).filter(~failed())
    return ok.withColumn("version", link_version("href"))


def link_versions(polls: DataFrame) -> DataFrame:
    """poll_id, source, href, version for every distinct poll with a link."""
    d = distinct_polls(polls.filter(F.col("href").isNotNull()))
    return d.select("poll_id", "source", "href", link_version("href").alias("version"))


def change_history(polls: DataFrame, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Polls at which a source's file name changed (first sighting included)."""
    ok = successful_polls(polls).select("source", "poll_id", "observed_at", "version")
    return changes_in_order(ok, "source", "observed_at", "poll_id", bucket_unit)


def changes_in_order(
    ok: DataFrame, key: str, ts: str, tie: str, bucket_unit: str = DEFAULT_BUCKET
) -> DataFrame:
    """Rows whose ``version`` differs from the previous row's ('' before the first)."""
    with_prev = fill_forward(
        ok, key, ts, tie, F.col("version"), "previous", include_current=False,
        bucket_unit=bucket_unit,
    )
    with_prev = with_prev.withColumn("previous", F.coalesce("previous", F.lit("")))
    return with_prev.filter(F.col("version") != F.col("previous"))


def version_runs(polls: DataFrame, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of successful polls showing one version, per source."""
    ok = successful_polls(polls).select("source", "poll_id", "observed_at", "version")
    prev = fill_forward(
        ok, "source", "observed_at", "poll_id", F.col("version"), "previous", False, bucket_unit
    )
    is_change = F.col("version") != F.coalesce("previous", F.lit(""))
    start = F.when(is_change, F.struct(F.col("observed_at").alias("t"), F.col("poll_id").alias("id")))
    runs = fill_forward(prev, "source", "observed_at", "poll_id", start, "run", True, bucket_unit)
    runs = runs.filter(F.col("run").isNotNull())
    return runs.groupBy("source", F.col("run.id").alias("first_poll_id")).agg(
        F.max_by("version", F.struct("observed_at", "poll_id")).alias("version"),
        F.min("observed_at").alias("first_seen"),
        F.max("observed_at").alias("last_seen"),
        F.count(F.lit(1)).alias("n_polls"),
    ).select("source", "version", "first_poll_id", "first_seen", "last_seen", "n_polls")


def rollbacks(polls: DataFrame, bucket_unit: str = DEFAULT_BUCKET) -> DataFrame:
    """Changes back to a name the source had shown in an earlier run."""
    ch = change_history(polls, bucket_unit)
    first = ch.groupBy("source", "version").agg(
        F.min_by("poll_id", F.struct("observed_at", "poll_id")).alias("first_id"),
        F.min("observed_at").alias("earlier_seen"),
    )
    j = ch.join(first, ["source", "version"], "inner")
    return j.filter(F.col("poll_id") != F.col("first_id")).select(
        "source", "poll_id", "observed_at", "version", "previous", "earlier_seen"
    )


def poll_failures(polls: DataFrame) -> DataFrame:
    """Failed polls per source and failure kind with the last failure time."""
    f = distinct_polls(polls).filter(failed())
    kind = F.coalesce(F.col("error"), F.lit("no_href"))
    return f.groupBy("source", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.max("observed_at").alias("last_at")
    )


def stale_sources(sources: DataFrame, polls: DataFrame, days: int = 7) -> DataFrame:
    """Catalogue sources without a successful poll in the last ``days`` of the log."""
    end = polls.agg(F.max("observed_at")).scalar()
    ok = polls.filter(~failed()).groupBy("source").agg(F.max("observed_at").alias("last_ok"))
    j = sources.select("source").join(ok, "source", "left")
    cutoff = end - F.expr(f"INTERVAL {int(days)} DAYS")
    stale = F.col("last_ok").isNull() | (F.col("last_ok") < cutoff)
    return j.select("source", "last_ok", stale.alias("stale"))


def monthly_changes(polls: DataFrame) -> DataFrame:
    ch = change_history(polls)
    month = F.trunc(F.to_date("observed_at"), "month")
    return ch.groupBy("source", month.alias("month")).agg(F.count(F.lit(1)).alias("changes"))


def dedupe_polls(polls: DataFrame) -> DataFrame:
    """One row per poll_id with the number of delivered copies."""
    return polls.groupBy("poll_id").agg(
        F.any_value("source").alias("source"),
        F.any_value("observed_at").alias("observed_at"),
        F.any_value("href").alias("href"),
        F.any_value("error").alias("error"),
        F.count(F.lit(1)).alias("copies"),
    )


def first_copies_in_table_order(polls_scan: DataFrame) -> DataFrame:
    """Each poll at the table position of its first delivered copy.

    ``polls_scan`` must be a direct file scan (table order comes from the
    Parquet file name and row position).
    """
    t = with_table_order(polls_scan)
    pos = F.struct(F.col("_file"), F.col("_pos"))
    return t.groupBy("poll_id").agg(
        F.min(pos).alias("tpos"),
        F.any_value("source").alias("source"),
        F.any_value("observed_at").alias("observed_at"),
        F.any_value("href").alias("href"),
        F.any_value("error").alias("error"),
    )


def late_polls(polls_scan: DataFrame, block_rows: int = 1 << 16) -> DataFrame:
    """Successful polls logged after a later poll of the same source."""
    first = first_copies_in_table_order(polls_scan).filter(~failed())
    first = first.withColumn("_file", F.col("tpos._file")).withColumn("_pos", F.col("tpos._pos"))
    key = F.struct(F.col("observed_at").alias("t"), F.col("poll_id").alias("id"))
    m = max_before(
        first,
        "source",
        ["_file", "_pos"],
        [F.col("_file"), F.floor(F.col("_pos") / block_rows)],
        key,
        "seen_max",
    )
    late = m.filter(F.col("seen_max").isNotNull() & (F.col("seen_max") > key))
    behind = F.expr("timestampdiff(SECOND, observed_at, seen_max.t)")
    return late.select("poll_id", "source", "observed_at", behind.alias("behind_seconds"))


def replay_refresh_runs(polls: DataFrame) -> DataFrame:
    """Daily refresh runs replayed over the poll log with state carried over.

    Each day, a polled source's last poll decides: failed keeps state; a name
    equal to the state is unchanged; another name is updated. The per-day
    table has one row per (source, day), so the window over it is bounded by
    the days in the log, not by the number of polls.
    """
    d = distinct_polls(polls).withColumn("run_date", F.to_date("observed_at"))
    last = d.groupBy("source", "run_date").agg(
        F.max_by(
            F.struct("href", "error"), F.struct("observed_at", "poll_id")
        ).alias("p")
    )
    failed = F.col("p.error").isNotNull() | F.col("p.href").isNull()
    last = last.withColumn("version", F.when(~failed, link_version(F.col("p.href"))))
    w = Window.partitionBy("source").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn(
        "previous", F.coalesce(F.last("version", ignorenulls=True).over(w), F.lit(""))
    )
    status = (
        F.when(F.col("version").isNull(), "failed")
        .when(F.col("version") == F.col("previous"), "unchanged")
        .otherwise("updated")
    )
    return last.select("run_date", "source", status.alias("status"), "version", "previous")


def final_replay_state(runs: DataFrame) -> DataFrame:
    """State after the last replayed run: each source's last updated name."""
    upd = runs.filter(F.col("status") == "updated")
    return upd.groupBy("source").agg(
        F.max_by("version", "run_date").alias("version"),
        F.max("run_date").alias("since"),
    )


def daily_poll_summary(polls: DataFrame) -> DataFrame:
    d = distinct_polls(polls).withColumn("day", F.to_date("observed_at"))
    base = d.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count(F.when(failed(), 1)).alias("n_failed"),
        F.countDistinct("source").alias("n_sources"),
    )
    ch = change_history(polls).groupBy(F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_changes")
    )
    j = base.join(ch, "day", "left")
    return j.select(
        "day", "n_polls", "n_failed", "n_sources",
        F.coalesce("n_changes", F.lit(0)).cast("bigint").alias("n_changes"),
    )


def orphan_polls(sources: DataFrame, polls: DataFrame) -> DataFrame:
    """Polls for sources missing from the catalogue, per source."""
    orphans = polls.join(sources.select("source"), "source", "left_anti")
    return orphans.groupBy("source").agg(
        F.countDistinct("poll_id").alias("n_polls"),
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
    )

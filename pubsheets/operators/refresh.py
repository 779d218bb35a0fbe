"""One refresh run over the source catalogue, as joins keyed by source.

For each catalogue source: take its latest captured page, find the first
workbook link, derive the version (file name), compare with the stored state
(trimmed, '' when absent), confirm that a workbook published under that name
has landed, and decide the status:

* ``no_link``     no page, page not 200, no body or no workbook link;
* ``unchanged``   the name equals the stored one;
* ``updated``     the name differs and a landed file carries it;
* ``not_arrived`` the name differs and nothing has landed yet.

State advances only for updated sources, so a failed source is retried next
run and a second run over the new state updates nothing.

Every input except the page captures is one row per source or per landed
file; the page captures are reduced to one row per source by a partially
aggregated ``max_by`` before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pubsheets.functions.text import last_segment, link_version, stored_version
from pubsheets.operators.pages import all_links, first_links, latest_captures
from pubsheets.operators.polls import failed, successful_polls
from pubsheets.sources.tables import local_table
from pubsheets.specs import PRESETS

NO_NEW_FILE = "Yeni dosya bulunamadı."
UPDATED_PREFIX = "İndirilenler: "


def landed_files(landed: DataFrame) -> DataFrame:
    """Landed workbook metadata without the file bytes."""
    return landed.select("path", "source", "version", "landed_at", "length")


def latest_landed(landed: DataFrame) -> DataFrame:
    """Per (source, version): the landed path with the latest landed_at, then greatest path."""
    return landed_files(landed).groupBy("source", "version").agg(
        F.max_by("path", F.struct("landed_at", "path")).alias("landed_path")
    )


def observed_links(sources: DataFrame, pages: DataFrame) -> DataFrame:
    """Catalogue sources with their latest capture's link (NULLs when none)."""
    lat = latest_captures(first_links(pages)).select(
        "source",
        F.col("seq").alias("page_seq"),
        F.col("url").alias("page_url_seen"),
        "ok",
        "href",
        "version",
    )
    cat = sources.select("source", "ordinal")
    return cat.join(lat, "source", "left")


def with_state(obs: DataFrame, state: DataFrame) -> DataFrame:
    st = state.select(
        "source",
        stored_version("version").alias("previous"),
        F.col("path").alias("state_path"),
    )
    j = obs.join(st, "source", "left")
    return j.withColumn("previous", F.coalesce("previous", F.lit("")))


def detect_changes(sources: DataFrame, pages: DataFrame, state: DataFrame) -> DataFrame:
    """Sources whose latest capture has a link: stored vs observed name."""
    j = with_state(observed_links(sources, pages), state).filter(F.col("ok"))
    return j.select(
        "source", "version", "previous", (F.col("version") != F.col("previous")).alias("changed")
    )


def confirm_arrivals(
    sources: DataFrame, pages: DataFrame, state: DataFrame, landed: DataFrame
) -> DataFrame:
    ch = detect_changes(sources, pages, state).filter(F.col("changed"))
    j = ch.join(latest_landed(landed), ["source", "version"], "left")
    return j.select(
        "source",
        "version",
        F.col("landed_path").isNotNull().alias("arrived"),
        F.col("landed_path").alias("path"),
    )


def resolve_url(href, page_url):
    """Absolute URL of a link as a browser resolves it against the page URL."""
    href = F.col(href) if isinstance(href, str) else href
    page_url = F.col(page_url) if isinstance(page_url, str) else page_url
    origin = F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    # What the page's path has up to its last slash; an empty path counts as "/".
    folder = F.regexp_extract(page_url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/(?:[^?#]*/)?)", 1)
    base = F.concat(origin, F.when(folder == "", "/").otherwise(folder))
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(F.regexp_extract(page_url, r"^([A-Za-z][A-Za-z0-9+.-]*:)", 1), href))
        .when(href.startswith("/"), F.concat(origin, href))
        .otherwise(F.concat(base, href))
    )


def pending_downloads(
    sources: DataFrame, pages: DataFrame, state: DataFrame, landed: DataFrame
) -> DataFrame:
    """Changed links with nothing landed yet, as absolute URLs to fetch."""
    obs = with_state(observed_links(sources, pages), state).filter(F.col("ok"))
    obs = obs.filter(F.col("version") != F.col("previous"))
    j = obs.join(latest_landed(landed), ["source", "version"], "left_anti")
    return j.select("source", "version", resolve_url("href", "page_url_seen").alias("url"))


def refresh_sources(
    sources: DataFrame, pages: DataFrame, state: DataFrame, landed: DataFrame
) -> DataFrame:
    """The refresh status table: one row per catalogue source."""
    j = with_state(observed_links(sources, pages), state)
    j = j.join(latest_landed(landed), ["source", "version"], "left")
    ok = F.coalesce(F.col("ok"), F.lit(False))
    status = (
        F.when(~ok, "no_link")
        .when(F.col("version") == F.col("previous"), "unchanged")
        .when(F.col("landed_path").isNotNull(), "updated")
        .otherwise("not_arrived")
    )
    j = j.withColumn("status", status)
    upd = F.col("status") == "updated"
    return j.select(
        "source",
        F.col("ordinal").cast("bigint").alias("ordinal"),
        F.when(ok, F.col("version")).alias("version"),
        "previous",
        "status",
        F.when(upd, F.col("landed_path")).otherwise(F.col("state_path")).alias("path"),
        F.col("status").isin("updated", "unchanged").alias("success"),
        upd.alias("updated"),
    )


def advance_state(state: DataFrame, refresh: DataFrame, written_at=None) -> DataFrame:
    """Next state generation: updated sources take the new name and path.

    Other stored rows are kept unchanged (their text untrimmed). Applying it
    twice with the same refresh rows gives the same table.
    """
    upd = refresh.filter(F.col("status") == "updated").select(
        "source", F.col("version").alias("new_version"), F.col("path").alias("new_path")
    )
    old = state.select("source", "version", "path", "written_at")
    j = old.join(upd, "source", "full_outer")
    adv = F.col("new_version").isNotNull()
    ts = F.lit(written_at).cast("timestamp_ntz") if written_at is not None else F.localtimestamp()
    return j.select(
        "source",
        F.when(adv, F.col("new_version")).otherwise(F.col("version")).alias("version"),
        F.when(adv, F.col("new_path")).otherwise(F.col("path")).alias("path"),
        adv.alias("advanced"),
        F.when(adv, ts).otherwise(F.col("written_at")).alias("written_at"),
    )


def summarize_refresh(refresh: DataFrame) -> DataFrame:
    """One row: anything updated, which sources (by ordinal), all successful."""
    names = F.expr(
        "listagg(CASE WHEN updated THEN source END, ', ') WITHIN GROUP (ORDER BY ordinal)"
    )
    g = refresh.agg(
        F.coalesce(F.bool_or("updated"), F.lit(False)).alias("updated"),
        names.alias("names"),
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("all_successful"),
        F.count(F.when(F.col("updated"), 1)).alias("n_updated"),
        F.count(F.when(~F.col("success"), 1)).alias("n_failed"),
    )
    summary = F.when(
        F.col("updated"), F.concat(F.lit(UPDATED_PREFIX), F.col("names"))
    ).otherwise(F.lit(NO_NEW_FILE))
    return g.select("updated", summary.alias("summary"), "all_successful", "n_updated", "n_failed")


def current_snapshots(state: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed files that some state row points to."""
    paths = state.filter(F.col("path").isNotNull()).select("path").distinct()
    files = landed_files(landed)
    cur = files.join(paths, "path", "left_semi")
    return cur.select("source", "path", "version", "landed_at", "length")


def catalogue_check(sources: DataFrame, specs=PRESETS) -> DataFrame:
    """Catalogue problems: no page URL, unknown workbook name, shared page URL."""
    books = sorted({s.workbook for s in specs})
    shared = (
        sources.filter(F.col("page_url").isNotNull())
        .groupBy("page_url")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("page_url", F.lit(True).alias("shared"))
    )
    j = sources.join(shared, "page_url", "left")
    problems = F.array(
        F.when(F.col("page_url").isNull(), F.lit("no_page_url")),
        F.when(~F.col("snapshot_name").isin(books), F.lit("unknown_workbook")),
        F.when(F.col("shared"), F.lit("shared_page_url")),
    )
    ex = j.select("source", F.explode(problems).alias("problem"))
    return ex.filter(F.col("problem").isNotNull())


def dangling_state(state: DataFrame, landed: DataFrame) -> DataFrame:
    """State rows whose path names no landed file, or one with another version."""
    st = state.filter(F.col("path").isNotNull()).select(
        "source", "path", stored_version("version").alias("stored")
    )
    files = landed_files(landed).select("path", F.col("version").alias("landed"))
    j = st.join(files, "path", "left")
    problem = F.when(F.col("landed").isNull(), "missing_file").when(
        F.col("landed") != F.col("stored"), "version_mismatch"
    )
    return j.select("source", "path", problem.alias("problem"), "stored", "landed").filter(
        F.col("problem").isNotNull()
    )


def resolve_inputs(state: DataFrame, landed: DataFrame, specs=PRESETS) -> DataFrame:
    """Each preset matched to the current snapshot files it reads; none = skipped."""
    spark = state.sparkSession
    cur = current_snapshots(state, landed).select("path", "length")
    p = local_table(spark, [(s.name, s.workbook) for s in specs], "dataset string, workbook string")
    matched = cur.join(F.broadcast(p), last_segment(cur["path"]) == p["workbook"], "inner").select(
        "dataset", "path", "length", F.lit(False).alias("skipped")
    )
    unmatched = p.join(matched.select("dataset").distinct(), "dataset", "left_anti").select(
        "dataset",
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("bigint").alias("length"),
        F.lit(True).alias("skipped"),
    )
    return matched.unionByName(unmatched)


def backfill_plan(sources: DataFrame, polls: DataFrame, pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Every (source, version) that was linked but never landed: when it was seen, and its absolute URLs.

    A relative link needs the URL of its page; without one it adds a sighting but no URL.
    """
    on_pages = all_links(pages, also=("observed_at", "url")).select("source", "version", "observed_at", "href", F.col("url").alias("page"))
    polled = polls.filter(~failed()).select("source", link_version("href").alias("version"), "observed_at", "href")
    polled = polled.join(sources.select("source", F.col("page_url").alias("page")), "source", "left")
    seen = on_pages.unionByName(polled).join(landed.select("source", "version"), ["source", "version"], "left_anti")
    url = resolve_url("href", F.when(F.col("page").contains("://"), F.col("page")))
    return seen.withColumn("url", url).groupBy("source", "version").agg(
        F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"), F.sort_array(F.collect_set("url")).alias("urls"))


def arrival_lag(polls: DataFrame, landed: DataFrame) -> DataFrame:
    """Seconds from each version's first successful sighting to its first landing."""
    seen = polls.filter(~failed()).groupBy(
        "source", link_version("href").alias("version")
    ).agg(F.min("observed_at").alias("first_seen"))
    arr = landed_files(landed).groupBy("source", "version").agg(
        F.min("landed_at").alias("first_landed")
    )
    j = seen.join(arr, ["source", "version"], "inner")
    lag = F.expr("timestampdiff(SECOND, first_seen, first_landed)")
    return j.select("source", "version", "first_seen", "first_landed", lag.alias("lag_seconds"))


def poll_page_disagreement(polls: DataFrame, pages: DataFrame) -> DataFrame:
    """Days on which a source's last poll and last page capture name different files."""
    p = successful_polls(polls).groupBy("source", F.to_date("observed_at").alias("day")).agg(
        F.max_by("version", F.struct("observed_at", "poll_id")).alias("poll_version")
    )
    c = first_links(pages).filter(F.col("ok"))
    c = c.groupBy("source", F.to_date("observed_at").alias("day")).agg(
        F.max_by("version", F.struct("observed_at", "seq")).alias("page_version")
    )
    j = p.join(c, ["source", "day"], "inner")
    return j.filter(F.col("poll_version") != F.col("page_version")).select(
        "source", "day", "poll_version", "page_version"
    )


def refresh_history(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Daily refresh runs replayed over captured pages, with state carried from run to run.

    A run uses a source's last capture of the day. A version that has landed before
    the day ends is the state after the run, whether it was new or not; any other
    outcome keeps the state. So the state before a run is the last such version, and
    the path is that of the last run that updated. The windows hold one row per
    source and day.
    """
    seen = first_links(pages).withColumn("run_date", F.to_date("observed_at"))
    last = seen.groupBy("source", "run_date").agg(
        F.max_by(F.struct("ok", "version"), F.struct("observed_at", "seq")).alias("p")
    ).select("source", "run_date", F.col("p.ok").alias("ok"), F.when(F.col("p.ok"), F.col("p.version")).alias("version"))
    files = landed.select("source", "version", "landed_at", F.col("path").alias("landed_path"))
    arrived = last.join(files, ["source", "version"]).filter(F.to_date("landed_at") <= F.col("run_date"))
    arrived = arrived.groupBy("source", "run_date").agg(
        F.max_by("landed_path", F.struct("landed_at", "landed_path")).alias("landed_path"))
    runs = last.join(arrived, ["source", "run_date"], "left")
    days = Window.partitionBy("source").orderBy("run_date")
    state = F.when(F.col("landed_path").isNotNull(), F.col("version"))
    before = F.last(state, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("previous", F.coalesce(before, F.lit("")))
    status = (
        F.when(~F.col("ok"), "no_link")
        .when(F.col("version") == F.col("previous"), "unchanged")
        .when(F.col("landed_path").isNotNull(), "updated")
        .otherwise("not_arrived")
    )
    runs = runs.withColumn("status", status)
    updated = F.when(F.col("status") == "updated", F.col("landed_path"))
    path = F.last(updated, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, 0))
    return runs.select("run_date", "source", "status", "version", "previous", path.alias("path"),
                       F.col("status").isin("updated", "unchanged").alias("success"))

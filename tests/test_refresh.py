"""Refresh runs: the status rules, state advance and a second run that changes nothing."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pubsheets.operators import refresh as R
from pubsheets.operators.pages import first_links
from pubsheets.plans import jobs

T0 = dt.datetime(2024, 5, 1)

# (stored version, links on the page in order, landed version or None, expected status, version after)
CASES = [
    (None, ['/f/a.xlsx'], "a.xlsx", "updated", "a.xlsx"),
    ("a.xlsx\n", ['/f/a.xlsx'], None, "unchanged", "a.xlsx\n"),
    ("a.xlsx", ['/other/a.xlsx'], None, "unchanged", "a.xlsx"),
    ("a.xlsx", ['/f/x.pdf', '/f/b.xlsx', '/f/c.xlsx'], "b.xlsx", "updated", "b.xlsx"),
    ("b.xlsx", ['/f/a.xlsx'], "a.xlsx", "updated", "a.xlsx"),
    ("a.xlsx", ['/f/a.xlsx?v=2'], "a.xlsx?v=2", "updated", "a.xlsx?v=2"),
    ("a.xlsx", ['/f/b.xlsx'], None, "not_arrived", "a.xlsx"),
    ("a.xlsx", ['/f/b.XLSX', '/f/b.xls'], None, "no_link", "a.xlsx"),
    ("a.xlsx", [], None, "no_link", "a.xlsx"),
]


def inputs(spark):
    sources, pages, state, landed = [], [], [], []
    for i, (stored, links, arrived, _, _) in enumerate(CASES):
        src = f"S{i}"
        sources.append((src, i, f"https://example.com/m/{i}", "ruhsatli_ilaclar_listesi.xlsx"))
        body = "".join(f'<a href="{h}">l</a>' for h in links)
        # Made-up captures: an older page, then the latest one that counts.
        pages.append((2 * i, src, T0, f"https://example.com/m/{i}", 200, '<a href="/f/old.xlsx">o</a>'))
        pages.append((2 * i + 1, src, T0 + dt.timedelta(days=1), f"https://example.com/m/{i}", 200, body))
        if stored is not None:
            state.append((src, stored, f"/land/{src}/old/x.xlsx", T0))
        if arrived is not None:
            landed.append((f"/land/{src}/new/x.xlsx", src, arrived, T0 + dt.timedelta(days=1), 3, b"abc"))
    return (
        spark.createDataFrame(sources, "source string, ordinal long, page_url string, snapshot_name string"),
        spark.createDataFrame(pages, "seq long, source string, observed_at timestamp_ntz, url string, status int, html string"),
        spark.createDataFrame(state, "source string, version string, path string, written_at timestamp_ntz"),
        spark.createDataFrame(landed, "path string, source string, version string, landed_at timestamp_ntz, length long, content binary"),
    )


def test_statuses_and_paths(spark):
    s, p, st, ld = inputs(spark)
    got = {r["source"]: r for r in R.refresh_sources(s, p, st, ld).collect()}
    for i, (_, _, arrived, status, _) in enumerate(CASES):
        r = got[f"S{i}"]
        assert r["status"] == status, (i, r)
        assert r["success"] == (status in ("updated", "unchanged"))
        if status == "updated":
            assert r["path"] == f"/land/S{i}/new/x.xlsx"
    summary = R.summarize_refresh(R.refresh_sources(s, p, st, ld)).collect()[0]
    assert summary["updated"] and not summary["all_successful"]
    assert summary["summary"] == "İndirilenler: S0, S3, S4, S5"
    assert (summary["n_updated"], summary["n_failed"]) == (4, 3)


def test_pending_downloads_are_absolute(spark):
    s, p, st, ld = inputs(spark)
    got = {r["source"]: r["url"] for r in R.pending_downloads(s, p, st, ld).collect()}
    assert got == {"S6": "https://example.com/f/b.xlsx"}


def test_refresh_job_advances_state_once(spark, tmp_dir):
    s, p, st, ld = inputs(spark)
    root = tmp_dir
    first = jobs.run_refresh(spark, s, p, ld, f"{root}/state", f"{root}/run1", initial_state=st)
    assert first.filter("status = 'updated'").count() == 4
    state = {r["source"]: r["version"] for r in spark.read.parquet(f"{root}/state/gen-00000001").collect()}
    for i, (_, _, _, _, after) in enumerate(CASES):
        assert state.get(f"S{i}") == after, i
    second = jobs.run_refresh(spark, s, p, ld, f"{root}/state", f"{root}/run2")
    assert second.filter("status = 'updated'").count() == 0
    assert sorted(os.listdir(f"{root}/state")) == ["gen-00000001", "gen-00000002"]
    summary = spark.read.parquet(f"{root}/run2/summary").collect()[0]
    assert summary["summary"] == "Yeni dosya bulunamadı."


def test_advance_state_is_idempotent(spark):
    s, p, st, ld = inputs(spark)
    r = R.refresh_sources(s, p, st, ld)
    once = R.advance_state(st, r, written_at="2024-06-01 00:00:00")
    twice = R.advance_state(once.drop("advanced"), r, written_at="2024-06-01 00:00:00")
    cols = ["source", "version", "path"]
    assert sorted(map(tuple, once.select(*cols).collect())) == sorted(
        map(tuple, twice.select(*cols).collect()))
    kept = once.filter(~F.col("advanced")).filter("source = 'S1'").collect()[0]
    assert kept["version"] == "a.xlsx\n"


def test_resolve_url_forms(spark):
    page = "https://example.com/lists/drugs/index.html?tab=2#top"
    cases = [
        ("http://other.org/a.xlsx", "http://other.org/a.xlsx"),
        ("//cdn.example.net/f/a.xlsx", "https://cdn.example.net/f/a.xlsx"),
        ("/files/a.xlsx?v=1", "https://example.com/files/a.xlsx?v=1"),
        ("a%20b.xlsx", "https://example.com/lists/drugs/a%20b.xlsx"),
        ("../up.xlsx", "https://example.com/lists/drugs/../up.xlsx"),
    ]
    df = spark.createDataFrame([(h, page) for h, _ in cases], "href string, page string")
    got = [r[0] for r in df.select(R.resolve_url("href", "page")).collect()]
    assert got == [u for _, u in cases]


def test_relative_link_on_a_page_without_a_path(spark):
    df = spark.createDataFrame([("a.xlsx", "https://example.com"), ("a.xlsx", "https://example.com?x=/y/"),
                                ("a.xlsx", "https://example.com/d/p")], "href string, page string")
    got = [r[0] for r in df.select(R.resolve_url("href", "page")).collect()]
    assert got == ["https://example.com/a.xlsx", "https://example.com/a.xlsx", "https://example.com/d/a.xlsx"]


def test_refresh_history_equals_a_replay_run_by_run(spark, sf001):
    """A loop over days that keeps state in a dictionary gives the same rows."""
    pages = spark.read.parquet(f"{sf001}/listing_pages.parquet")
    landed = spark.read.parquet(f"{sf001}/landed_workbooks.parquet").select("source", "version", "landed_at", "path")
    files, last = {}, {}
    for s, v, at, path in landed.collect():
        files.setdefault((s, v), []).append((at, path))
    for r in first_links(pages).collect():
        key = r["observed_at"].date(), r["source"]
        last[key] = max(last.get(key, (dt.datetime.min, 0, None)), (r["observed_at"], r["seq"], r["version"] if r["ok"] else None))
    state, want = {}, set()
    for (day, s), (_, _, version) in sorted(last.items()):
        previous, path = state.get(s, ("", None))
        there = [f for f in files.get((s, version), []) if f[0] < dt.datetime.combine(day + dt.timedelta(1), dt.time())]
        if version is None:
            status = "no_link"
        elif version == previous:
            status = "unchanged"
        elif there:
            status, path = "updated", max(there)[1]
            state[s] = version, path
        else:
            status = "not_arrived"
        want.add((day, s, status, version, previous, path, status in ("updated", "unchanged")))
    got = [tuple(r) for r in R.refresh_history(pages, landed).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {w[2] for w in want} == {"no_link", "unchanged", "updated", "not_arrived"}

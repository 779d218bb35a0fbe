"""Queries over made-up page captures, polls and landed workbooks, against plain Python over the same rows."""

import datetime as dt
import random

from helpers import assert_same, spark_rows
from pubsheets import queries
from pubsheets.plans import jobs
from pubsheets.streaming import feeds
from test_history import INGREDIENTS, LANDED, day, ingredients, path, write_landed

PAGES = "seq long, source string, observed_at timestamp_ntz, url string, status int, html string"
POLLS = "poll_id long, source string, observed_at timestamp_ntz, href string, error string"


def write(spark, folder, name, rows, schema):
    # One file, so that rows have an order.
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def captures(seed, n=120):
    """(seq, source, observed_at, version or None), some late and some delivered twice."""
    r = random.Random(seed)
    rows = [(i, r.choice("sst"), day(1) + dt.timedelta(hours=5 * i - r.choice([0, 0, 0, 40])), r.choice([None, "a.xlsx", "a.xlsx", "b.xlsx"]))
            for i in range(n)]
    return [copy for row in rows for copy in [row] * r.choice([1, 1, 1, 2])]


def page(seq, source, at, version):
    link = f'<a href="/f/{version}">list</a>' if version else "<p>nothing here</p>"
    return seq, source, at, "https://example.com/", 200, link


def test_changes_from_streamed_pages(spark, tmp_dir):
    seen = captures(1)
    write(spark, tmp_dir, "listing_pages", [page(*c) for c in seen], PAGES)
    last, current, expected = {}, {}, []
    for seq, source, at, version in seen:
        if version and (source not in last or (at, seq) > last[source]):
            last[source] = at, seq
            if version != current.get(source, ""):
                expected.append((source, seq, at, version, current.get(source, "")))
            current[source] = version
    assert len(expected) > 20
    got = feeds.stream_page_changes(spark, tmp_dir)
    assert_same(spark_rows(got, ["source", "seq", "observed_at", "version", "previous"]), expected)


def test_days_on_which_polls_and_pages_disagree(spark, tmp_dir):
    pages, polls = captures(2), captures(3)
    write(spark, tmp_dir, "listing_pages", [page(*c) for c in pages], PAGES)
    write(spark, tmp_dir, "link_polls", [(i, s, at, v and f"x/{v}", None if v else "timeout") for i, s, at, v in polls], POLLS)
    last = lambda rows: {(s, at.date()): v for at, _, s, v in sorted((at, i, s, v) for i, s, at, v in rows if v)}
    polled, captured = last(polls), last(pages)
    expected = [(*k, polled[k], captured[k]) for k in polled.keys() & captured.keys() if polled[k] != captured[k]]
    assert expected
    got = queries.poll_page_disagreement(spark, tmp_dir)
    assert_same(spark_rows(got, ["source", "day", "poll_version", "page_version"]), expected)


def test_streamed_workbooks_are_decoded_like_a_table(spark, tmp_dir):
    write_landed(spark, tmp_dir, [("s", 1, ingredients(["a", 1], ["b", None])), ("s", 2, b"broken"), ("t", 1, ingredients()),
                                  ("t", 2, ingredients(["c", 2]), "ruhsatli_ilaclar_listesi.xlsx")])
    expected = spark_rows(queries.read_sheets(spark, tmp_dir))
    assert {r[3] for r in expected} == {None, "corrupt_file", "missing_sheet"}
    assert_same(spark_rows(feeds.stream_ingest_landed(spark, tmp_dir)), expected)


def test_only_updated_snapshots_are_cleaned(spark, tmp_dir):
    # s has a new version, t still has the stored one, u's new version hasn't landed.
    write(spark, tmp_dir, "list_sources", [(s, i, "https://example.com/", INGREDIENTS) for i, s in enumerate("stu")],
          "source string, ordinal long, page_url string, snapshot_name string")
    write(spark, tmp_dir, "listing_pages", [page(i, s, day(5), v) for i, (s, v) in enumerate([("s", "v2.xlsx"), ("t", "v1.xlsx"), ("u", "v2.xlsx")])], PAGES)
    write(spark, tmp_dir, "version_state", [(s, "v1.xlsx", path(s, 1), day(1)) for s in "stu"],
          "source string, version string, path string, written_at timestamp_ntz")
    books = [("s", 1, ingredients(["old", 1])), ("s", 2, ingredients(["a", 1], ["b", 2])), ("t", 1, ingredients(["c", 1])), ("u", 1, ingredients(["d", 1]))]
    write(spark, tmp_dir, "landed_workbooks", [(path(s, n), s, f"v{n}.xlsx", day(n), len(c), c) for s, n, c in books], LANDED)
    got = jobs.refresh_then_clean(spark, tmp_dir)
    assert_same(spark_rows(got, ["dataset", "path", "status", "success", "row_count"]), [("active_ingredients", path("s", 2), "ok", True, 2)])

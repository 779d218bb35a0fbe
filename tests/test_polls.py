"""Poll-log operators against sequential replays written in plain Python."""

import datetime as dt
import random

from pubsheets.operators import polls

SCHEMA = "poll_id long, source string, observed_at timestamp_ntz, href string, error string"
T0 = dt.datetime(2024, 1, 1)


def poll_frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_a_a_b_a_gives_a_b_a(spark):
    rows = [
        (1, "S", T0, "/f/A.xlsx", None),
        (2, "S", T0 + dt.timedelta(hours=1), "https://x/f/A.xlsx", None),
        (3, "S", T0 + dt.timedelta(hours=2), None, "timeout"),
        (4, "S", T0 + dt.timedelta(days=3), "/f/B.xlsx", None),
        (4, "S", T0 + dt.timedelta(days=3), "/f/B.xlsx", None),
        (5, "S", T0 + dt.timedelta(days=40), "/f/A.xlsx", None),
    ]
    ch = polls.change_history(poll_frame(spark, rows)).orderBy("observed_at").collect()
    assert [(r["version"], r["previous"]) for r in ch] == [("A.xlsx", ""), ("B.xlsx", "A.xlsx"),
                                                          ("A.xlsx", "B.xlsx")]
    rb = polls.rollbacks(poll_frame(spark, rows)).collect()
    assert [(r["poll_id"], r["earlier_seen"]) for r in rb] == [(5, T0)]
    runs = polls.version_runs(poll_frame(spark, rows)).orderBy("first_seen").collect()
    assert [(r["version"], r["n_polls"]) for r in runs] == [("A.xlsx", 2), ("B.xlsx", 1), ("A.xlsx", 1)]


def _random_polls(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for pid in range(n):
        src = rnd.choice(["hot", "hot", "hot", "b", "c"])
        t = T0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        if rnd.random() < 0.1:
            rows.append((pid, src, t, None, rnd.choice(["timeout", None])))
        else:
            rows.append((pid, src, t, f"/f/{rnd.choice('ABC')}.xlsx", None))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return rows


def _replay(rows):
    seen = {}
    for r in rows:
        seen[r[0]] = r
    out = []
    by = {}
    for r in seen.values():
        if r[4] is None and r[3] is not None:
            by.setdefault(r[1], []).append(r)
    for src, rs in by.items():
        prev = ""
        for r in sorted(rs, key=lambda x: (x[2], x[0])):
            v = r[3].rsplit("/", 1)[-1]
            if v != prev:
                out.append((src, r[0], r[2], v, prev))
            prev = v
    return sorted(out)


def test_change_history_equals_sequential_replay_at_any_bucket(spark):
    for seed in range(3):
        rows = _random_polls(seed)
        exp = _replay(rows)
        for unit in ("minute", "hour", "day", "year"):
            got = polls.change_history(poll_frame(spark, rows), bucket_unit=unit)
            got = sorted(tuple(r) for r in got.select(
                "source", "poll_id", "observed_at", "version", "previous").collect())
            assert got == exp, (seed, unit)


def test_late_polls_by_table_position(spark, tmp_dir):
    # Rows in file order: poll 3 arrives after poll 4, which has a later time.
    rows = [
        (1, "S", T0, "/f/a.xlsx", None),
        (4, "S", T0 + dt.timedelta(hours=5), "/f/a.xlsx", None),
        (3, "S", T0 + dt.timedelta(hours=2), "/f/b.xlsx", None),
        (4, "S", T0 + dt.timedelta(hours=5), "/f/a.xlsx", None),
        (5, "S", T0 + dt.timedelta(hours=6), None, "timeout"),
    ]
    path = f"{tmp_dir}/polls.parquet"
    poll_frame(spark, rows).coalesce(1).write.parquet(path)
    late = polls.late_polls(spark.read.parquet(path)).collect()
    assert [(r["poll_id"], r["behind_seconds"]) for r in late] == [(3, 3 * 3600)]


def test_replay_runs_carry_state(spark):
    rows = [
        (1, "S", T0, "/f/a.xlsx", None),
        (2, "S", T0 + dt.timedelta(hours=3), "/f/b.xlsx", None),
        (3, "S", T0 + dt.timedelta(days=1), None, "http_503"),
        (4, "S", T0 + dt.timedelta(days=2), "/f/b.xlsx", None),
        (5, "S", T0 + dt.timedelta(days=3), "/f/a.xlsx", None),
    ]
    got = polls.replay_refresh_runs(poll_frame(spark, rows)).orderBy("run_date").collect()
    assert [(r["status"], r["version"], r["previous"]) for r in got] == [
        ("updated", "b.xlsx", ""), ("failed", None, "b.xlsx"), ("unchanged", "b.xlsx", "b.xlsx"),
        ("updated", "a.xlsx", "b.xlsx")]


def test_a_source_seen_exactly_seven_days_before_the_end_is_not_stale(spark):
    day = lambda d, s=0: dt.datetime(2024, 3, d, 12, 0, s)
    log = spark.createDataFrame(
        [(1, "a", day(3), "x.xlsx", None), (2, "b", day(2, 59), "x.xlsx", None), (3, "c", day(10), "x.xlsx", None)],
        "poll_id long, source string, observed_at timestamp_ntz, href string, error string")
    sources = spark.createDataFrame([("a",), ("b",), ("c",), ("never",)], "source string")
    got = {r["source"]: r["stale"] for r in polls.stale_sources(sources, log).collect()}
    assert got == {"a": False, "b": True, "c": False, "never": True}
    none = {r["source"]: r["stale"] for r in polls.stale_sources(sources, log.limit(0)).collect()}
    assert set(none.values()) == {True}

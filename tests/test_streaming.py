"""Streaming feeds: same final output whatever the micro-batch split and restarts."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from pubsheets.operators import polls, sheets
from pubsheets.streaming import feeds

T0 = dt.datetime(2024, 1, 1)
SCHEMA = "poll_id long, source string, observed_at timestamp_ntz, href string, error string"


def write_parts(spark, rows, folder, parts):
    """Split rows, in order, into ``parts`` Parquet files named in table order."""
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + parts - 1) // parts
    for k in range(parts):
        chunk = rows[k * size:(k + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(
                f"{folder}/_tmp{k}")
            src = [f for f in os.listdir(f"{folder}/_tmp{k}") if f.endswith(".parquet")][0]
            os.rename(f"{folder}/_tmp{k}/{src}", f"{folder}/part-{k:04d}.parquet")


def expected_feed(rows):
    """Sequential replay of the keep rule in table order."""
    best, last, out = {}, {}, []
    for pid, src, t, href, err in rows:
        if err is not None or href is None:
            continue
        key = (t, pid)
        if src in best and key <= best[src]:
            continue
        best[src] = key
        v = href.rsplit("/", 1)[-1]
        if v != last.get(src, ""):
            out.append((src, pid, t, v, last.get(src, "")))
        last[src] = v
    return sorted(out)


def polls_rows(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for pid in range(n):
        src = rnd.choice(["hot", "hot", "b"])
        t = T0 + dt.timedelta(minutes=pid * 10 + rnd.choice([0, 0, 0, -120]))
        if rnd.random() < 0.1:
            rows.append((pid, src, t, None, "timeout"))
        else:
            rows.append((pid, src, t, f"/f/{rnd.choice('AB')}.xlsx", None))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return rows


def test_change_feed_survives_restarts(spark, tmp_dir):
    rows = polls_rows(1)
    src = f"{tmp_dir}/link_polls.parquet"
    write_parts(spark, rows, src, 5)
    out, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    # Several short runs, each stopping after one micro-batch of two files.
    for _ in range(4):
        stream = feeds.poll_stream(feeds.stream_table(spark, tmp_dir, "link_polls", max_files=2))
        feeds.run_change_feed(spark, stream, "poll_id", feeds.POLL_CHANGES, out, ckpt,
                              trigger_once=True)
    got = sorted(tuple(r) for r in spark.read.parquet(out + "/batch-*").select(
        "source", "poll_id", "observed_at", "version", "previous").collect())
    assert got == expected_feed(rows)


def test_change_feed_equals_batch_history_without_late_rows(spark, tmp_dir):
    rows = [r for r in polls_rows(2)]
    rows.sort(key=lambda r: (r[2], r[0]))
    write_parts(spark, rows, f"{tmp_dir}/link_polls.parquet", 3)
    stream = feeds.poll_stream(feeds.stream_table(spark, tmp_dir, "link_polls", max_files=1))
    got = feeds.run_change_feed(spark, stream, "poll_id", feeds.POLL_CHANGES,
                                f"{tmp_dir}/o", f"{tmp_dir}/c")
    batch = polls.change_history(spark.createDataFrame(rows, SCHEMA))
    cols = ["source", "poll_id", "observed_at", "version", "previous"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(
        map(tuple, batch.select(*cols).collect()))


def test_current_versions_upsert(spark, tmp_dir):
    rows = polls_rows(3)
    write_parts(spark, rows, f"{tmp_dir}/link_polls.parquet", 4)
    stream = feeds.poll_stream(feeds.stream_table(spark, tmp_dir, "link_polls", max_files=1))
    cur = feeds.run_current_versions(spark, stream, f"{tmp_dir}/t", f"{tmp_dir}/c")
    exp = expected_feed(rows)
    got = {r["source"]: (r["version"], r["changes"]) for r in cur.collect()}
    for s in {e[0] for e in exp}:
        changes = [e for e in exp if e[0] == s]
        assert got[s][1] == len(changes)
    assert set(got) == {e[0] for e in exp}


def test_stream_clean_matches_batch_cleaning(spark, sf001, tmp_dir):
    rows = spark.read.parquet(f"{sf001}/sheet_rows.parquet")
    # Scatter the rows so that headers often arrive after their body rows.
    shuffled = rows.orderBy(F.rand(5)).collect()
    folder = f"{tmp_dir}/sheet_rows.parquet"
    os.makedirs(folder)
    size = len(shuffled) // 4 + 1
    for k in range(4):
        part = spark.createDataFrame(shuffled[k * size:(k + 1) * size], rows.schema)
        part.coalesce(1).write.parquet(f"{folder}/p{k}")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)
    got = feeds.run_clean_stream(spark, stream, f"{tmp_dir}/run")
    exp = sheets.cleaned_rows(rows).select("dataset", "path", "row_index")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.collect()))

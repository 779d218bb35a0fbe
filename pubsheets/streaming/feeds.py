"""Structured Streaming versions of the change feed, ingestion and cleaning.

Every sink is a ``foreachBatch`` writer with two kinds of output: rows that a batch adds, in a
``batch-<id>`` folder, and what the next batch must know, as a new generation ``gen-<id>``. Both
are overwritten on replay and a batch only reads generations before its own, so each sink is
exactly-once across restarts from the checkpoint.

The state between batches is small: one row per source for the change feeds, one per file
for cleaning, plus rows that wait for their header. Within a batch, ordered work on a source is
split into buckets (``operators.sequences``), so no task holds all rows of a busy source.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.functions.html import first_link
from pubsheets.functions.text import link_version
from pubsheets.operators import sheets
from pubsheets.operators.landed import files_named
from pubsheets.operators.records import record
from pubsheets.operators.sequences import fill_forward, max_before
from pubsheets.operators.versions import loadable_files
from pubsheets.plans import storage
from pubsheets.session import drop_staged, scratch_path, ship_package, stage_table
from pubsheets.sources.tables import local_table, table_path
from pubsheets.sources.workbooks import SHEET_ROWS_SCHEMA, decode_workbooks, sheet_rows_of
from pubsheets.specs import PRESETS, expected_sheets

# Rows of a file that an ordered scan puts into one bucket.
SCAN_ROWS = 100_000


def kept_rows(rows: DataFrame, state: DataFrame | None, tie: str) -> DataFrame:
    """Rows that are later than everything before them in table order, with ``previous`` version.

    ``rows`` have source, tie, observed_at, version and their table position (_file, _pos);
    ``state`` has the last kept row of every source seen before. ``previous`` is '' for a source's
    first row.
    """
    moment = F.struct("observed_at", F.col(tie).alias("id"))
    seen = max_before(rows, "source", ["_file", "_pos"], [F.col("_file"), F.floor(F.col("_pos") / SCAN_ROWS)], moment, "seen")
    before = F.lit("")
    if state is not None:
        last = state.select("source", F.struct("observed_at", F.col(tie).alias("id")).alias("last"), F.col("version").alias("last_version"))
        seen = seen.join(last, "source", "left").withColumn("seen", F.greatest("seen", "last"))
        before = F.coalesce("last_version", before)
    kept = seen.filter(F.col("seen").isNull() | (moment > F.col("seen")))
    # Kept rows are in order of time too.
    kept = fill_forward(kept, "source", "observed_at", tie, F.col("version"), "previous", include_current=False)
    return kept.withColumn("previous", F.coalesce("previous", before)).select("source", tie, "observed_at", "version", "previous")


def next_state(kept: DataFrame, state: DataFrame | None, tie: str) -> DataFrame:
    """Per source its last kept row and the number of changes so far."""
    changed = (F.col("version") != F.col("previous")).cast("bigint")
    rows = kept.select("source", "observed_at", tie, "version", changed.alias("changes"))
    if state is not None:
        rows = rows.unionByName(state)
    last = F.max_by(F.struct("version", tie, "observed_at"), F.struct("observed_at", tie))
    return rows.groupBy("source").agg(last.alias("last"), F.sum("changes").alias("changes")).select("source", "last.*", "changes")


def latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The last generation written under ``root``, or the last one before a batch."""
    gens = [p for n, p in storage.committed(spark, root, "gen") if before is None or n < before]
    return spark.read.parquet(gens[-1]) if gens else None


def stream_table(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """A folder table read as a file stream, with its table position columns."""
    path = table_path(folder, table)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if storage.is_dir(spark, path):
        df = r.parquet(path)
    else:
        # A single-file table: watch its folder for that file name.
        df = r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return df.withColumn("_file", F.col("_metadata.file_name")).withColumn(
        "_pos", F.col("_metadata.row_index")
    )


def _change_writer(root: str, tie: str, with_changes: bool):
    """Write a batch's changes if wanted, then the state after it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = latest(spark, root, batch_id)
        kept = stage_table(kept_rows(batch, state, tie), "kept-rows")
        if with_changes:
            changes = kept.filter(F.col("version") != F.col("previous"))
            changes.write.mode("overwrite").parquet(storage.numbered(root, "batch", batch_id))
        next_state(kept, state, tie).write.mode("overwrite").parquet(storage.numbered(root, "gen", batch_id))
        drop_staged(kept)

    return write


def _run(
    stream_df: DataFrame, sink, checkpoint: str, trigger_once: bool = False, mode: str = "append"
):
    w = stream_df.writeStream.outputMode(mode).foreachBatch(sink)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(once=True) if trigger_once else w.trigger(availableNow=True)
    q = w.start()
    q.awaitTermination()
    return q


def _schema(spark: SparkSession, ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def _read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    if isinstance(schema, str):
        schema = _schema(spark, schema)
    done = storage.committed(spark, root, "batch")
    if not done:
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*[p for _, p in done])


POLL_CHANGES = "source string, poll_id bigint, observed_at timestamp_ntz, version string, previous string"
PAGE_CHANGES = "source string, seq bigint, observed_at timestamp_ntz, version string, previous string"


def poll_stream(polls: DataFrame) -> DataFrame:
    ok = polls.filter(F.col("error").isNull() & F.col("href").isNotNull())
    return ok.select(
        "source", "poll_id", "observed_at", link_version("href").alias("version"), "_file", "_pos"
    )


def page_stream(pages: DataFrame) -> DataFrame:
    usable = (F.col("status") == 200) & F.col("html").isNotNull()
    href = F.when(usable, first_link("html"))
    d = pages.select("source", "seq", "observed_at", href.alias("href"), "_file", "_pos")
    d = d.filter(F.col("href").isNotNull())
    return d.select(
        "source", "seq", "observed_at", link_version("href").alias("version"), "_file", "_pos"
    )


def run_change_feed(
    spark: SparkSession, rows: DataFrame, tie: str, schema: str, out_root: str,
    checkpoint: str, trigger_once: bool = False,
) -> DataFrame:
    """Append the version changes of a stream of sightings to ``out_root``; returns all changes so far."""
    _run(rows, _change_writer(out_root, tie, with_changes=True), checkpoint, trigger_once)
    return _read_batches(spark, out_root, schema)


def stream_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Name changes from the poll log read as a stream (restartable)."""
    root = scratch_path(spark, "stream_change_feed")
    rows = poll_stream(stream_table(spark, folder, "link_polls"))
    return run_change_feed(
        spark, rows, "poll_id", POLL_CHANGES, os.path.join(root, "out"), os.path.join(root, "ckpt")
    )


def stream_page_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Name changes from captured listing pages read as a stream."""
    root = scratch_path(spark, "stream_page_changes")
    rows = page_stream(stream_table(spark, folder, "listing_pages"))
    return run_change_feed(
        spark, rows, "seq", PAGE_CHANGES, os.path.join(root, "out"), os.path.join(root, "ckpt")
    )


CURRENT = "source string, version string, poll_id bigint, observed_at timestamp_ntz, changes bigint"


def run_current_versions(
    spark: SparkSession, rows: DataFrame, out_root: str, checkpoint: str,
    trigger_once: bool = False,
) -> DataFrame:
    """Keep each source's current version in ``out_root``, one generation a batch; returns the last one."""
    _run(rows, _change_writer(out_root, "poll_id", with_changes=False), checkpoint, trigger_once)
    table = latest(spark, out_root)
    return local_table(spark, [], CURRENT) if table is None else table.select(*_schema(spark, CURRENT).names)


def stream_current_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current name per source, maintained by upsert as polls stream in."""
    root = scratch_path(spark, "stream_current_versions")
    rows = poll_stream(stream_table(spark, folder, "link_polls"))
    return run_current_versions(spark, rows, os.path.join(root, "table"), os.path.join(root, "ckpt"))


def _ingest_writer(root: str, specs):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = sheet_rows_of(decode_workbooks(batch, specs))
        rows.write.mode("overwrite").parquet(storage.numbered(root, "batch", batch_id))

    return write


def run_ingest_stream(
    spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str, specs=PRESETS,
    trigger_once: bool = False,
) -> DataFrame:
    ship_package(spark)
    # Where the files tell their length, it decides how many tasks decode them.
    columns = [c for c in ("path", "length", "content") if c in files.columns]
    _run(files.select(*columns), _ingest_writer(out_root, specs), checkpoint, trigger_once)
    return _read_batches(spark, out_root, SHEET_ROWS_SCHEMA)


def stream_ingest_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Decode landed workbooks as they arrive, each file once across restarts."""
    root = scratch_path(spark, "stream_ingest_landed")
    files = stream_table(spark, folder, "landed_workbooks")
    return run_ingest_stream(spark, files, os.path.join(root, "out"), os.path.join(root, "ckpt"))


CLEANED_KEYS = "dataset string, path string, row_index bigint"


def _clean_writer(root: str, out_root: str, specs):
    """Clean what a batch makes cleanable.

    A body row is cleaned in the batch where both it and its file's header row have arrived. Known
    headers are kept as one row per file, and only rows without one wait, so no batch
    reads rows again that were cleaned before.
    """
    headers, waiting = os.path.join(root, "headers"), os.path.join(root, "waiting")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = stage_table(batch.select("path", "sheet", "row_index", "error", "cells"), "arrived-rows")
        sheets.header_bindings(now, specs).write.mode("overwrite").parquet(storage.numbered(headers, "batch", batch_id))
        known = spark.read.parquet(*[p for n, p in storage.committed(spark, headers, "batch") if n <= batch_id])
        known = known.dropDuplicates(["dataset", "path"])
        rows, before = sheets.body_rows(now, specs), latest(spark, waiting, batch_id)
        rows = stage_table(rows if before is None else rows.unionByName(before), "uncleaned-rows")
        rows.join(known, ["dataset", "path"], "left_anti").write.mode("overwrite").parquet(storage.numbered(waiting, "gen", batch_id))
        cleaned = sheets.keep_filled(sheets.pick_cells(rows, known)).select("dataset", "path", "row_index", "values")
        cleaned = stage_table(cleaned, "cleaned-rows", "dataset")
        for spec in specs:
            d = sheets.dataset_frame(cleaned, spec).select(*spec.output_columns)
            d.write.mode("overwrite").options(ignoreNullFields="false").json(
                storage.numbered(os.path.join(out_root, spec.name), "batch", batch_id)
            )
        cleaned.select("dataset", "path", "row_index").write.mode("overwrite").parquet(
            storage.numbered(os.path.join(out_root, "_keys"), "batch", batch_id)
        )
        drop_staged(now, rows, cleaned)

    return write


def run_clean_stream(
    spark: SparkSession, rows: DataFrame, root: str, specs=PRESETS, trigger_once: bool = False
) -> DataFrame:
    sink = _clean_writer(os.path.join(root, "state"), os.path.join(root, "out"), specs)
    _run(rows, sink, os.path.join(root, "ckpt"), trigger_once)
    return _read_batches(spark, os.path.join(root, "out", "_keys"), CLEANED_KEYS)


def stream_clean_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Clean decoded sheet rows as they stream in; same rows as batch cleaning."""
    root = scratch_path(spark, "stream_clean_archive")
    rows = stream_table(spark, folder, "sheet_rows").drop("_file", "_pos")
    return run_clean_stream(spark, rows, root)


CURRENT_ROWS = "dataset string, source string, path string, row_index long, line string"


def _dataset_writer(root: str, specs):
    """Take up the files of a batch that are newer than the current one of their source.

    The table has two parts: rows by batch, and a list that names the current file of each
    source and dataset. A newer file that loads takes its predecessor's place in the list, which
    replaces all its rows at once. A file that fails or comes late changes nothing.
    """
    rows_root = os.path.join(root, "rows")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = files_named(batch, sorted(expected_sheets(specs)))
        rows = stage_table(decode_workbooks(files, specs), "sheet_rows")
        new = loadable_files(batch.select("path", "source", "landed_at"), rows, specs)
        new = new.select("dataset", "source", "landed_at", "path", F.lit(batch_id).cast("bigint").alias("batch"))
        before = latest(spark, root, batch_id)
        every = new if before is None else new.unionByName(before)
        # Of a file that arrives twice the first arrival stays.
        order = F.struct("landed_at", "path", -F.col("batch"))
        best = every.groupBy("dataset", "source").agg(F.max_by(F.struct("landed_at", "path", "batch"), order).alias("file"))
        best = stage_table(best.select("dataset", "source", "file.*"), "current-files")
        taken = best.filter(F.col("batch") == batch_id).select("dataset", "source", "path")
        lines = sheets.cleaned_rows(rows, specs).select("dataset", "path", "row_index", record(specs).alias("line"))
        lines.join(taken, ["dataset", "path"]).write.mode("overwrite").parquet(storage.numbered(rows_root, "batch", batch_id))
        best.write.mode("overwrite").parquet(storage.numbered(root, "gen", batch_id))
        drop_staged(rows, best)

    return write


def current_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The current rows of all datasets: dataset, source, path, row_index and the row as a JSON object."""
    files = latest(spark, root)
    if files is None:
        return local_table(spark, [], CURRENT_ROWS)
    # Only batches with current files are read, one number each.
    live = {r["batch"] for r in files.select("batch").distinct().collect()}
    paths = [p for n, p in storage.committed(spark, os.path.join(root, "rows"), "batch") if n in live]
    if not paths:
        return local_table(spark, [], CURRENT_ROWS)
    schema = _schema(spark, CURRENT_ROWS)
    number = F.regexp_extract("_metadata.file_path", r"/batch-(\d+)/[^/]*$", 1).cast("bigint")
    rows = spark.read.schema(schema).parquet(*paths).withColumn("batch", number)
    return rows.join(files.select("dataset", "source", "path", "batch"), ["dataset", "source", "path", "batch"], "left_semi").select(*schema.names)


def run_current_datasets(
    spark: SparkSession, files: DataFrame, root: str, checkpoint: str, specs=PRESETS, trigger_once: bool = False
) -> DataFrame:
    """Keep the datasets under ``root`` current from a stream of landed files; returns their rows."""
    ship_package(spark)
    columns = [c for c in ("path", "source", "landed_at", "length", "content") if c in files.columns]
    _run(files.select(*columns), _dataset_writer(root, specs), checkpoint, trigger_once)
    return current_datasets(spark, root)


def stream_current_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of the six datasets, maintained while workbooks land."""
    root = scratch_path(spark, "stream_current_datasets")
    files = stream_table(spark, folder, "landed_workbooks")
    return run_current_datasets(spark, files, os.path.join(root, "table"), os.path.join(root, "ckpt"))


SNAPSHOTS = "source string, version string, path string, seen_at timestamp_ntz, awaited string"


def _latest_writer(root: str, order: tuple[str, ...]):
    """Keep the latest row of every source and version, one generation a batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        before = latest(batch.sparkSession, root, batch_id)
        rows = batch if before is None else batch.unionByName(before)
        best = rows.groupBy("source", "version").agg(F.max(F.struct(*order)).alias("latest"))
        best.select("source", "version", "latest.*").write.mode("overwrite").parquet(storage.numbered(root, "gen", batch_id))

    return write


def current_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Each source's snapshot: its latest linked version that has landed, and the one it waits for."""
    seen, files = latest(spark, os.path.join(root, "seen")), latest(spark, os.path.join(root, "landed"))
    if seen is None:
        return local_table(spark, [], SNAPSHOTS)
    both = seen.withColumn("path", F.lit(None).cast("string")) if files is None else seen.join(files.drop("landed_at"), ["source", "version"], "left")
    order = F.struct("observed_at", "seq")
    row = F.struct("version", "path", F.col("observed_at").alias("seen_at"))
    last = both.groupBy("source").agg(F.max_by(row, F.when(F.col("path").isNotNull(), order)).alias("now"), F.max_by(row, order).alias("newest"))
    return last.select("source", "now.*", F.when(F.col("newest.path").isNull(), F.col("newest.version")).alias("awaited"))


def run_refresh_stream(
    spark: SparkSession, pages: DataFrame, files: DataFrame, root: str, checkpoint: str, trigger_once: bool = False
) -> DataFrame:
    """Follow captured pages and landed files as two streams; returns every source's current snapshot.

    Each stream keeps one row per source and version, so they may run apart and in any order.
    """
    seen = pages.select("source", "version", "observed_at", "seq")
    _run(seen, _latest_writer(os.path.join(root, "seen"), ("observed_at", "seq")), os.path.join(checkpoint, "seen"), trigger_once)
    landed = files.select("source", "version", "landed_at", "path")
    _run(landed, _latest_writer(os.path.join(root, "landed"), ("landed_at", "path")), os.path.join(checkpoint, "landed"), trigger_once)
    return current_refresh(spark, root)


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Current snapshot of every source from streams of page captures and landed files."""
    root = scratch_path(spark, "stream_refresh")
    pages = page_stream(stream_table(spark, folder, "listing_pages"))
    files = stream_table(spark, folder, "landed_workbooks")
    return run_refresh_stream(spark, pages, files, os.path.join(root, "table"), os.path.join(root, "ckpt"))

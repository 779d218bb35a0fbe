"""End-to-end jobs that write: ingestion, cleaning, refresh runs.

Each ``run_*`` function takes explicit input DataFrames and output folders.
The ``(spark, folder)`` functions at the bottom run a job over a folder of
input tables into a fresh folder under the checkpoint directory and return
the job's status table.

Write rules, from the clean stage's contract:

* every dataset is written as JSON Lines with explicit nulls, one folder per
  dataset, partitioned by a stable file id; partitions are overwritten
  dynamically, so a file that loads replaces its own earlier rows while a file
  that fails this run keeps its earlier output untouched;
* statuses are computed before anything is written, from the same decoded
  rows, and nothing is written for a failing file;
* refresh state is written as a new generation folder, never over the one
  being read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsheets.functions.text import last_segment
from pubsheets.operators import refresh as R
from pubsheets.operators import landed, polls, records, sheets
from pubsheets.plans import storage
from pubsheets.session import ensure_checkpoint_dir, scratch_path, stage_table
from pubsheets.sources.tables import local_table, read_table
from pubsheets.sources.workbooks import decode_workbooks, read_workbook_files, sheet_rows_of
from pubsheets.specs import PRESETS, preset

JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8"}


# On a disk, every output file would get a checksum file, and a program would be started four times to set
# the permissions of both. Other storage doesn't read these options.
PLAIN_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
# Output files that a task writes one after another: opening one takes longer than writing its few rows.
FILES_PER_TASK = 32


def file_id(path_col="path"):
    """Digest of a file path, used as the output partition."""
    return F.sha2(F.col(path_col), 256)


def by_file(rows: DataFrame, files: int) -> DataFrame:
    """Rows of ``files`` output files spread over tasks by ``file``, each file in one task.

    Small rows of many files would otherwise lie in few tasks, which open all the files.
    """
    return rows.repartition(max(1, -(-files // FILES_PER_TASK)), "file")


def write_jsonl(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """JSON Lines with explicit nulls; partitions present in ``df`` are replaced."""
    w = df.write.mode("overwrite").options(**JSON_OPTIONS)
    if partition_by:
        w = w.options(partitionOverwriteMode="dynamic", **PLAIN_FILES).partitionBy(*partition_by)
    w.json(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Lines of text (``value``) by ``file``; the files present in ``lines`` are replaced."""
    lines.write.mode("overwrite").options(partitionOverwriteMode="dynamic", **PLAIN_FILES).partitionBy("file").text(path)


def clear_output(files: DataFrame, path: str, n: int) -> None:
    """Replace the lines of the ``n`` files that have no rows any more.

    Each gets a single blank line, which readers of JSON Lines skip: a partition
    without a line would keep its earlier output.
    """
    write_lines(by_file(files.select(file_id().alias("file"), F.lit("").alias("value")), n), path)


# --- ingestion ---------------------------------------------------------------


def run_ingest(spark: SparkSession, files: DataFrame, table_dir: str, specs=PRESETS) -> DataFrame:
    """Decode files not yet in the sheet-rows table and append them as one batch.

    Paths already present in a committed batch are skipped, so a rerun after
    a stop adds only what is missing and every file's rows appear once.
    """
    done = storage.committed(spark, table_dir, "batch")
    keep = [c for c in ("path", "content", "length") if c in files.columns]
    todo = files.select(*keep)
    if done:
        have = spark.read.parquet(*[p for _, p in done]).select("path").distinct()
        todo = todo.join(have, "path", "left_anti")
    n = (done[-1][0] + 1) if done else 0
    out = storage.numbered(table_dir, "batch", n)
    sheet_rows_of(decode_workbooks(todo, specs)).write.mode("overwrite").parquet(out)
    return read_ingested(spark, table_dir)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    done = storage.committed(spark, table_dir, "batch")
    return spark.read.parquet(*[p for _, p in done])


# --- cleaning ----------------------------------------------------------------


def run_clean(
    spark: SparkSession,
    rows: DataFrame,
    out_dir: str,
    specs=PRESETS,
    typed: bool = False,
    report_skipped: bool = False,
) -> DataFrame:
    """Validate, then write every preset dataset and the load status table.

    ``rows`` are decoded sheet rows (read from a table or staged), read
    several times: header bindings, file checks and body rows. Bindings,
    cleaned rows and statuses are staged as Parquet in the checkpoint folder,
    so each is computed once; cleaned rows lie there by dataset, so that writing a
    dataset reads its own rows only.

    Values are written as text, or with ``typed`` as numbers, booleans and times where a
    file's column holds nothing else. ``report_skipped`` adds a status for presets
    without a file.
    """
    return _clean(spark, rows, out_dir, specs, typed, report_skipped)[0]


def _clean(spark, rows, out_dir, specs, typed, report_skipped) -> tuple[DataFrame, DataFrame]:
    """``run_clean``, which also gives the cleaned rows: dataset, path, row_index, and values or, if typed, line."""
    ensure_checkpoint_dir(spark)
    bindings = stage_table(sheets.header_bindings(rows, specs), "bindings")
    cleaned = sheets.cleaned_rows(rows, specs, bindings).select("dataset", "path", "row_index", "values", "kinds")
    if typed:
        # Written before, since the types need one pass over the values and the lines another.
        cleaned = records.typed_records(stage_table(cleaned, "values"), specs=specs).drop("values")
    cleaned = stage_table(cleaned.drop("kinds"), "cleaned", "dataset")
    status = sheets.load_status(rows, specs, cleaned, bindings=bindings)
    status = stage_table(with_skipped(status, specs) if report_skipped else status, "status")
    ok = status.filter("status = 'ok'")
    # One row per dataset at most.
    sizes = {r["dataset"]: r for r in ok.groupBy("dataset").agg(
        F.count_if(F.col("row_count") > 0).alias("filled"), F.count_if(F.col("row_count") == 0).alias("empty")).collect()}
    for spec in specs:
        if spec.name not in sizes:
            continue
        out = os.path.join(out_dir, spec.output_name or spec.name)
        filled, empty = sizes[spec.name]["filled"], sizes[spec.name]["empty"]
        if filled:
            if typed:
                lines = cleaned.filter(F.col("dataset") == spec.name)
                write_lines(by_file(lines.select(file_id().alias("file"), F.col("line").alias("value")), filled), out)
            else:
                d = sheets.dataset_frame(cleaned, spec)
                write_jsonl(by_file(d.select(file_id().alias("file"), *spec.output_columns), filled), out, ["file"])
        if empty:
            clear_output(ok.filter((F.col("dataset") == spec.name) & (F.col("row_count") == 0)), out, empty)
    status.write.mode("overwrite").parquet(os.path.join(out_dir, "_load_status"))
    sheets.load_summary(status).write.mode("overwrite").parquet(
        os.path.join(out_dir, "_load_summary")
    )
    return spark.read.parquet(os.path.join(out_dir, "_load_status")), cleaned


def with_skipped(status: DataFrame, specs=PRESETS) -> DataFrame:
    """Status rows plus one 'skipped' row per preset that had no input file."""
    spark = status.sparkSession
    names = local_table(spark, [(s.name,) for s in specs], "dataset string")
    missing = names.join(status.select("dataset").distinct(), "dataset", "left_anti")
    skipped = missing.select(
        "dataset",
        F.lit(None).cast("string").alias("path"),
        F.lit("skipped").alias("status"),
        F.lit(True).alias("success"),
        F.lit(None).cast("array<string>").alias("missing_columns"),
        F.lit(None).cast("bigint").alias("row_count"),
    )
    return status.unionByName(skipped)


def run_clean_files(
    spark: SparkSession, files: DataFrame, out_dir: str, specs=PRESETS, report_skipped: bool = False
) -> DataFrame:
    """Decode workbook files once and run the clean job over them."""
    rows = stage_table(decode_workbooks(_named_like(files, specs), specs), "sheet_rows")
    return run_clean(spark, rows, out_dir, specs, report_skipped=report_skipped)


def _named_like(files: DataFrame, specs) -> DataFrame:
    return files.filter(last_segment("path").isin(sorted({s.workbook for s in specs})))


def run_clean_folder(spark: SparkSession, location: str, out_dir: str, specs=PRESETS) -> tuple[DataFrame, DataFrame]:
    """Clean the workbook files of a folder and its subfolders into typed JSON Lines.

    Returns the load status, and the rows as written: dataset, path, row_index, line. The types
    of a column follow from its values in the same file. Each task reads its files' bytes
    itself, in portions by size, so no file content is shuffled. Files named like no preset's workbook
    are ignored.
    """
    files = _named_like(read_workbook_files(spark, location), specs)
    rows = stage_table(decode_workbooks(files, specs, spread=False), "sheet_rows")
    return _clean(spark, rows, out_dir, specs, typed=True, report_skipped=True)


# --- refresh ------------------------------------------------------------------


def current_state(spark: SparkSession, state_root: str, initial: DataFrame | None) -> DataFrame:
    gens = storage.committed(spark, state_root, "gen")
    if gens:
        return spark.read.parquet(gens[-1][1])
    if initial is None:
        raise ValueError("no state generation and no initial state")
    return initial


def run_refresh(
    spark: SparkSession,
    sources: DataFrame,
    pages: DataFrame,
    landed: DataFrame,
    state_root: str,
    out_dir: str,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """One refresh run: status table, next state generation and summary.

    Only updated sources advance; not_arrived and no_link keep state and
    their old snapshot, so the next run retries them. Running again over the
    new generation updates nothing.
    """
    gens = storage.committed(spark, state_root, "gen")
    state = current_state(spark, state_root, initial_state)
    status_dir = os.path.join(out_dir, "refresh_status")
    R.refresh_sources(sources, pages, state, landed).write.mode("overwrite").parquet(status_dir)
    status = spark.read.parquet(status_dir)
    nxt = R.advance_state(state, status)
    n = (gens[-1][0] + 1) if gens else 1
    nxt.select("source", "version", "path", "written_at").write.mode("overwrite").parquet(
        storage.numbered(state_root, "gen", n)
    )
    R.summarize_refresh(status).write.mode("overwrite").parquet(os.path.join(out_dir, "summary"))
    return status


# --- (spark, folder) jobs -------------------------------------------------------


def _tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def clean_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: clean every archived decoded sheet; returns the load status."""
    (rows,) = _tables(spark, folder, "sheet_rows")
    return run_clean(spark, rows, scratch_path(spark, "clean_archive"))


def clean_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the current snapshot of every source; presets with no file are skipped."""
    state, landed = _tables(spark, folder, "version_state", "landed_workbooks")
    paths = state.filter(F.col("path").isNotNull()).select("path").distinct()
    current = landed.join(paths, "path", "left_semi")
    return run_clean_files(spark, current, scratch_path(spark, "clean_catalogue"), report_skipped=True)


def refresh_then_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh, then clean only the snapshots that became current in this run."""
    sources, pages, state, landed = _tables(
        spark, folder, "list_sources", "listing_pages", "version_state", "landed_workbooks"
    )
    root = scratch_path(spark, "refresh_then_clean")
    status = run_refresh(
        spark, sources, pages, landed, os.path.join(root, "state"), os.path.join(root, "refresh"),
        initial_state=state,
    )
    updated = status.filter(F.col("status") == "updated").select("path").distinct()
    files = landed.join(updated, "path", "left_semi")
    return run_clean_files(spark, files, os.path.join(root, "datasets"))


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Decode all landed workbooks into a restartable sheet-rows table."""
    (landed,) = _tables(spark, folder, "landed_workbooks")
    return run_ingest(spark, landed, scratch_path(spark, "sheet_rows"))


def jsonl_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write licensed products as JSON Lines, read the lines back, count them."""
    (rows,) = _tables(spark, folder, "sheet_rows")
    spec = preset("licensed_products")
    d = sheets.clean_dataset(rows, spec).select(*spec.output_columns)
    out = scratch_path(spark, "jsonl_round_trip")
    write_jsonl(d, out)
    lines = spark.read.text(out).withColumnRenamed("value", "line")
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"))


def _refreshed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Run one refresh over the folder's tables; the stored state and the status table."""
    sources, pages, state, landed = _tables(
        spark, folder, "list_sources", "listing_pages", "version_state", "landed_workbooks"
    )
    root = scratch_path(spark, "refresh")
    status = run_refresh(
        spark, sources, pages, landed, os.path.join(root, "state"), os.path.join(root, "run"), initial_state=state
    )
    return state, status


def refresh_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh: writes its status, the next state generation and the summary; returns the status."""
    return _refreshed(spark, folder)[1]


def advance_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state generation that a refresh writes, with the sources that advanced."""
    state, status = _refreshed(spark, folder)
    return R.advance_state(state, status).select("source", "version", "path", "advanced")


def replay_refresh_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay daily runs over the poll log; writes the runs and the state after the last one."""
    (log,) = _tables(spark, folder, "link_polls")
    root = scratch_path(spark, "replay")
    polls.replay_refresh_runs(log).write.parquet(os.path.join(root, "runs"))
    runs = spark.read.parquet(os.path.join(root, "runs"))
    polls.final_replay_state(runs).write.parquet(os.path.join(root, "state"))
    return runs


def refresh_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay daily refreshes over captured pages; writes the statuses and the state after the last run."""
    pages, files = _tables(spark, folder, "listing_pages", "landed_workbooks")
    root = scratch_path(spark, "refresh_history")
    R.refresh_history(pages, files).write.parquet(os.path.join(root, "status"))
    runs = spark.read.parquet(os.path.join(root, "status"))
    after = F.when(F.col("status") == "updated", F.col("version")).otherwise(F.col("previous"))
    state = runs.groupBy("source").agg(F.max_by(F.struct(after.alias("version"), "path"), "run_date").alias("s"))
    state.select("source", "s.*").write.parquet(os.path.join(root, "state"))
    return runs


def write_archive_dataset(spark: SparkSession, folder: str, name: str, out_dir: str) -> DataFrame:
    """Clean one dataset from the archive and write it as JSON Lines; returns its rows with path and row_index."""
    (rows,) = _tables(spark, folder, "sheet_rows")
    spec = preset(name)
    cleaned = stage_table(sheets.clean_dataset(rows, spec), name)
    write_jsonl(cleaned.select(*spec.output_columns), os.path.join(out_dir, spec.output_name))
    return cleaned


def _archive_dataset(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return write_archive_dataset(spark, folder, name, scratch_path(spark, "datasets"))

    job.__name__ = f"dataset_{name}"
    job.__doc__ = f"Write the {name} dataset of the archive as JSON Lines; returns its rows."
    return job


dataset_prices = _archive_dataset("prices")
dataset_licensed_products = _archive_dataset("licensed_products")
dataset_active_ingredients = _archive_dataset("active_ingredients")
dataset_active_erecete = _archive_dataset("active_erecete")
dataset_inactive_erecete = _archive_dataset("inactive_erecete")
dataset_abroad_ingredients = _archive_dataset("abroad_ingredients")


def licensed_products_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed version of the licensed products, as a table partitioned by source."""
    (files,) = _tables(spark, folder, "landed_workbooks")
    rows = landed.decoded(landed.files_named(files, [preset("licensed_products").workbook]))
    history = landed.history(files, rows)
    out = scratch_path(spark, "licensed_products_history")
    history.write.partitionBy("source").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(*history.columns)


def quarantine_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Copy files that some preset cannot load to a quarantine table; returns them with the reasons."""
    (files,) = _tables(spark, folder, "landed_workbooks")
    rows = landed.decoded(landed.files_named(files, sorted({s.workbook for s in PRESETS})))
    bad = stage_table(landed.quarantine_bad_files(files, rows), "quarantine-reasons")
    out = scratch_path(spark, "quarantine")
    files.join(bad.select("path", "reasons"), "path").write.parquet(out)
    return bad

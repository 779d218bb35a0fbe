"""Jobs over all landed versions of the workbooks, and over the current ones together."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsheets.functions.text import last_segment
from pubsheets.operators import landed, products, records, sheets, versions
from pubsheets.plans import storage
from pubsheets.session import scratch_path, stage_table
from pubsheets.sources.tables import read_table
from pubsheets.specs import PRESETS, expected_sheets


def _decoded(files: DataFrame, specs=PRESETS) -> DataFrame:
    return landed.decoded(landed.files_named(files, sorted(expected_sheets(specs))), specs)


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """Path of every current snapshot."""
    return read_table(spark, folder, "version_state").select("path").dropna().distinct()


def dataset_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity periods of every record that a source ever listed, from all landed workbooks."""
    files = read_table(spark, folder, "landed_workbooks")
    return versions.record_history(files, _decoded(files))


def clean_outputs_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows added to and removed from each dataset file since the version before the current one."""
    files, current = read_table(spark, folder, "landed_workbooks"), _current(spark, folder)
    # Only files that can precede a current one need decoding: same source, same name, not later.
    name = last_segment("path")
    latest = files.join(current, "path", "left_semi").groupBy("source", name.alias("name")).agg(
        F.max(F.struct(*versions.ARRIVAL)).alias("latest"))
    wanted = files.withColumn("name", name).join(latest, ["source", "name"]).filter(F.struct(*versions.ARRIVAL) <= F.col("latest"))
    rows = _decoded(wanted)
    pairs = stage_table(versions.current_and_previous(current, versions.loadable_files(files, rows)), "current-and-previous")
    compared = pairs.select("path").union(pairs.select("previous_path")).distinct()
    cleaned = sheets.cleaned_rows(rows.join(compared, "path", "left_semi"))
    return versions.outputs_diff(pairs, stage_table(cleaned.select("dataset", "path", records.record().alias("line")), "compared-rows"))


def _current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows of all current snapshots, stored by dataset."""
    files = read_table(spark, folder, "landed_workbooks").join(_current(spark, folder), "path", "left_semi")
    return stage_table(sheets.cleaned_rows(_decoded(files)).select("dataset", "values"), "current-rows", "dataset")


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    """One table of all products in the current datasets."""
    return products.product_master(_current_rows(spark, folder))


def cheapest_equivalents(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest medicines with the active ingredient of each licensed one."""
    return products.cheapest_equivalents(_current_rows(spark, folder))


def link_price_names(spark: SparkSession, folder: str) -> DataFrame:
    """The price list's medicine names linked to those of the archived product lists."""
    cleaned = sheets.cleaned_rows(read_table(spark, folder, "sheet_rows"))
    return products.link_price_names(stage_table(cleaned.select("dataset", "values"), "archived-rows", "dataset"))


STATES = "dataset string, source string, path string, landed_at timestamp_ntz, column string, state string, fits int, n_values long"


def run_schema_history(spark: SparkSession, files: DataFrame, table_dir: str, specs=PRESETS) -> DataFrame:
    """Add the column states of files that the table lacks; returns the states of all files.

    Only new files are decoded. The table remembers files that don't load too, by rows without a
    dataset. Its facts add up to the types over all files (``records.types_of_columns``).
    """
    done = storage.committed(spark, table_dir, "batch")
    known = spark.read.schema(STATES).parquet(*[p for _, p in done]) if done else None
    new = landed.files_named(files, sorted(expected_sheets(specs)))
    if known is not None:
        new = new.join(known.select("path").distinct(), "path", "left_anti")
    rows = landed.decoded(new, specs)
    facts = records.column_facts(sheets.cleaned_rows(rows, specs), specs)
    states = versions.column_states(versions.loadable_files(files, rows, specs), facts, specs)
    seen = rows.select("path").distinct().join(files.select("path", "source", "landed_at"), "path")
    n = done[-1][0] + 1 if done else 0
    states.unionByName(seen, allowMissingColumns=True).write.mode("overwrite").parquet(storage.numbered(table_dir, "batch", n))
    paths = [p for _, p in storage.committed(spark, table_dir, "batch")]
    return spark.read.schema(STATES).parquet(*paths).filter(F.col("dataset").isNotNull())


def schema_history(spark: SparkSession, folder: str) -> DataFrame:
    """Since when each column of each source has been missing, empty or of which type."""
    files = read_table(spark, folder, "landed_workbooks")
    states = run_schema_history(spark, files, os.path.join(scratch_path(spark, "schema_history"), "states"))
    return versions.schema_history(states)

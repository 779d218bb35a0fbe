"""What changes from one version of a source's workbook to the next.

Only files that load take part: each dataset of a source is a sequence of them by
arrival. A record is a row's content, so rows are compared by their mapped columns
alone, wherever they stand in the sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubsheets.functions.text import last_segment
from pubsheets.operators import records, sheets
from pubsheets.specs import PRESETS

ARRIVAL = ("landed_at", "path")


def loadable_files(landed: DataFrame, rows: DataFrame, specs=PRESETS) -> DataFrame:
    """Files that load, once per dataset: dataset, path, source, landed_at, missing_columns."""
    status = sheets.load_status(rows, specs, with_counts=False).filter(F.col("status") == "ok")
    return status.select("dataset", "path", "missing_columns").join(landed.select("path", "source", "landed_at"), "path")


def in_order(files: DataFrame, *within: str) -> DataFrame:
    """``files`` numbered by arrival (``at``) within those columns, with ``next_landed_at``, null for the last."""
    along = Window.partitionBy(*within).orderBy(*ARRIVAL)
    return files.withColumn("at", F.row_number().over(along)).withColumn("next_landed_at", F.lead("landed_at").over(along))


def periods(seen: DataFrame, *key: str) -> DataFrame:
    """Runs of consecutive files in which a key occurs.

    ``seen`` has a row per key and file, numbered by ``in_order``. Each run has first_path and
    valid_from of its first file, valid_to (arrival of the file after it, or null) and n_files.
    """
    run = F.col("at") - F.row_number().over(Window.partitionBy(*key).orderBy("at"))
    return seen.withColumn("run", run).groupBy(*key, "run").agg(
        F.min_by("path", "at").alias("first_path"), F.min_by("landed_at", "at").alias("valid_from"),
        F.max_by("next_landed_at", "at").alias("valid_to"), F.count(F.lit(1)).alias("n_files")).drop("run")


def record_history(landed: DataFrame, rows: DataFrame, specs=PRESETS) -> DataFrame:
    """When each record was listed by its source: one row per record and unbroken period."""
    files = in_order(loadable_files(landed, rows, specs), "dataset", "source").drop("missing_columns")
    listed = sheets.cleaned_rows(rows, specs).select("dataset", "path", records.record(specs).alias("line")).distinct()
    return periods(listed.join(files, ["dataset", "path"]), "dataset", "source", "line")


def column_states(files: DataFrame, facts: DataFrame, specs=PRESETS) -> DataFrame:
    """State of every column in every loadable file: 'missing', 'empty' or its type.

    ``files`` come from ``loadable_files``, ``facts`` from ``records.column_facts``. Added to ``files``
    are column, state, and what its type follows from, fits and n_values.
    """
    own = F.coalesce(*[F.when(F.col("dataset") == s.name, F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(h).alias("header"), F.lit(s.is_forced(c)).alias("forced")) for h, c in s.columns]))
        for s in specs])
    each = files.join(facts, ["dataset", "path"], "left").select("*", F.posexplode(own).alias("i", "spec"))
    fits, n = F.get("fits", F.col("i")), F.coalesce(F.get("n_values", F.col("i")), F.lit(0))
    state = (F.when(F.array_contains("missing_columns", F.col("spec.header")), "missing").when(n == 0, "empty")
             .otherwise(records.column_type(fits, F.col("spec.forced"))))
    return each.select("dataset", "source", "path", "landed_at", "spec.column", state.alias("state"), fits.alias("fits"), n.alias("n_values"))


def schema_history(states: DataFrame) -> DataFrame:
    """Periods over which a source's column kept its state."""
    ordered = in_order(states.select("dataset", "source", "column", "state", *ARRIVAL), "dataset", "source", "column")
    return periods(ordered, "dataset", "source", "column", "state")


def _signed(lines: DataFrame, pairs: DataFrame, path: str, sign: int) -> DataFrame:
    files = pairs.select("dataset", F.col(path).alias("path"), F.col("path").alias("current"), "previous_path")
    return lines.join(files, ["dataset", "path"]).select("dataset", "current", "previous_path", "line", F.lit(sign).alias("n"))


def current_and_previous(current: DataFrame, files: DataFrame) -> DataFrame:
    """Loadable current files with previous_path: the file of that name that the source published before, or null."""
    before = Window.partitionBy("dataset", "source", last_segment("path")).orderBy(*ARRIVAL)
    return files.withColumn("previous_path", F.lag("path").over(before)).join(current.select("path").distinct(), "path", "left_semi")


def outputs_diff(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Records that a current file has more or fewer of than the one before it.

    ``lines`` are records of all files in ``pairs``. Copies count with a sign, so one
    aggregation compares the two bags: dataset, path, line, change, n, previous_path.
    """
    both = _signed(lines, pairs, "path", 1).unionByName(_signed(lines, pairs, "previous_path", -1))
    n = both.groupBy("dataset", "current", "previous_path", "line").agg(F.sum("n").alias("n")).filter(F.col("n") != 0)
    change: Column = F.when(F.col("n") > 0, "added").otherwise("removed")
    return n.select("dataset", F.col("current").alias("path"), "line", change.alias("change"), F.abs("n").alias("n"), "previous_path")

"""Ready-made queries over a folder of input tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``folder/<table>.parquet`` and returns a DataFrame; nothing is collected.
Functions that also write (refresh state, clean outputs, ingestion) live in
``pubsheets.plans``; the ones here only compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubsheets.operators import archive, landed, pages, polls, refresh, sheets
from pubsheets.sources.tables import read_table
from pubsheets.sources.workbooks import decode_workbooks, sheet_rows_of
from pubsheets.specs import PRESETS, expected_sheets, preset


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _refresh_inputs(spark, folder):
    return (
        _t(spark, folder, "list_sources"),
        _t(spark, folder, "listing_pages"),
        _t(spark, folder, "version_state"),
        _t(spark, folder, "landed_workbooks"),
    )


# --- sheet rows: cleaning -------------------------------------------------


def _cleaned(spark, folder, *datasets):
    """Cleaned rows of the named datasets (all without names); the scan reads only their sheets."""
    specs = tuple(map(preset, datasets)) or PRESETS
    return sheets.cleaned_rows(_t(spark, folder, "sheet_rows"), specs)


def load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per (dataset, archived file): whether it loads, missing columns, rows."""
    return sheets.load_status(_t(spark, folder, "sheet_rows"))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.load_summary(load_status(spark, folder))


def bind_header(spark: SparkSession, folder: str) -> DataFrame:
    return archive.bind_header(_t(spark, folder, "sheet_rows"))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.normalized_header_cells(_t(spark, folder, "sheet_rows")).drop("dataset")


def normalize_headers_fold_i(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.normalized_header_cells(_t(spark, folder, "sheet_rows"), fold=True).drop(
        "dataset"
    )


def header_positions(spark: SparkSession, folder: str) -> DataFrame:
    return archive.header_positions(_t(spark, folder, "sheet_rows"))


def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sheets.dropped_rows(_t(spark, folder, "sheet_rows"))


def trim_text(spark: SparkSession, folder: str) -> DataFrame:
    return archive.trim_text(_cleaned(spark, folder))


def nullify_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return archive.nullify_tokens(_t(spark, folder, "sheet_rows"))


def force_text(spark: SparkSession, folder: str) -> DataFrame:
    return archive.force_text(_cleaned(spark, folder, "licensed_products", "active_erecete", "inactive_erecete"))


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    return archive.infer_types(_cleaned(spark, folder))


def mixed_as_null(spark: SparkSession, folder: str) -> DataFrame:
    return archive.mixed_as_null(_cleaned(spark, folder, "licensed_products"))


def typed_jsonl_encoding(spark: SparkSession, folder: str) -> DataFrame:
    spec = preset("active_ingredients")
    typed = archive.typed_dataset(_cleaned(spark, folder, spec.name), spec.name)
    return archive.typed_jsonl_lines(typed, spec.output_columns)


def sheet_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return archive.sheet_inventory(_t(spark, folder, "sheet_rows"))


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    return archive.header_variants(_t(spark, folder, "sheet_rows"))


def column_fill_profile(spark: SparkSession, folder: str) -> DataFrame:
    return archive.column_fill_profile(_cleaned(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return archive.duplicate_rows(_cleaned(spark, folder))


def missing_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    return archive.missing_column_counts(
        sheets.load_status(_t(spark, folder, "sheet_rows"), with_counts=False)
    )


def barcodes_in_both_lists(spark: SparkSession, folder: str) -> DataFrame:
    return archive.barcodes_in_both_lists(_cleaned(spark, folder, "active_erecete", "inactive_erecete"))


def ingredient_index(spark: SparkSession, folder: str) -> DataFrame:
    return archive.ingredient_index(_cleaned(spark, folder, "licensed_products", "active_ingredients", "abroad_ingredients"))


def top_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    return archive.top_ingredients(_cleaned(spark, folder, "licensed_products"))


def company_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return archive.company_product_counts(_cleaned(spark, folder, "licensed_products"))


def approx_distinct_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    return archive.approx_distinct_barcodes(_cleaned(spark, folder, "licensed_products", "active_erecete", "inactive_erecete"))


# --- poll log --------------------------------------------------------------


def change_history(spark: SparkSession, folder: str) -> DataFrame:
    ch = polls.change_history(_t(spark, folder, "link_polls"))
    return ch.select("source", "poll_id", "observed_at", "version", "previous")


def link_version(spark: SparkSession, folder: str) -> DataFrame:
    return polls.link_versions(_t(spark, folder, "link_polls"))


def version_runs(spark: SparkSession, folder: str) -> DataFrame:
    return polls.version_runs(_t(spark, folder, "link_polls"))


def rollbacks(spark: SparkSession, folder: str) -> DataFrame:
    return polls.rollbacks(_t(spark, folder, "link_polls"))


def poll_failures(spark: SparkSession, folder: str) -> DataFrame:
    return polls.poll_failures(_t(spark, folder, "link_polls"))


def stale_sources(spark: SparkSession, folder: str) -> DataFrame:
    return polls.stale_sources(_t(spark, folder, "list_sources"), _t(spark, folder, "link_polls"))


def monthly_changes(spark: SparkSession, folder: str) -> DataFrame:
    return polls.monthly_changes(_t(spark, folder, "link_polls"))


def dedupe_polls(spark: SparkSession, folder: str) -> DataFrame:
    return polls.dedupe_polls(_t(spark, folder, "link_polls"))


def late_polls(spark: SparkSession, folder: str) -> DataFrame:
    return polls.late_polls(_t(spark, folder, "link_polls"))


def daily_poll_summary(spark: SparkSession, folder: str) -> DataFrame:
    return polls.daily_poll_summary(_t(spark, folder, "link_polls"))


def orphan_polls(spark: SparkSession, folder: str) -> DataFrame:
    return polls.orphan_polls(_t(spark, folder, "list_sources"), _t(spark, folder, "link_polls"))


# --- listing pages and refresh --------------------------------------------


def first_link(spark: SparkSession, folder: str) -> DataFrame:
    fl = pages.first_links(_t(spark, folder, "listing_pages"))
    return fl.select("seq", "source", "observed_at", "ok", "href", "version")


def all_workbook_links(spark: SparkSession, folder: str) -> DataFrame:
    return pages.all_links(_t(spark, folder, "listing_pages"))


def first_link_shared_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The link rules run on generic web pages with the substring 'e'."""
    return pages.shared_page_links(_t(spark, folder, "pages"), "e")


def latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    return pages.latest_observation(_t(spark, folder, "listing_pages"))


def detect_changes(spark: SparkSession, folder: str) -> DataFrame:
    s, p, st, _ = _refresh_inputs(spark, folder)
    return refresh.detect_changes(s, p, st)


def confirm_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.confirm_arrivals(*_refresh_inputs(spark, folder))


def pending_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.pending_downloads(*_refresh_inputs(spark, folder))


def current_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.current_snapshots(
        _t(spark, folder, "version_state"), _t(spark, folder, "landed_workbooks")
    )


def summarize_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.summarize_refresh(refresh.refresh_sources(*_refresh_inputs(spark, folder)))


def catalogue_check(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.catalogue_check(_t(spark, folder, "list_sources"))


def dangling_state(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.dangling_state(
        _t(spark, folder, "version_state"), _t(spark, folder, "landed_workbooks")
    )


def resolve_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.resolve_inputs(
        _t(spark, folder, "version_state"), _t(spark, folder, "landed_workbooks")
    )


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Versions that were linked somewhere but never landed, with the URLs to fetch them from."""
    tables = ("list_sources", "link_polls", "listing_pages", "landed_workbooks")
    return refresh.backfill_plan(*[_t(spark, folder, name) for name in tables])


def arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.arrival_lag(_t(spark, folder, "link_polls"), _t(spark, folder, "landed_workbooks"))


def poll_page_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.poll_page_disagreement(
        _t(spark, folder, "link_polls"), _t(spark, folder, "listing_pages")
    )


# --- landed workbooks -------------------------------------------------------


def _decoded_landed(spark, folder, workbooks=None):
    ld = _t(spark, folder, "landed_workbooks")
    if workbooks is not None:
        ld = landed.files_named(ld, workbooks)
    return ld, landed.decoded(ld)


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed workbook decoded into sheet rows (with marker rows)."""
    ld = _t(spark, folder, "landed_workbooks")
    return sheet_rows_of(decode_workbooks(ld))


def check_sheets(spark: SparkSession, folder: str) -> DataFrame:
    books = sorted(expected_sheets())
    _, rows = _decoded_landed(spark, folder, books)
    return landed.check_sheets(rows)


def licensed_products_history(spark: SparkSession, folder: str) -> DataFrame:
    ld, rows = _decoded_landed(spark, folder, [preset("licensed_products").workbook])
    return landed.history(ld, rows)


def barcode_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return landed.barcode_timeline(licensed_products_history(spark, folder))


def snapshot_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    ld, rows = _decoded_landed(spark, folder, sorted(expected_sheets()))
    return landed.snapshot_row_counts(ld, rows)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    ld, rows = _decoded_landed(spark, folder, [preset("licensed_products").workbook])
    return landed.snapshot_diff(ld, rows)


def same_content_new_name(spark: SparkSession, folder: str) -> DataFrame:
    return landed.same_content_new_name(_t(spark, folder, "landed_workbooks"))


def same_name_new_content(spark: SparkSession, folder: str) -> DataFrame:
    return landed.same_name_new_content(_t(spark, folder, "landed_workbooks"))

"""Expressions over decoded cells: ``struct<kind string, text string>``.

``kind`` is one of string, int, float, bool, datetime, time or error; an empty
cell is a NULL element of the row's ``cells`` array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsheets.specs import NA_TOKENS


def is_missing(cell: Column) -> Column:
    """Empty cells, error cells and exact missing-value tokens in text cells."""
    return (
        cell.isNull()
        | (cell["kind"] == "error")
        | ((cell["kind"] == "string") & cell["text"].isin(list(NA_TOKENS)))
    )


def as_text(cell: Column) -> Column:
    """Cell text as kept in a text column.

    Numbers keep their written digits, so barcodes and licence numbers stay
    exact; a float's trailing '.0' is dropped (20.0 gives '20').
    """
    text = cell["text"]
    return F.when(
        (cell["kind"] == "float") & text.endswith(".0"),
        F.regexp_replace(text, r"\.0$", ""),
    ).otherwise(text)


def cell_value(cell: Column) -> Column:
    """Value before trimming: NULL when missing, else the cell text."""
    return F.when(is_missing(cell), F.lit(None).cast("string")).otherwise(as_text(cell))

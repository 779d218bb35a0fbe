"""Cleaned rows as JSON objects, with text values or typed ones.

A record is the text of a row's JSON object: mapped columns in mapping order, nulls
written out. Two rows are equal exactly when their records are, so reports over
versions group by this one column.

Typed records write numbers, booleans and times (as milliseconds since 1970) by the type
of their column. The type follows from column facts: for every column, which types all its
values fit, and how many there are. Facts of several files combine by ``&`` and ``+``, so
they can be kept per file and added up later.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsheets.sources.tables import local_table
from pubsheets.specs import PRESETS, DatasetSpec

# Types that a value fits, as bits; a column's type is the first that all its values fit.
INTEGER, NUMBER, TRUTH, TIME = 1, 2, 4, 8
TYPE_NAMES = ((INTEGER, "BIGINT"), (NUMBER, "DOUBLE"), (TRUTH, "BOOLEAN"), (TIME, "TIMESTAMP_NTZ"))
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DECIMALS = 10
EPOCH = datetime.date(1970, 1, 1)


def _per_dataset(specs, value: Callable[[DatasetSpec], Column]) -> Column:
    """The value for the spec of the row's dataset."""
    return F.coalesce(*[F.when(F.col("dataset") == s.name, value(s)) for s in specs])


def record(specs=PRESETS) -> Column:
    """The record of a cleaned row, all values as text."""
    def line(s: DatasetSpec) -> Column:
        row = F.struct(*[F.get("values", F.lit(i)).alias(c) for i, c in enumerate(s.output_columns)])
        return F.to_json(row, {"ignoreNullFields": "false"})

    return _per_dataset(specs, line)


def fitting_types(value: Column, kind: Column) -> Column:
    """Bits of the types that a value fits, given the kind of its cell; null for a null value."""
    whole = value.rlike(INTEGER_TEXT) & value.try_cast("bigint").isNotNull()
    tests = ((whole, INTEGER), (kind.isin("int", "float") | value.rlike(DECIMAL_TEXT), NUMBER), (kind == "bool", TRUTH),
             (kind == "datetime", TIME))
    bits = F.lit(0)
    for test, bit in tests:
        bits = bits + F.when(test, bit).otherwise(0)
    return F.when(value.isNotNull(), bits)


def column_facts(cleaned: DataFrame, specs=PRESETS) -> DataFrame:
    """Per (dataset, path) two arrays over the dataset's columns: ``fits`` and ``n_values``.

    ``fits`` is null for a column without values. Files without kept rows have no facts.
    """
    width = max(len(s.columns) for s in specs)
    bits = cleaned.select("dataset", "path", F.zip_with("values", "kinds", fitting_types).alias("bits"))
    at = [F.get("bits", F.lit(i)) for i in range(width)]
    return bits.groupBy("dataset", "path").agg(F.array(*map(F.bit_and, at)).alias("fits"), F.array(*map(F.count, at)).alias("n_values"))


def column_type(fits: Column, forced: Column) -> Column:
    """Type of a column from the types that all its values fit."""
    kind = F.lit("STRING")
    for bit, name in reversed(TYPE_NAMES):
        kind = F.when(fits.bitwiseAND(bit) != 0, name).otherwise(kind)
    return F.when(forced | fits.isNull(), "STRING").otherwise(kind)


def _milliseconds(value: Column) -> Column:
    time = value.try_cast("timestamp_ntz")
    seconds = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return (F.date_diff(time.cast("date"), F.lit(EPOCH)).cast("bigint") * 86400 + seconds) * 1000


def typed_text(value: Column, kind: Column) -> Column:
    """A value as JSON by its column's type; what has no JSON number, such as an infinite one, is null."""
    number = value.try_cast("double")
    finite = F.abs(number) < float("inf")
    text = F.to_json(F.array(value))
    return F.coalesce(
        F.when(kind == "BIGINT", value.try_cast("bigint").cast("string"))
        .when(kind == "DOUBLE", F.when(finite, F.round(number, DECIMALS)).cast("string"))
        .when(kind == "BOOLEAN", value.try_cast("boolean").cast("string"))
        .when(kind == "TIMESTAMP_NTZ", _milliseconds(value).cast("string"))
        .when(value.isNotNull(), F.substr(text, F.lit(2), F.length(text) - 2)),
        F.lit("null"))


def typed_records(cleaned: DataFrame, facts: DataFrame | None = None, specs=PRESETS) -> DataFrame:
    """``cleaned`` with ``line``, its record typed by the facts of its own file."""
    facts = column_facts(cleaned, specs) if facts is None else facts
    forced = _per_dataset(specs, lambda s: F.array(*[F.lit(s.is_forced(c)) for c in s.output_columns]))
    kinds = F.zip_with("fits", forced, column_type)
    known = cleaned.join(facts.select("dataset", "path", kinds.alias("types")), ["dataset", "path"])
    keys = _per_dataset(specs, lambda s: F.array(*[F.lit(json.dumps(c, ensure_ascii=False) + ":") for c in s.output_columns]))
    fields = F.transform(keys, lambda key, i: F.concat(key, typed_text(F.get("values", i), F.get("types", i))))
    return known.withColumn("line", F.concat(F.lit("{"), F.array_join(fields, ","), F.lit("}"))).drop("types")


def types_of_columns(states: DataFrame, specs=PRESETS) -> DataFrame:
    """One type per (dataset, column) over all files: dataset, column, type, n_values.

    ``states`` has a row per file and column with fits and n_values, so facts kept from
    earlier runs count as if their files had just been read.
    """
    columns = local_table(states.sparkSession, [(s.name, c, s.is_forced(c)) for s in specs for c in s.output_columns],
                          "dataset string, column string, forced boolean")
    total = states.groupBy("dataset", "column").agg(F.bit_and("fits").alias("fits"), F.sum("n_values").alias("n"))
    return columns.join(total, ["dataset", "column"], "left").select(
        "dataset", "column", column_type(F.col("fits"), F.col("forced")).alias("type"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_values"))

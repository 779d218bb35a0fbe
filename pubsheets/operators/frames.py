"""Cleaning a DataFrame whose column names are the sheet's raw headers.

This is the spec applied to input that already has a header (a table loaded
from another system, or a sheet read elsewhere). Header names are schema, so
they are normalised on the driver; every value operation is a Spark
expression in a single projection and filter, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.functions.text import is_na_token, spec_header, trim_ws
from pubsheets.specs import WS, DatasetSpec


def normalize_name(name: str, fold: bool = False) -> str:
    if fold:
        name = name.replace("İ", "I").replace("ı", "i")
    return name.strip(WS).upper()


def bind_columns(columns: list[str], spec: DatasetSpec, fold: bool = False) -> dict[str, str | None]:
    """Output column -> source column name (first match wins), or None.

    Raises ValueError when different raw names normalise to one spec header.
    """
    bound: dict[str, str | None] = {}
    for header, out in spec.columns:
        target = spec_header(header, fold)
        hits = [c for c in columns if normalize_name(c, fold) == target]
        if len(set(hits)) > 1:
            raise ValueError(f"header collision for {header!r}: {sorted(set(hits))}")
        bound[out] = hits[0] if hits else None
    return bound


def clean_table(
    df: DataFrame,
    spec: DatasetSpec,
    keep: tuple[str, ...] = (),
    nullify_tokens: bool = False,
    fold: bool = False,
) -> DataFrame:
    """Select and rename mapped columns, drop all-NULL rows, trim text.

    ``keep`` columns (row keys, lineage) pass through and are left out of the
    empty-row test. Raises ValueError when no mapped header is present.
    """
    bound = bind_columns([c for c in df.columns if c not in keep], spec, fold)
    if not any(bound.values()):
        raise ValueError(f"no mapped header of {spec.name!r} in {df.columns}")
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for out, src in bound.items():
        if src is None:
            exprs.append(F.lit(None).cast("string").alias(out))
            continue
        c = F.col(f"`{src}`")
        if nullify_tokens and isinstance(fields[src], T.StringType):
            c = F.when(~is_na_token(c), c)
        exprs.append(c.alias(out))
    out_cols = list(bound)
    selected = df.select(*[F.col(k) for k in keep], *exprs)
    kept = selected.filter(reduce_or([F.col(c).isNotNull() for c in out_cols]))
    trimmed = [
        trim_ws(F.col(c)).alias(c) if isinstance(selected.schema[c].dataType, T.StringType) else F.col(c)
        for c in out_cols
    ]
    return kept.select(*[F.col(k) for k in keep], *trimmed)


def reduce_or(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out

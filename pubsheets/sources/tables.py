"""Reading the input tables: one Parquet dataset per table name in a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "list_sources",
    "link_polls",
    "listing_pages",
    "version_state",
    "landed_workbooks",
    "sheet_rows",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def with_table_order(df: DataFrame) -> DataFrame:
    """Add the table order of each row: file name, then row position in the file.

    Uses the Parquet ``_metadata`` columns, so it must be applied directly on a
    file scan.
    """
    return df.withColumn("_file", F.col("_metadata.file_name")).withColumn(
        "_pos", F.col("_metadata.row_index")
    )


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def local_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table known on the driver (specs, dataset names) as a local relation.

    Built from literals, so it stays in the JVM: ``createDataFrame`` over a
    Python list would make a Python RDD and start Python workers just to read
    a handful of rows. Only for tables whose size the code bounds.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields = schema.fields
    if not rows:
        return spark.range(0, numPartitions=1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [
        F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(r, fields)]) for r in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs))).select(*[f.name for f in fields])

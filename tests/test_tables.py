"""Small driver-side tables, staged intermediates and decoding task counts."""

from pyspark.sql import types as T

from pubsheets.session import stage_table
from pubsheets.sources.tables import local_table
from pubsheets.sources.workbooks import TARGET_TASK_BYTES, TASKS_PER_CORE, decode_partitions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_local_table_rows_types_and_plan(spark):
    schema = T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("flags", T.ArrayType(T.BooleanType())),
    ])
    rows = [("a", 1, ["x", "y"], [True]), (None, None, [], None), ("İ", 3, ["z"], [False, True])]
    df = local_table(spark, rows, schema)
    assert [f.dataType for f in df.schema.fields] == [f.dataType for f in schema.fields]
    assert df.columns == ["name", "n", "tags", "flags"]
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(rows, key=repr)
    assert "ExistingRDD" not in _plan(df)


def test_local_table_empty_from_ddl(spark):
    df = local_table(spark, [], "dataset string, ord int")
    assert df.collect() == []
    assert [(f.name, f.dataType) for f in df.schema.fields] == [
        ("dataset", T.StringType()), ("ord", T.IntegerType())
    ]


def test_stage_table_reads_back_parquet(spark):
    src = spark.range(0, 1000).selectExpr("id", "id % 7 AS k")
    staged = stage_table(src, "stage-test")
    assert sorted(map(tuple, staged.collect())) == sorted(map(tuple, src.collect()))
    assert "FileScan parquet" in _plan(staged.filter("k = 3"))
    assert all(".parquet" in f for f in staged.inputFiles())


def test_decode_partitions_bounds(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.createDataFrame([("/a.xlsx", 10)], "path string, length bigint")
    assert decode_partitions(one) == 1
    few = spark.createDataFrame([(f"/{i}.xlsx", 10) for i in range(3)], "path string, length bigint")
    assert decode_partitions(few) == 3
    many = spark.createDataFrame(
        [(f"/{i}.xlsx", 1000) for i in range(cores * TASKS_PER_CORE * 3)], "path string, length bigint"
    )
    assert decode_partitions(many) == cores * TASKS_PER_CORE
    n_big = cores * TASKS_PER_CORE * 4
    big = spark.createDataFrame(
        [(f"/{i}.xlsx", TARGET_TASK_BYTES) for i in range(n_big)], "path string, length bigint"
    )
    assert decode_partitions(big) == n_big
    no_length = spark.createDataFrame([(f"/{i}.xlsx",) for i in range(5)], "path string")
    assert decode_partitions(no_length) == 5

"""Spark session defaults and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

# Settings every job of this library is written for. Adaptive execution
# re-plans joins and coalesces partitions at run time; skew-join splitting
# protects joins keyed by a hot source or a huge workbook; the session time
# zone pins TIMESTAMP_NTZ <-> DATE conversions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Workbook files travel to Python workers in Arrow batches; bound them by
    # bytes so a batch of large workbooks stays small.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "pubsheets",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getConf().get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stage_table(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but the plan runs only once (an
    eager RDD checkpoint of an unpersisted plan computes it twice), and the
    re-read table keeps column pruning and filter pushdown. The folder is
    new for every call; a lost executor only costs re-reading its files. With
    ``partition_by``, filters on that column read only its own files.
    """
    path = scratch_path(df.sparkSession, name)
    if partition_by is None:
        df.write.parquet(path)
        table = df.sparkSession.read.parquet(path)
    else:
        df.write.partitionBy(partition_by).parquet(path)
        # With the schema given, names that look like numbers stay text.
        table = df.sparkSession.read.schema(df.schema).parquet(path)
    _STAGED[table] = path
    return table


# Folder of each staged table that is still in use.
_STAGED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables that ``stage_table`` returned, once nothing reads them any more."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, creating a private one only for a local session.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (a shared
    file system); a machine-local folder would be lost with its executor. The
    setting is static, so a local session without it gets its folder through
    ``setCheckpointDir``.
    """
    d = _configured_checkpoint_dir(spark)
    sc = spark.sparkContext
    if not d:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        d = tempfile.mkdtemp(prefix="pubsheets-checkpoint-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Zips the package on the driver and hands it to ``addPyFile``; Spark then
    distributes it to every executor with the job.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    import pubsheets

    pkg = os.path.dirname(os.path.abspath(pubsheets.__file__))
    root = os.path.dirname(pkg)
    out = os.path.join(tempfile.mkdtemp(prefix="pubsheets-pkg-"), "pubsheets.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)

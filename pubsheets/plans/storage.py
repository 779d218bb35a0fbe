"""Folder conventions for outputs that must survive stops and restarts.

Jobs never overwrite what they read. Outputs that grow run by run are kept as
numbered sub-folders (``batch-<id>`` or ``gen-<id>``), each written with
Spark's commit protocol; only sub-folders holding ``_SUCCESS`` count as
written, so a run that dies mid-write leaves nothing a reader would see.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_NUM = re.compile(r"^(batch|gen)-(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def committed(spark: SparkSession, root: str, kind: str) -> list[tuple[int, str]]:
    """(number, path) of committed ``<kind>-<n>`` sub-folders, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    jvm = spark.sparkContext._jvm
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _NUM.match(name)
        if not (st.isDirectory() and m and m.group(1) == kind):
            continue
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append((int(m.group(2)), st.getPath().toString()))
    return sorted(out)


def numbered(root: str, kind: str, n: int) -> str:
    return f"{root.rstrip('/')}/{kind}-{n:08d}"

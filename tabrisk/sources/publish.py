"""All-or-nothing publication of a job's output folder.

A job writes everything under a fresh staging folder, then renames it into place and records it as
current. Readers follow the pointer, so a stop before the end leaves the previous outputs intact and
no partial output visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def staging_folder(root: str) -> str:
    return f"{root}/_staging-{uuid.uuid4().hex}"


def _pointers(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the pointer files under ``root``, in order."""
    fs, folder, _ = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name.removeprefix("CURRENT-")) for name in names if name.startswith("CURRENT-"))


def publish(spark: SparkSession, root: str, staging: str) -> str:
    """Moves ``staging`` to a run folder under ``root`` and records it in a pointer file with the next number.

    Nothing is replaced: until the new pointer has its name, readers follow the one before it.
    """
    fs, src, jvm = _fs(spark, staging)
    run = f"{root}/run-{uuid.uuid4().hex}"
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(run)):
        raise IOError(f"could not publish {staging}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{root}/_pointer-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(run.encode("utf-8")))
    out.close()
    number = max(_pointers(spark, root), default=0) + 1
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{root}/CURRENT-{number:08d}")):
        raise IOError(f"could not record {run} as current")
    return run


def current(spark: SparkSession, root: str) -> str | None:
    """The run folder published last under ``root``, or None."""
    numbers = _pointers(spark, root)
    if not numbers:
        return None
    fs, pointer, jvm = _fs(spark, f"{root}/CURRENT-{numbers[-1]:08d}")
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(pointer), "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line

"""Numbered output folders that are never overwritten.

Each state of a table goes to a new folder ``<prefix><number>-<token>``.  A
repeated write gives a second folder instead of replacing the first, and
readers take the newest folder whose write completed.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

VERSION = "version"
WRITING = "writing"
_CONTENTS = "part string, folder string"

#: What a version is made of: the folders (or a value) of each of its parts.
Contents = dict[str, list[str]]


def new_version_path(root: str, prefix: str, number: int) -> str:
    """A fresh folder for one version."""
    return f"{root.rstrip('/')}/{prefix}{number:09d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, written: str, final: str) -> bool:
    """Gives a complete folder its final name; false if another folder has that name.

    Storage decides which of two writers comes first, so one of them always fails.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    source, target = hadoop.fs.Path(written), hadoop.fs.Path(final)
    context = hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(source, target, spark.sparkContext._gateway.new_array(getattr(hadoop.fs, "Options$Rename"), 0))
    except Py4JJavaError as error:
        if context.util().exists(target):
            return False
        raise error
    return True


def subfolders(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Name and path of each folder directly under ``root``, by name."""
    hroot = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return []
    found = [s.getPath() for s in fs.listStatus(hroot) if s.isDirectory()]
    return sorted((path.getName(), path.toString()) for path in found)


def latest_version(
    spark: SparkSession, root: str, prefix: str, marker: str = "_SUCCESS"
) -> tuple[int, str] | None:
    """Number and path of the newest complete version under ``root``, if any.

    ``marker`` is the file in a version folder that is written last.
    """
    jvm = spark.sparkContext._jvm
    for name, path in reversed(subfolders(spark, root)):
        number = name[len(prefix) :].split("-")[0]
        if name.startswith(prefix) and number.isdigit():
            hpath = jvm.org.apache.hadoop.fs.Path(f"{path}/{marker}")
            if hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
                return int(number), path
    return None


def latest_contents(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and path of the newest version that has contents, if any."""
    return latest_version(spark, root, VERSION, "contents/_SUCCESS")


def current_contents(spark: SparkSession, root: str) -> tuple[int, Contents]:
    """Number and contents of the newest version; -1 and nothing without one."""
    version = latest_contents(spark, root)
    contents: Contents = {}
    if version is None:
        return -1, contents
    # A few rows per month of the calendar.
    for part, folder in spark.read.schema(_CONTENTS).parquet(f"{version[1]}/contents").collect():
        contents.setdefault(part, []).append(folder)
    return version[0], contents


def publish_contents(spark: SparkSession, root: str, target: str, number: int, contents: Contents) -> None:
    """Makes the folder at ``target`` the version of that number, unless there is one already."""
    final = f"{root.rstrip('/')}/{VERSION}{number:09d}"
    name = target.rsplit("/", 1)[1]
    rows = [
        (part, f"{final}{folder.split(f'/{name}', 1)[1]}" if f"/{name}/" in folder else folder)
        for part, folders in contents.items() for folder in folders
    ]
    spark.createDataFrame(rows, _CONTENTS).coalesce(1).write.parquet(f"{target}/contents")
    latest = latest_contents(spark, root)
    if (latest and latest[0] >= number) or not publish(spark, target, final):
        raise RuntimeError(f"another job has changed the tables at {root}; run this change again")

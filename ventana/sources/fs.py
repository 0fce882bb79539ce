"""Small file-system helpers over the Hadoop API, so state folders work on any cluster FS."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Sorted numbers N of the sub-folders ``<prefix>N`` that hold a ``_SUCCESS`` marker."""
    out = []
    for name in list_names(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if exists(spark, f"{path.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_once(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small file in place as a whole; False when there is one already."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return False
    _, part = _fs(spark, f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}")
    stream = fs.create(part, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    return bool(fs.rename(part, target))


def content_key(spark: SparkSession, path: str) -> str:
    """A short name for the files under ``path`` that changes when one is added, removed or rewritten."""
    fs, root = _fs(spark, path)
    found = []
    if fs.exists(root):
        files = fs.listFiles(root, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]

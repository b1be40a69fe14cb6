"""File-system steps on table folders through Hadoop's FileSystem API, so the
same code works on local disk, HDFS or an object store. Only the driver calls
these, and only for folder-level metadata (listing, markers)."""

from __future__ import annotations

from pyspark.sql import SparkSession

MARKER = "_clickspark_table"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path``, hidden ones left out (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith("."))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically: a hidden temporary file, then a rename."""
    fs, p = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def is_managed(spark: SparkSession, table: str) -> bool:
    """True when ``table`` was created by this library (it carries the marker)."""
    return exists(spark, f"{table}/{MARKER}")


def remove_managed(spark: SparkSession, table: str, sub: str | None = None) -> bool:
    """Delete a library-managed table, or one folder inside it.

    Refuses any folder that is not inside a table carrying the marker, so user
    data passed in by mistake is never removed.
    """
    if not is_managed(spark, table):
        raise ValueError(f"{table} is not a table created by clickspark; refusing to delete")
    target = f"{table}/{sub}" if sub else table
    fs, p = _fs(spark, target)
    if not fs.exists(p):
        return False
    return bool(fs.delete(p, True))

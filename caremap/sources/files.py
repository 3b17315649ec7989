"""File-system metadata through Spark's Hadoop client (works for any store
Spark can read: local, HDFS, object stores)."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    name: str
    size: int

    @property
    def uri(self) -> str:
        """The path as a percent-encoded address, with the scheme other libraries know."""
        scheme, colon, rest = self.path.partition(":")
        if not colon:
            return "file://" + quote(self.path)
        if scheme == "file":
            return "file:///" + quote(rest.lstrip("/"), safe="/:@")
        return ("s3" if scheme in ("s3a", "s3n") else scheme) + ":" + quote(rest, safe="/:@")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str) -> list[FileInfo]:
    """Plain files directly in ``folder`` (hidden '_' and '.' names skipped);
    an absent folder lists nothing."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(FileInfo(st.getPath().toString(), name, int(st.getLen())))
    return sorted(out, key=lambda f: f.name)


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the folders directly in ``folder``; an absent one holds none."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; it exists or does not, whatever the store."""
    fs, p = _fs(spark, path)
    fs.create(p, False).close()

"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def full_uri(spark: SparkSession, path: str) -> str:
    """The path with the scheme and host of its store, as programs outside Spark need it."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> bool:
    """Deletes a folder recursively.  Callers only pass folders they created in the same run."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.delete(hpath, True))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Data files directly under ``path`` with their sizes in bytes (hidden files skipped)."""
    fs, hpath = _fs_path(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")):
            out.append((status.getPath().toString(), int(status.getLen())))
    return out


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file (metadata) in one call, failing if it exists."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_texts(spark: SparkSession, folder: str, suffix: str = ".json") -> list[str]:
    """Contents of the small text files directly under ``folder``, in name order."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    texts = []
    names = sorted((st.getPath() for st in fs.listStatus(hpath) if st.getPath().getName().endswith(suffix)),
                   key=lambda p: p.getName())
    for p in names:
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            texts.append("\n".join(lines))
        finally:
            stream.close()
    return texts


def committed_subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders of ``path`` whose name starts with ``prefix`` and that hold a success marker."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith(prefix) and fs.exists(p.suffix("/_SUCCESS")):
            out.append(p.toString())
    return out

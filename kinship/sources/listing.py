"""Names and sizes of input files, on any storage that Spark reads."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def list_files(path: str) -> dict[str, int]:
    """``{file name: bytes}`` of the files in a folder, or of the one file at ``path``. Their content isn't read."""
    rows = SparkSession.active().read.format("binaryFile").load(path).select("path", "length").collect()
    return {os.path.basename(r["path"]): r["length"] for r in rows}


def is_file(path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder. Asks for its status alone, however many files a folder has."""
    context = SparkSession.active().sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(place).isFile()

"""Listing and reading folder trees with many small files inside Spark tasks.

Spark's own readers gather the status of every file in the driver.  Here tasks
list the folders, level by level, and read the files, so the driver sees neither.
This needs a root that every executor can open as a folder.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timelake.workspace import local_path, scratch

ENTRIES = "path string, is_folder boolean, size long, modified_ms long"
#: Bytes that one task reads at most, unless a file is longer, and bytes that it hands on at once.
TASK_BYTES = 64 * 1024 * 1024
BATCH_BYTES = 8 * 1024 * 1024
LISTED_AT_ONCE = 10_000


def is_read(name: str) -> bool:
    """Whether Spark's readers would look at a file or folder of this name."""
    return not (name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_"))


def file_uri(path: str) -> str:
    """The URI of a local path as Spark writes it: characters beyond ASCII stay."""
    return "file:" + re.sub(r"[^\w/.!~'()*,;:$&+=@-]", lambda m: m[0] if m[0] > "\x7f" else quote(m[0]), path)


def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands directly in each folder."""
    names = ["path", "is_folder", "size", "modified_ms"]
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            found = []
            with os.scandir(folder) as listing:
                for entry in listing:
                    if is_read(entry.name):
                        status = entry.stat()
                        found.append((entry.path, entry.is_dir(), status.st_size, status.st_mtime_ns // 1_000_000))
                    if len(found) == LISTED_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)
                        found = []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names)


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the folder ``root`` that is not empty: ``path``, ``size`` and ``modified_ms``."""
    listed = scratch(spark, "listing")
    folders, level = spark.createDataFrame([(os.path.abspath(local_path(root)),)], "path string"), 0
    while True:
        found = f"{listed}/level={level}"
        folders.mapInArrow(entries, ENTRIES).write.parquet(found)
        folders = spark.read.schema(ENTRIES).parquet(found).filter("is_folder").select("path")
        if folders.isEmpty():
            break
        folders, level = folders.repartition(spark.sparkContext.defaultParallelism), level + 1
    return spark.read.schema(ENTRIES).parquet(*[f"{listed}/level={i}" for i in range(level + 1)]).filter(
        "NOT is_folder AND size > 0").select("path", "size", "modified_ms")


def contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each listed file with its URI and bytes; compressed files are unpacked."""
    for batch in batches:
        start, held, bodies, uris = 0, 0, [], []
        for at, path in enumerate(batch.column("path").to_pylist()):
            with pa.input_stream(path) as file:
                bodies.append(file.read())
            uris.append(file_uri(path))
            held += len(bodies[-1])
            if held >= BATCH_BYTES or at == batch.num_rows - 1:
                rows = batch.slice(start, len(bodies))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(uris), rows.column("size"), rows.column("modified_ms"), pa.array(bodies, pa.binary())],
                    ["uri", "size", "modified_ms", "bytes"])
                start, held, bodies, uris = at + 1, 0, [], []


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the folder ``root`` that is not empty: ``uri``, ``size``, ``modified_ms`` and its ``bytes``."""
    files = list_tree(spark, root)
    total = files.agg(F.sum("size")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return files.repartition(tasks).mapInArrow(contents, "uri string, size long, modified_ms long, bytes binary")

"""Files of other formats than Spark's own, written and read by tasks in a shared folder."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import DataFrame


MOST_TASKS = 10_000


def spread_files(files: DataFrame) -> DataFrame:
    """Deal a list of files by ``path`` over as many tasks.

    The number is given, since rows this small would otherwise be merged into
    one task, which then reads all the files.
    """
    return files.repartition(max(1, min(files.count(), MOST_TASKS)), "path")


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a local path or of a URI that Arrow knows (file, hdfs, s3, gs)."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), unquote("/" + path[5:].lstrip("/"))
    return fs.FileSystem.from_uri(path)


def write_whole(path: str, parts) -> None:
    """Write a file so that readers see all of it or nothing, also when a task runs twice."""
    system, inner = locate(path)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    unfinished = f"{inner}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(unfinished) as out:
        for part in parts:
            out.write(part)
    system.move(unfinished, inner)


def read_whole(path: str) -> bytes:
    system, inner = locate(path)
    with system.open_input_file(inner) as source:
        return source.read()

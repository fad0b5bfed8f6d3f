"""Files that tasks write to, and read from, the folder all executors share.

Each attempt of a task writes under a name of its own, and a file counts only once the table that lists it is
committed; what a lost or repeated attempt leaves behind is never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file's full name and its stream."""
    name = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return name, system.open_output_stream(path, compression=None)


def open_file(name: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(name)
    return system.open_input_file(path)

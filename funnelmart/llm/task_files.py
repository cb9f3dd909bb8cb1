"""File I/O for formats that Spark cannot write, on any shared file system that Arrow supports.

Directories must be full URIs. Arrow resolves a path without a scheme against the task's local file
system, whereas Spark resolves it against the cluster's default file system.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def created(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` once the write completes.

    Each task attempt uses its own hidden temporary file, so failed or duplicate attempts are safe.
    """
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")


def open_input_file(uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(f"{path}/{name}")

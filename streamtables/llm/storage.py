"""Binary files that tasks write and read on shared storage.

Each attempt of a task writes files under names of its own. A file counts only once a committed
table lists it, so what a lost executor leaves behind is never read.
"""

import uuid

import pyarrow as pa
from pyarrow import fs


def create_file(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file in a folder, and return its name with the stream."""
    files, folder = fs.FileSystem.from_uri(folder_uri)
    files.create_dir(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    return name, files.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=2**20
    )


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    files, folder = fs.FileSystem.from_uri(folder_uri)
    return files.open_input_file(f"{folder}/{name}")

"""Reading and writing binary files from tasks, in any file system that Arrow can open.

Tasks write files under names of their own and return those names as rows.
Only the rows of tasks that succeeded count, so a lost or repeated task leaves
at most a file that nothing refers to.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri and uri.startswith("file:"):
        uri = "file://" + uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri)


def create_file(folder: str, prefix: str, suffix: str):
    """A new file in folder with a name no other task uses; returns its URI and an output stream."""
    uri = f"{folder}/{prefix}-{uuid.uuid4().hex}{suffix}"
    system, path = _open(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """The file as a seekable input."""
    system, path = _open(uri)
    return system.open_input_file(path)

"""Binary files that Spark tasks write and read by the URI of a shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str):
    """``(uri, stream)`` of a new file in the folder.

    The name is unique, so a task that runs twice never writes over its first attempt;
    only the files named in the finished tasks' results belong to the output.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = _at(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """A seekable stream over the file."""
    system, path = _at(uri)
    return system.open_input_file(path)

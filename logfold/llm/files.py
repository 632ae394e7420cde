"""Files that tasks write and read themselves, on any file system that Arrow reaches."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def create(folder: str, ending: str):
    """A new file with a name of its own in ``folder``: its URI and an output stream.

    A repeated task writes another file; readers go by the list of files that
    finished tasks returned, so what a lost task left is never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{ending}"
    system, path = _located(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A seekable stream over a file."""
    system, path = _located(uri)
    return system.open_input_file(path)

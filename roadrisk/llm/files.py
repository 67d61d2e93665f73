"""Files that tasks write and read themselves, in any store that Arrow can open."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def write_whole(uri: str, parts) -> None:
    """Write ``parts`` (buffers) to a file that appears only when complete.

    Tasks that are run again replace the file by an equal one.
    """
    store, path = _open(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        for part in parts:
            out.write(part)
    store.move(draft, path)


def read_mapped(uri: str) -> pa.Buffer:
    """The bytes of a file, memory-mapped where the store is mounted."""
    store, path = _open(uri)
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return file.read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()

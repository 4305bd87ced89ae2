"""Files of other formats than Spark's own, written and read by tasks in the shared folder."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _open_at(url: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", url))


def new_file(folder: str, name: str) -> tuple[pa.NativeFile, str]:
    """A stream to a new file and its URL.

    Each attempt of a task writes a file of its own, and readers follow the
    manifest that the finished tasks return, so a lost or repeated task never
    leaves a half-written file in use.
    """
    url = f"{folder.rstrip('/')}/{uuid.uuid4().hex[:12]}-{name}"
    store, path = _open_at(url)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None), url


def open_file(url: str) -> pa.NativeFile:
    """Random access to a file; memory-mapped, so read without copying, where the store is a file system."""
    store, path = _open_at(url)
    return pa.memory_map(path) if isinstance(store, LocalFileSystem) else store.open_input_file(path)

"""Read and write binary files directly from tasks, on storage shared by all executors."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallyhouse.llm.support.arrays import to_arrow_lists


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Open a file for an atomic write, which is safe under task failure, retries and speculative execution."""
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Files on a locally mounted file system are memory-mapped."""
    filesystem, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def require_empty_folder(uri: str) -> None:
    """Raise `FileExistsError` unless the folder is empty or missing, so existing data is never overwritten."""
    filesystem, path = _resolve_filesystem(uri)
    if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{uri} is not empty")


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named 1-D arrays as a single row of an uncompressed Arrow IPC file."""
    row = pa.record_batch(
        {
            name: to_arrow_lists(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )
    with create(uri) as stream, pa.ipc.new_file(stream, row.schema) as writer:
        writer.write(row)


def read_arrays(uri: str) -> dict[str, np.ndarray]:
    """Read arrays written by `write_arrays`. For a memory-mapped file, these are views that load pages on demand."""
    with open_file(uri) as stream:
        row = pa.ipc.open_file(stream).get_batch(0)
    return {name: row[name].values.to_numpy() for name in row.schema.names}


def write_json(uri: str, metadata: Mapping[str, Any]) -> None:
    """Write a small JSON metadata file."""
    with create(uri) as stream:
        stream.write(json.dumps(metadata, indent=1).encode())


def read_json(uri: str) -> dict[str, Any]:
    """Read metadata written by `write_json`."""
    with open_file(uri) as stream:
        return json.loads(stream.read())


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = uri.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)

"""Files that tasks write and read themselves in the folder all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a ``file:``, ``hdfs:``, ``s3:`` or ``gs:`` address or a plain path."""
    uri = uri.replace("s3a://", "s3://", 1)
    return fs.FileSystem.from_uri(uri if "://" in uri else uri.replace("file:", "", 1))


def new_file(folder: str, suffix: str) -> str:
    """A name that no other task or repeated attempt uses.

    A task returns the names it finished; readers take only those, so files of failed or
    doubled attempts are never read.
    """
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    store, path = locate(uri)
    return store.open_output_stream(path, compression=None)


def open_input(uri: str):
    store, path = locate(uri)
    return store.open_input_file(path)

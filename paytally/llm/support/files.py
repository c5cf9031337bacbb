"""Binary file I/O from within Spark tasks, using PyArrow filesystems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from paytally.storage.folders import Folder

_BUFFER_BYTES = 1 << 20


def _resolve_filesystem(url: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", url))


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. Raise ``FileExistsError`` if it is not empty, to avoid overwriting data."""
    folder = Folder(spark, path)
    if folder.names("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.make("")
    return folder


@contextmanager
def published(folder_url: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``name`` on success.

    Each task attempt writes its own hidden temporary file, so a failed or speculative attempt
    cannot expose a partial file to readers.
    """
    fs, folder_path = _resolve_filesystem(folder_url)
    temp_path = f"{folder_path}/.{uuid.uuid4().hex}.draft"
    stream = fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{folder_path}/{name}")


def open_input_file(url: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(url)
    return fs.open_input_file(path)

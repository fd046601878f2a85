"""Direct binary file I/O from Spark tasks, on local disk, HDFS or an object store."""

from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    scheme = urlsplit(path).scheme
    encoded_path = quote(path.removeprefix(f"{scheme}:"), safe="/:@")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme or 'file'}:{encoded_path}"
    )


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file for random access."""
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def open_output_stream(path: str) -> pa.NativeFile:
    """Open a file for writing, creating parent directories as needed."""
    file_system, fs_path = resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(fs_path, compression=None)
